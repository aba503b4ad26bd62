"""Format conversations with any chat template, and find each turn in the output without looking inside the template.

The template is called on one more turn at a time, and what each call adds to the one before is that turn's span. If a
call changes what came before, the template rewrites history, as those do that move the system prompt or drop earlier
reasoning. Spans from shorter calls would then be wrong, so each turn is located in the final output instead.
"""

import hashlib
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.llm.blocks import BLOCK_BYTES
from riskloom.llm.chat_templates import (
    Message,
    Template,
    parse_marked,
    render_marked,
    unescape,
)
from riskloom.operators.ranking import running_total
from riskloom.operators.skew import broadcast_if_small
from riskloom.storage.scratch import materialize
from riskloom.storage.shipping import ship_library

_FORMATTED_SCHEMA = """
    conv_id long, part long, text string,
    turns array<struct<role: string, start: long, stop: long, content_start: long, content_stop: long>>,
    loss_spans array<struct<start: long, stop: long>>, rewritten_at long
"""
_DIGESTS_SCHEMA = """
    conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long,
    rewrites_history boolean
"""
# The turns that a later part of a long conversation repeats. Both are even, so that roles still alternate.
_OPENING_TURNS, _RECENT_TURNS = 2, 4
# Two private-use characters. Where outputs differ with one or the other as a turn's content, the content goes.
_PROBES = "\ue000", "\ue001"


class TurnSpan(NamedTuple):
    """Where a turn with its markers, and its content alone, lie in the output, in code points."""

    role: str
    start: int
    stop: int
    content_start: int
    content_stop: int


class RenderedConversation(NamedTuple):
    """A conversation's output. ``rewritten_at`` is the first turn, from 0, that changed the output before it."""

    text: str
    turns: list[TurnSpan]
    rewritten_at: int | None


def format_conversations(
    turns: DataFrame,
    template: Template = render_marked,
    loss_roles: Collection[str] = ("assistant",),
    loss_on_closing: bool = False,
    part_turns: int = 2048,
) -> DataFrame:
    """A row per ``conv_id`` and ``part``: its ``text``, spans of its ``turns``, ``loss_spans`` and ``rewritten_at``.

    A conversation of up to ``part_turns`` turns is one row, and ``whole``. A longer one is spread over tasks in parts.
    Each later part starts again with the opening turns and the few before its own, which get no spans, so every turn is
    located and learned exactly once.

    Rows are taken in the order of ``turn``, null last, and then of role and text. A null role or text is empty, a
    repeated row is a further turn, and rows with a null id form one conversation. No text is shortened. Other columns
    are ignored, and no rows give no rows.

    Args:
        turns: Rows of ``conv_id``, ``turn``, ``role`` and ``text``.
        template: A deterministic function from messages, each with a ``role`` and a ``content``, to text.
        loss_roles: The roles whose content a model should learn.
        loss_on_closing: Whether it should also learn the marker that ends their turns.
    """
    if part_turns % 2 or part_turns < _OPENING_TURNS + _RECENT_TURNS:
        raise ValueError(
            f"part_turns must be even and at least {_OPENING_TURNS + _RECENT_TURNS}"
        )

    def format_all(rows: Iterable[dict]) -> Iterator[tuple[int, tuple]]:
        for (conv_id, part), group in groupby(rows, itemgetter("conv_id", "part")):
            messages = [{"role": row["role"], "content": row["text"]} for row in group]
            text, spans, rewritten_at = render(template, messages)
            spans = spans[_OPENING_TURNS + _RECENT_TURNS :] if part else spans
            learned = [span for span in spans if span.role in loss_roles]
            loss = [
                (
                    span.content_start,
                    span.stop if loss_on_closing else span.content_stop,
                )
                for span in learned
            ]
            yield len(text) + 64 * len(spans), (
                conv_id,
                part,
                text,
                list(map(tuple, spans)),
                loss,
                rewritten_at,
            )

    order = [asc_nulls_last("turn"), "role", "text"]

    def formatted(parts: DataFrame, whole: bool) -> DataFrame:
        gathered = parts.repartition("conv_id", "part").sortWithinPartitions(
            "conv_id", "part", *order
        )
        return _map_rows(gathered, format_all, _FORMATTED_SCHEMA).withColumn(
            "whole", lit(whole)
        )

    turns = turns.selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn",
        "nvl(role, '') AS role",
        "nvl(text, '') AS text",
    )
    sizes = turns.groupBy(col("conv_id").alias("long_id")).count()
    long = materialize(sizes.where(f"count > {part_turns}"), "long-conversations")
    if long.isEmpty():
        return formatted(turns.selectExpr("*", "0L AS part"), whole=True)
    sized = turns.join(
        broadcast_if_small(long), expr("conv_id <=> long_id"), "left"
    ).drop("long_id")
    short = sized.where("count IS NULL").selectExpr(*turns.columns, "0L AS part")
    numbered = running_total(
        sized.where("count IS NOT NULL"), ["conv_id"], order, "1", "place"
    )
    last_reader = (
        f"IF(place <= {_OPENING_TURNS}, count, least(place + {_RECENT_TURNS}, count))"
    )
    parts = (
        f"sequence((place - 1) DIV {part_turns}, ({last_reader} - 1) DIV {part_turns})"
    )
    split = numbered.selectExpr(*turns.columns, f"explode({parts}) AS part")
    return formatted(short, whole=True).union(formatted(split, whole=False))


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Read conversations in the built-in template back, and give digests of their turns and of their learned text.

    Held against the same digests of the source, they show that formatting and masking lost and added nothing. SHA-256
    can't be computed in pieces, so the parts of a long conversation stream through one task, one at a time.
    """

    def digest_all(rows: Iterable[dict]) -> Iterator[tuple[int, tuple]]:
        for conv_id, parts in groupby(rows, itemgetter("conv_id")):
            said = hashlib.sha256()
            learned = hashlib.sha256()
            sums = Counter()
            for part in parts:
                own = part["text"][part["start"] :]
                messages = parse_marked(own)
                loss = "".join(
                    unescape(part["text"][span["start"] : span["stop"]])
                    for span in part["loss_spans"]
                )
                said.update(
                    "".join(
                        f"{message['role']}\n{message['content']}\n"
                        for message in messages
                    ).encode()
                )
                learned.update(loss.encode())
                sums.update(
                    turns=len(messages),
                    loss=len(loss),
                    chars=len(own),
                    rewrites=part["rewrites"],
                )
            digests = (
                sums["turns"],
                said.hexdigest(),
                sums["loss"],
                learned.hexdigest(),
                sums["chars"],
            )
            yield 1024, (conv_id, *digests, sums["rewrites"] > 0)

    rows = formatted.selectExpr(
        "* EXCEPT (turns)",
        "turns[0].start AS start",
        "rewritten_at IS NOT NULL AS rewrites",
    )
    rejoined = (
        rows.where("NOT whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return _map_rows(rows.where("whole"), digest_all, _DIGESTS_SCHEMA).union(
        _map_rows(rejoined, digest_all, _DIGESTS_SCHEMA)
    )


def _map_rows(
    rows: DataFrame,
    work: Callable[[Iterable[dict]], Iterator[tuple[int, tuple]]],
    schema: str,
) -> DataFrame:
    """Stream a task's rows through ``work``, which yields rows with their rough sizes, in Arrow batches both ways."""
    columns = StructType.fromDDL(schema)
    row_type = pa.struct(to_arrow_schema(columns))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, held = [], 0
        for size, row in work(row for batch in batches for row in batch.to_pylist()):
            done.append(row)
            held += size
            if held >= BLOCK_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(done, row_type))
                done, held = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(done, row_type))

    ship_library(rows.sparkSession)
    return rows.mapInArrow(run, columns)


def render(
    template: Template, messages: Sequence[Message], context_turns: int = 32
) -> RenderedConversation:
    """Render a conversation and locate its turns.

    Rendering every prefix takes quadratic time. So beyond ``context_turns`` the middle of a prefix is left out, and
    the pieces found in that way are accepted only if together they equal the output for the whole conversation.
    Otherwise all prefixes are rendered in full.
    """
    whole = template(messages)
    found = _render_incrementally(template, messages, context_turns)
    if found.text != whole and len(messages) > context_turns:
        found = _render_incrementally(template, messages, len(messages))
    if found.rewritten_at is None:
        return found._replace(text=whole)
    places = [
        _content_span(template, messages, turn, whole) for turn in range(len(messages))
    ]
    spans = [
        TurnSpan(message["role"], *place, *place)
        for message, place in zip(messages, places, strict=True)
    ]
    return RenderedConversation(whole, spans, found.rewritten_at)


def _render_incrementally(
    template: Template, messages: Sequence[Message], context_turns: int
) -> RenderedConversation:
    context, before = [], ""
    pieces, spans, length = [], [], 0
    for turn, message in enumerate(messages):
        if len(context) >= max(context_turns, 6):
            # The opening turns stay, and an even number goes, so that roles still alternate.
            del context[2 : len(context) // 2 * 2 - 2]
            before = template(context)
        context.append(message)
        after = template(context)
        if not after.startswith(before):
            return RenderedConversation("", [], turn)
        shift = length - len(before)
        content = [
            max(at, len(before)) + shift
            for at in _content_span(template, context, len(context) - 1, after)
        ]
        spans.append(TurnSpan(message["role"], length, len(after) + shift, *content))
        pieces.append(after[len(before) :])
        before, length = after, len(after) + shift
    return RenderedConversation("".join(pieces), spans, None)


def _content_span(
    template: Template, messages: Sequence[Message], turn: int, output: str
) -> tuple[int, int]:
    """The part of the output that depends on one turn's content. It is empty if the template leaves the turn out."""
    one, other = (
        template(
            [
                *messages[:turn],
                {**messages[turn], "content": probe},
                *messages[turn + 1 :],
            ]
        )
        for probe in _PROBES
    )
    start = _common_prefix_length(one, other, output)
    return start, len(output) - _common_prefix_length(
        one[start:][::-1], other[start:][::-1], output[start:][::-1]
    )


def _common_prefix_length(one: str, other: str, output: str) -> int:
    guess = one.find(_PROBES[0])
    if (
        guess >= 0
        and other.startswith(one[:guess] + _PROBES[1])
        and output.startswith(one[:guess])
    ):
        return guess
    return len(commonprefix([one, other, output]))
