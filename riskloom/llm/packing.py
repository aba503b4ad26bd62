"""Pack tokenized documents into training sequences with little padding.

A document is split into pieces only if it exceeds the sequence length. A cutting-stock problem is solved over the
histogram of piece lengths, then the pieces are ranked by length and each is assigned the plan slot of the same rank.
Only the histogram is collected to the driver, and token ids aren't shuffled until sequences are assembled.
"""

import logging
import os
import uuid
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    monotonically_increasing_id,
    struct,
    when,
)

from riskloom.llm import blocks
from riskloom.llm.cutting_stock import CuttingPlan, solve_cutting_stock
from riskloom.llm.tokenizing import tokenizer_for
from riskloom.operators.ranking import running_total
from riskloom.storage.scratch import materialize_bucketed
from riskloom.storage.shipping import ship_library

logger = logging.getLogger(__name__)

SEQUENCE_TOKENS = 1024
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Pieces are stored in groups of this size, and each group's slot assignments are joined back as a single row.
_PIECES_PER_GROUP = 4096


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` to each, and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (in the document), ``length``, ``doc_tokens``, ``ids``
    (little-endian uint32), ``sequence_id`` and ``offset`` (in the sequence). The last two start at 0 and leave no gaps.
    Sequences with the same cutting pattern get consecutive ids, so shuffle them before training.

    A null or empty text yields only the EOS token, and long texts are never truncated. Duplicate rows and null ids are
    packed like any other row. Ties on length are broken by id, so the result doesn't depend on partitioning. Extra
    columns are ignored, and empty input produces empty output.

    Args:
        tokenizer_file: Path to a ``tokenizers`` file. Defaults to ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    job_id = uuid.uuid4().hex
    tokenizer_json = path.read_text(encoding="utf-8")

    def tokenize_and_split(_: int, block: pa.Table) -> pa.Table:
        ids, offsets = tokenizer_for(job_id, tokenizer_json).encode(
            blocks.get_texts(block)
        )
        ids = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
        doc_lengths = np.diff(offsets) + 1
        piece_offsets = blocks.lengths_to_offsets(-(-doc_lengths // capacity))
        doc_indices = blocks.offsets_to_run_ids(piece_offsets)
        starts = (np.arange(len(doc_indices)) - piece_offsets[doc_indices]) * capacity
        lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
        pieces = {
            "doc_id": block["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
        }
        token_bytes = blocks.split_bytes(
            ids.view(np.uint8), 4 * blocks.lengths_to_offsets(lengths)
        )
        return pa.table(
            {**pieces, "doc_tokens": doc_lengths[doc_indices], "ids": token_bytes}
        )

    df = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    pieces = blocks.map_blocks(
        df,
        tokenize_and_split,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )
    return place_pieces(pieces, capacity)


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``start`` and a ``length`` of 1 to ``capacity``."""
    ship_library(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    indexed = pieces.withColumn("_piece", monotonically_increasing_id())
    grouped = indexed.withColumn("_group_no", expr(f"_piece DIV {_PIECES_PER_GROUP}"))
    bucketed = materialize_bucketed(grouped, "_group_no", "pieces")

    demand = np.zeros(capacity + 1, np.int64)
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    for length, count in bucketed.groupBy(length_or_zero).count().collect():
        demand[length] = count
    if demand[0]:
        raise ValueError(f"{demand[0]} pieces don't have a length from 1 to {capacity}")
    plan = solve_cutting_stock(demand)
    logger.info(
        "%d sequences; no packing has fewer than %.1f",
        sum(plan.bins.values()),
        plan.lower_bound,
    )

    sort_keys = ["length", "doc_id", "start", "_piece"]
    ranked = running_total(
        bucketed.select(*sort_keys, "_group_no"), [], sort_keys, "1", "_rank"
    )
    slot = arrow_udf(_SlotLayout(plan).at, "sequence_id long, offset long")(
        col("_rank") - 1
    )
    slots_by_group = (
        ranked.select(
            "_group_no", struct("_piece", slot.alias("place")).alias("_entry")
        )
        .groupBy("_group_no")
        .agg(expr("sort_array(collect_list(_entry)).place AS _places"))
    )
    slot_sql = f"_places[int(_piece % {_PIECES_PER_GROUP})]"
    joined = bucketed.join(slots_by_group, "_group_no")
    return joined.select(
        *pieces.columns,
        *[expr(f"{slot_sql}.{name}").alias(name) for name in ("sequence_id", "offset")],
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Aggregate placed pieces into one row per sequence: ``n_tokens``, ``ids``, ``doc_ids``, ``starts``, ``lengths``.

    ``ids`` is padded to ``capacity`` unless the token count is a power of two. Pieces that fill a whole sequence skip
    the shuffle.
    """
    parts = pieces.selectExpr(
        "sequence_id", "struct(offset, doc_id, start, length, ids) AS part", "length"
    )
    single_piece = parts.filter(f"length = {capacity}").selectExpr(
        "sequence_id", "array(part) AS parts", "length AS n_tokens"
    )
    aggregated = (
        parts.filter(f"length < {capacity}")
        .repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(
            expr("sort_array(collect_list(part)) AS parts"),
            expr("sum(length) AS n_tokens"),
        )
    )
    pad_count_sql = f"int(IF(bit_count(n_tokens) = 1, 0, {capacity} - n_tokens))"
    padding_sql = (
        f"unhex(repeat('{pad_id.to_bytes(4, 'little').hex()}', {pad_count_sql}))"
    )
    return single_piece.union(aggregated).selectExpr(
        "sequence_id",
        "n_tokens",
        f"aggregate(parts.ids, X'', (joined, more) -> joined || more) || {padding_sql} AS ids",
        "parts.doc_id AS doc_ids",
        "parts.start AS starts",
        "parts.length AS lengths",
    )


class _SlotLayout:
    """Maps piece ranks to plan slots. Slots are sorted by length and stored as one run per pattern and length."""

    def __init__(self, plan: CuttingPlan) -> None:
        runs, first_sequence = [], 0
        for pattern, num_sequences in plan.bins.items():
            for length in set(pattern):
                offset = sum(pattern[: pattern.index(length)])
                repeats = pattern.count(length)
                runs.append(
                    (length, first_sequence, offset, repeats, num_sequences * repeats)
                )
            first_sequence += num_sequences
        *self.runs, sizes = np.array(sorted(runs), np.int64).reshape(-1, 5).T
        self.first_ranks = blocks.lengths_to_offsets(sizes)

    def at(self, ranks: pa.Array) -> pa.Array:
        ranks = ranks.to_numpy()
        run_ids = np.searchsorted(self.first_ranks, ranks, side="right") - 1
        length, first_sequence, offset, repeats = (
            column[run_ids] for column in self.runs
        )
        sequence_index, repeat_index = np.divmod(
            ranks - self.first_ranks[run_ids], repeats
        )
        slot_fields = [first_sequence + sequence_index, offset + repeat_index * length]
        return pa.StructArray.from_arrays(slot_fields, ["sequence_id", "offset"])
