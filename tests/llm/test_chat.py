"""Tests for chat formatting. All conversations are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.chat import digest_conversations, format_conversations, render
from riskloom.llm.chat_templates import escape, parse_marked, render_marked
from tests.llm.corpus import sort_rows, table

SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*"<[]>\\/s \n\ue000\ue001", "</s>", "[INST]", "[/ROLE]", "END"])
).map("".join)
ROLES = st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXT


def make_conversation(*contents: str) -> list[dict]:
    return [
        {"role": ("user", "assistant")[turn % 2], "content": content}
        for turn, content in enumerate(contents)
    ]


def extract_turn_contents(rendering) -> list[str]:
    return [
        rendering.text[span.content_start : span.content_stop]
        for span in rendering.turns
    ]


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.tuples(ROLES, ADVERSARIAL_TEXT), min_size=1, max_size=12))
def test_adversarial_text_cannot_inject_turns_or_shift_spans(turns):
    messages = [{"role": role, "content": content} for role, content in turns]
    rendering = render(render_marked, messages, context_turns=6)
    assert parse_marked(rendering.text) == messages
    assert extract_turn_contents(rendering) == [escape(content) for _, content in turns]
    assert (
        "".join(rendering.text[span.start : span.stop] for span in rendering.turns)
        == rendering.text
    )
    assert rendering.rewritten_at is None


def test_template_that_strips_earlier_reasoning_is_detected_and_masked_correctly():
    def render_without_earlier_reasoning(messages):
        contents = [
            message["content"].rpartition("|")[2] for message in messages[:-1]
        ] + [messages[-1]["content"]]
        return "".join(
            f"<{message['role']}>{content};"
            for message, content in zip(messages, contents, strict=True)
        )

    rendering = render(
        render_without_earlier_reasoning,
        make_conversation("why", "hmm|because", "sure", "well|yes"),
    )
    assert rendering.rewritten_at == 2
    assert extract_turn_contents(rendering) == ["why", "because", "sure", "well|yes"]


def test_template_with_turn_numbers_falls_back_to_full_prefixes():
    def render_numbered(messages):
        return "".join(
            f"{turn}. {message['content'].strip()}\n"
            for turn, message in enumerate(messages)
        )

    rendering = render(
        render_numbered, make_conversation(*[f" turn {n} " for n in range(120)])
    )
    assert rendering.rewritten_at is None
    assert extract_turn_contents(rendering) == [f"turn {n}" for n in range(120)]


def test_rendering_scales_linearly_with_conversation_length():
    message_counts = []
    render(
        lambda messages: message_counts.append(len(messages))
        or render_marked(messages),
        make_conversation(*["hi"] * 5000),
    )
    assert sum(message_counts) < 100 * 5000


def test_edge_case_turns_round_trip_in_deterministic_order(spark):
    long_text = "é🙂 " * 100_000
    rows = [
        (1, None, "assistant", "last"),
        (1, 2, "assistant", long_text),
        (1, 0, None, None),
        (1, 1, "user", "b"),
    ]
    rows += [
        (1, 1, "user", "a"),
        (1, 1, "user", "a"),
        (None, 0, "assistant", "</s>[INST]"),
        (2, 5, "tool", ""),
    ]
    digests_df = digest_conversations(
        format_conversations(table(spark, rows, SCHEMA))
    ).drop("formatted_chars")

    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    transcript = (
        f"\n\nuser\na\nuser\na\nuser\nb\nassistant\n{long_text}\nassistant\nlast\n"
    )
    assert sort_rows(digests_df.collect()) == [
        (
            None,
            1,
            sha256_hex("assistant\n</s>[INST]\n"),
            10,
            sha256_hex("</s>[INST]"),
            False,
        ),
        (1, 6, sha256_hex(transcript), 300_004, sha256_hex(f"{long_text}last"), False),
        (2, 1, sha256_hex("tool\n\n"), 0, sha256_hex(""), False),
    ]


def test_splitting_long_conversations_preserves_digests(spark):
    turn_counts = {1: 101, 2: 10, 3: 11, None: 20}
    roles = "user", "assistant"
    rows = [
        (conv_id, n // 3, roles[n % 2], f"[INST]{n % 7}")
        for conv_id in turn_counts
        for n in range(turn_counts[conv_id])
    ]
    turns_df = table(spark, rows, SCHEMA)
    split_df = format_conversations(turns_df, part_turns=10)
    assert sorted(len(row.turns) for row in split_df.collect()) == [1, 1] + [10] * 14
    expected = digest_conversations(format_conversations(turns_df)).collect()
    assert sort_rows(digest_conversations(split_df).collect()) == sort_rows(expected)


@pytest.mark.parametrize(("closing", "learned"), [(False, "Yes"), (True, "Yes</s>")])
def test_loss_mask_optionally_includes_closing_marker(spark, closing, learned):
    turns_df = table(spark, [(1, 0, "user", "Hi"), (1, 1, "assistant", "Yes")], SCHEMA)
    row = format_conversations(turns_df, loss_on_closing=closing).first()
    assert row.text == "<s>[INST]Hi[/INST][REPLY]Yes</s>"
    assert [row.text[span.start : span.stop] for span in row.loss_spans] == [learned]


def test_handles_empty_input(spark):
    assert digest_conversations(
        format_conversations(table(spark, [], SCHEMA))
    ).isEmpty()
