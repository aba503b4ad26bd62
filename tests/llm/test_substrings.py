import random

import pytest

from riskloom.llm import substrings
from riskloom.llm.substrings import remove_duplicate_substrings
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sort_rows, generate_text


@pytest.mark.parametrize(("window", "first_window"), [(13, 4), (5, 1), (3, 4)])
def test_removal_matches_brute_force_across_blocks_and_shards(
    spark, window, first_window
):
    rng = random.Random(window)
    passages = [
        generate_text(seed, length) for seed, length in enumerate((12, 13, 14, 26, 60))
    ]
    texts = [
        f"{generate_text(n + 10, n % 30)}\n{rng.choice(passages)}  {generate_text(n + 200, n % 7)}"
        for n in range(60)
    ]
    texts += [" ".join(rng.choices("ab", k=60)) for _ in range(20)]
    rows = list(
        zip(
            rng.sample(range(-50, 50), 100),
            [*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS],
            strict=True,
        )
    )
    rows += [
        rows[0],
        rows[1],
        (None, passages[4]),
        (None, generate_text(999, 20)),
        (None, generate_text(999, 20)),
    ]

    result = remove_duplicate_substrings(
        documents(spark, rows),
        window,
        first_window,
        block_bytes=2000,
        shard_windows=500,
    ).collect()
    expected = [
        (
            doc_id,
            len(plain.words(text)),
            len(plain.words(text)) - len(remaining_words),
            remaining_words,
        )
        for (doc_id, text), remaining_words in zip(
            rows, plain.deduplicate_passages(rows, window), strict=True
        )
    ]
    actual = [
        (row.doc_id, row.n_words, row.n_removed, plain.words(row.text))
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert {row.shard for row in result} == {"extra"}


def test_removes_only_duplicate_passage_and_trailing_whitespace(spark):
    rows = [
        (1, " a b c  a b c "),
        (2, "é\t a b\nc \n y a b c"),
        (3, None),
        (4, "a b c\n"),
        (5, ""),
    ]
    result = remove_duplicate_substrings(documents(spark, rows), window=3).collect()
    assert sort_rows(
        (row.doc_id, row.text, list(map(tuple, row.removed_spans))) for row in result
    ) == [
        (1, " a b c  a b c ", []),
        (2, "é\t y ", [(1, 4), (5, 8)]),
        (3, None, []),
        (4, "", [(0, 3)]),
        (5, "", []),
    ]


def test_finds_duplicate_at_end_of_very_long_text(spark):
    passage = generate_text(1, 55)
    rows = [
        (1, f"{generate_text(2, 200_000, 10**9)} {passage}"),
        (2, f"before {passage} after"),
    ]
    result = (
        remove_duplicate_substrings(documents(spark, rows), block_bytes=1000)
        .filter("doc_id = 2")
        .first()
    )
    assert result.text == "before after"


def test_window_doubling_stops_when_no_candidates_remain(spark, monkeypatch):
    lengths, original_lookup = [], substrings._look_up
    monkeypatch.setattr(
        substrings,
        "_look_up",
        lambda *args: lengths.append(args[-1].length) or original_lookup(*args),
    )
    rows = [
        (n, " ".join(f"w{n}-{position}" for position in range(100))) for n in range(4)
    ]
    assert (
        remove_duplicate_substrings(documents(spark, rows), window=64)
        .filter("n_removed > 0")
        .isEmpty()
    )
    assert lengths == [4, 8]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_input_is_unchanged(spark, rows):
    assert (
        sort_rows(
            remove_duplicate_substrings(documents(spark, rows))
            .select("doc_id", "text")
            .collect()
        )
        == rows
    )
