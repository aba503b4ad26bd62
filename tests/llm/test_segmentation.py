import math
import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from riskloom.llm.piece_lattice import load_pieces
from riskloom.llm.segmentation import decode_ids, sample_segmentations
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sort_rows, generate_text, table


@pytest.fixture(scope="module")
def model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def all_segmentations(model: bytes, text: str, alpha: float) -> dict[tuple, float]:
    """Return every segmentation of a short text, mapped to its probability."""
    processor = SentencePieceProcessor(model_proto=model)
    log_probs = load_pieces(model).log_probs

    def segment(suffix: str) -> list[tuple]:
        if not suffix:
            return [()]
        splits = [
            (processor.piece_to_id(suffix[:end]), suffix[end:])
            for end in range(1, len(suffix) + 1)
        ]
        return [
            (head, *ids)
            for head, tail in splits
            if head != processor.unk_id()
            for ids in segment(tail)
        ]

    weights = {
        ids: math.exp(alpha * log_probs[list(ids)].sum())
        for ids in segment(f" {text}".replace(" ", "▁"))
    }
    total = sum(weights.values())
    return {ids: weight / total for ids, weight in weights.items()}


def test_requesting_more_samples_than_exist_returns_each_segmentation_once(
    spark, model
):
    expected = all_segmentations(model, "then, at", 1.0)
    samples = sample_segmentations(
        documents(spark, [(1, "then, at")]), samples=len(expected) + 3
    ).collect()
    assert len(samples) == len(expected)
    assert {tuple(row.ids): math.exp(row.log_prob) for row in samples} == pytest.approx(
        expected
    )
    assert {row.log_inclusion for row in samples} == {0}


def test_distribution_matches_sampling_without_replacement(spark, model):
    probs = all_segmentations(model, "on it", 0.1)
    num_docs = 4000
    samples = sample_segmentations(
        documents(spark, ((n, "on it") for n in range(num_docs))), samples=3, alpha=0.1
    ).collect()
    counts = Counter((row.rank, tuple(row.ids)) for row in samples)
    estimated_probs = Counter()
    for row in samples:
        estimated_probs[tuple(row.ids)] += (
            math.exp(row.log_prob - row.log_inclusion) / num_docs
        )
    for ids, prob in probs.items():
        second_prob = sum(
            first_prob * prob / (1 - first_prob)
            for first_ids, first_prob in probs.items()
            if first_ids != ids
        )
        assert counts[1, ids] / num_docs == pytest.approx(prob, abs=0.025)
        assert counts[2, ids] / num_docs == pytest.approx(second_prob, abs=0.025)
        assert estimated_probs[ids] == pytest.approx(prob, abs=0.025)


def test_samples_are_distinct_deterministic_and_decode_to_original_text(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "<s> and </s>",
        generate_text(1, 50_000),
        *(generate_text(n, 30) for n in range(20)),
    ]
    rows = [*enumerate(texts), (None, "no id")]
    samples_df = sample_segmentations(documents(spark, rows), samples=3)
    rerun_rows = sample_segmentations(
        documents(spark, (rows + rows)[::-1], 1), samples=3
    ).collect()
    decoded_rows = decode_ids(samples_df).collect()
    samples_by_id = defaultdict(set)
    assert sort_rows(row[:3] for row in rerun_rows) == sort_rows(
        row[:3] for row in decoded_rows + decoded_rows
    )

    processor = SentencePieceProcessor(model_proto=model)
    for row in decoded_rows:
        samples_by_id[row.doc_id].add(tuple(row.ids))
        assert row.text == (dict(rows)[row.doc_id] or "") == processor.decode(row.ids)
        assert (
            row.decodes_exactly
            and np.isfinite(row.log_inclusion)
            and row.log_inclusion <= 0
        )
    assert samples_by_id[0] == samples_by_id[1] == {()}
    assert all(len(samples_by_id[doc_id]) == 3 for doc_id, _ in rows[3:])


def test_handles_invalid_token_ids_and_empty_input(spark):
    df = table(
        spark,
        [(None,), ([],), ([1, None, -5, 10**6, 2],), ([3 + 0xFF],)],
        "ids array<int>",
    )
    assert [row.text for row in decode_ids(df).collect()] == [None, "", "", "\ufffd"]
    assert sample_segmentations(documents(spark, [])).isEmpty()
