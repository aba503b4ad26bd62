import random

import numpy as np
import pytest

from riskloom.llm import simhash
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sort_rows, generate_text


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def make_nearby_fingerprints(seed: int, count: int, max_flips: int) -> list[int]:
    """Generate fingerprints within Hamming distance ``max_flips`` of a random center."""
    rng = random.Random(seed)
    center = rng.getrandbits(64)
    flipped_bits = [
        rng.sample(range(64), rng.randint(0, max_flips)) for _ in range(count)
    ]
    return [
        to_signed_int64(center ^ sum(1 << bit for bit in bits)) for bits in flipped_bits
    ]


def test_fingerprints_and_groups_match_brute_force(spark):
    original = generate_text(1, 3000)
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        original,
        original.upper(),
        f"{original} more",
        generate_text(2, 100_000),
        "a b c d",
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, original), (None, "only here")]
    fingerprints = [(doc_id, plain.simhash(text)) for doc_id, text in rows]
    component_ids = plain.components(fingerprints[: len(texts)], 3)
    expected = [
        (doc_id, to_signed_int64(value), component_ids.get(doc_id))
        for doc_id, value in fingerprints
    ]
    expected[-2] = (None, expected[-2][1], texts.index(original))
    assert sort_rows(
        simhash.near_duplicate_groups(documents(spark, rows)).collect()
    ) == sort_rows(expected)


@pytest.mark.parametrize("radius", range(9))
def test_bit_sliced_pair_search_matches_brute_force(radius):
    fingerprints = np.array(make_nearby_fingerprints(radius, 300, 6) + [0, 1, -1])
    pair_batches = simhash.find_near_pairs(fingerprints, np.array([0, 303]), radius)
    actual_pairs = {pair for batch in pair_batches for pair in zip(*batch, strict=True)}
    distances = np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
    assert actual_pairs == set(
        zip(*np.nonzero(np.triu(distances <= radius, 1)), strict=True)
    )


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    chain = [to_signed_int64((1 << 3 * step) - 1) for step in range(22)]
    fingerprints = list(
        enumerate(
            make_nearby_fingerprints(1, 300, 5)
            + make_nearby_fingerprints(2, 60, 4)
            + chain
            + chain[:3] * 50
        )
    )
    components_df = simhash.link_fingerprints(
        spark.createDataFrame(fingerprints, "doc_id long, fingerprint long"),
        max_bucket=64,
    )
    assert {
        row.doc_id: row.component_id for row in components_df.collect()
    } == plain.components(fingerprints, 3)


def test_bucket_size_and_edge_count_are_bounded(spark):
    nodes = list(range(200))
    buckets_df = simhash._assign_buckets(
        spark.createDataFrame([(node,) for node in nodes], "node long"),
        4,
        max_bucket=32,
    )
    assert (
        buckets_df.groupBy("mask", "key").count().selectExpr("max(count)").first()[0]
        <= 32
    )
    assert len(simhash._spanning_links(np.array(nodes), np.array([0, 200]), 3)) == 199


def test_handles_empty_input(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).isEmpty()
