import math
import random

import numpy as np
import pytest

from riskloom.llm.maxscore import PostingIndex, quantize, search_top_k
from tests.llm import plain
from tests.llm.corpus import sort_rows, table

SCHEMA = "vec_id long, vector array<long>"


def test_search_matches_brute_force_across_shards_and_blocks(spark):
    rng = random.Random(1)
    vectors = {
        n: [rng.choice([0, rng.randint(-9, 9)]) for _ in range(12)]
        for n in range(-20, 180)
    }
    vectors |= {n: vectors[0] for n in range(200, 300)} | {
        300: [],
        301: [5],
        302: [0] * 12,
        305: [10**9, -(10**9)],
    }
    ignored_rows = [
        (400, None),
        (405, [1, None]),
        (None, [9] * 12),
        (410, [2**62]),
        (301, [4, 9]),
        (5, vectors[5]),
    ]
    vectors_df = table(spark, [*vectors.items(), *ignored_rows], SCHEMA)
    result_df = search_top_k(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, shard_rows=70, block_queries=25
    )
    queries = {n: vector for n, vector in vectors.items() if n % 5 == 0}
    assert sort_rows(result_df.collect()) == plain.exact_top_k(queries, vectors, 5)


def test_search_handles_fewer_than_k_candidates_and_empty_input(spark):
    df = table(spark, [(1, [1, 2]), (2, [-3, -1])], SCHEMA)
    assert sort_rows(search_top_k(df, df).collect()) == [(1, 1, 2, -5), (2, 1, 1, -5)]
    assert sort_rows(search_top_k(df, df, 1, exclude_own_id=False).collect()) == [
        (1, 1, 1, 5),
        (2, 1, 2, 10),
    ]
    assert (
        search_top_k(df, df.limit(0)).isEmpty()
        and search_top_k(df.limit(0), df).isEmpty()
    )


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    embeddings = [[0.5, -0.001], [math.nan], [-math.inf], [1.0, None], None, []]
    df = spark.createDataFrame(
        [(vector,) for vector in embeddings], "embedding array<float>"
    )
    assert [row[0] for row in df.select(quantize("embedding")).collect()] == [
        [128, -1],
        None,
        None,
        None,
        None,
        [],
    ]


@pytest.mark.parametrize("seed", range(3))
def test_search_skips_most_postings_of_frequent_low_weight_terms(seed):
    rng = np.random.default_rng(seed)
    doc_frequency = np.geomspace(0.9, 0.005, 20)
    vectors = (rng.random((5000, 20)) < doc_frequency) * rng.integers(8, 11, (5000, 20))
    weights = np.ceil(-10 * np.log(doc_frequency)).astype(np.int64)
    index = PostingIndex(np.arange(5000), vectors)
    ids, scores = index.search(weights, 5)
    assert ids.tolist() == np.argsort(-(vectors @ weights), kind="stable")[:5].tolist()
    assert scores.tolist() == (vectors @ weights)[ids].tolist()
    assert index.postings_read < np.count_nonzero(vectors) / 2
