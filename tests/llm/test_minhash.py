from statistics import mean

import pytest
from pyspark.sql.functions import xxhash64

from riskloom.llm.minhash import MinHasher, as_hex
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, table


def jaccard(left: str, right: str) -> float:
    a, b = (
        {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))}
        for w in map(plain.words, (left, right))
    )
    return len(a & b) / len(a | b)


@pytest.mark.parametrize("hasher", [MinHasher(), MinHasher(bins=512, bits=1)])
def test_estimates_are_unbiased_for_short_and_long_texts(spark, hasher):
    pairs = []
    for seed in range(120):
        length = (7, 40, 1500)[seed % 3]
        prefix = generate_text(seed, length * (seed % 10) // 9, 10**9)
        suffix_length = length - len(prefix.split())
        pairs.append(
            tuple(
                f"{prefix} {generate_text(seed + offset, suffix_length, 10**9)}"
                for offset in (1000, 2000)
            )
        )
    fingerprints_df = table(spark, pairs, "a string, b string").select(
        *[hasher.fingerprint(n).alias(n) for n in "ab"]
    )
    estimates = [
        row[0] for row in fingerprints_df.select(hasher.similarity("a", "b")).collect()
    ]
    errors = [
        estimate - jaccard(*pair)
        for estimate, pair in zip(estimates, pairs, strict=True)
    ]
    assert all(0 <= estimate <= 1 for estimate in estimates)
    assert max(map(abs, errors)) < 0.16
    assert all(abs(mean(errors[length_group::3])) < 0.025 for length_group in range(3))


def test_non_empty_bins_store_low_bits_of_min_hash(spark):
    tokens = generate_text(1, 400).split()
    shingles_df = spark.createDataFrame([tokens[i : i + 5] for i in range(396)])
    hashes = [
        row[0] for row in shingles_df.select(xxhash64(*shingles_df.columns)).collect()
    ]
    packed = (
        documents(spark, [(1, " ".join(tokens))])
        .select(MinHasher().fingerprint("text"))
        .first()[0]
    )
    bin_values = [part >> shift & 15 for part in packed for shift in range(0, 64, 4)]
    expected = {
        (value >> 56) + 128: value & 15 for value in sorted(hashes, reverse=True)
    }
    assert {i: bin_values[i] for i in expected} == expected


def test_fingerprints_edge_case_texts_without_python_udfs(spark):
    long_text = generate_text(1, 50_000, 10**9)
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        long_text,
        f"{long_text} {generate_text(2, 5000, 10**9)}",
    ]
    fingerprints_df = documents(spark, enumerate(texts)).select(
        as_hex(MinHasher().fingerprint("text"))
    )
    fingerprints = [row[0] for row in fingerprints_df.collect()]
    assert {len(value) for value in fingerprints} == {256}
    assert (
        fingerprints[0] == fingerprints[1] == fingerprints[2]
        and fingerprints[4] == fingerprints[len(EDGE_CASE_TEXTS)]
    )
    assert len(set(fingerprints)) == len(texts) - 3
    assert (
        "Python" not in fingerprints_df._jdf.queryExecution().executedPlan().toString()
    )
    assert documents(spark, []).select(MinHasher().fingerprint("text")).isEmpty()


def test_rejects_non_power_of_two_bin_count():
    with pytest.raises(ValueError, match="powers of two"):
        MinHasher(bins=100)
