import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from riskloom.llm.elias_fano import EliasFano
from riskloom.llm.language_model import (
    NgramSettings,
    train_and_score,
    score_documents,
    train_model,
)
from riskloom.llm.mapped_files import memory_map_table
from riskloom.llm.ngram_trie import NgramTrie, distinct_columns
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sort_rows, generate_text
from tests.llm.plain import as_stored

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(
        f"{generate_text(n, n % 40, 60)} hot pair {generate_text(n + 500, 3, 900)}"
        for n in range(150)
    ),
    *EDGE_CASE_TEXTS,
]


def assert_scores(scores_df, expected: list[tuple]) -> None:
    actual, expected = sort_rows(scores_df.collect()), sort_rows(expected)
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    np.testing.assert_allclose(
        [row[5:] for row in actual], [row[5:] for row in expected], rtol=1e-9
    )


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 2**50) | st.integers(0, 40), max_size=300),
    st.lists(st.integers(0, 2**51), max_size=20),
)
def test_elias_fano_round_trip_and_successor_lookup(values, probes):
    values = np.sort(np.array(values, np.int64))
    encoded = EliasFano.encode(values)
    targets = np.concatenate([values, values + 1, np.array(probes, np.int64)])
    indices, is_match = encoded.successor(targets)
    assert encoded[np.arange(len(values))].tolist() == values.tolist()
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_match.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_is_compact():
    encoded = EliasFano.encode(
        np.sort(np.random.default_rng(1).integers(0, 2**10 * 50_000, 50_000))
    )
    assert (
        8 * (encoded.low.nbytes + encoded.high.nbytes + encoded.ones_before.nbytes)
        < 14 * 50_000
    )


def test_ngrams_with_large_ids_do_not_collide():
    ngrams = np.random.default_rng(1).choice([0, 1, 2**39, 2**40], (4, 500))
    unique_indices, inverse_indices = distinct_columns(ngrams)
    assert ngrams[:, unique_indices].tolist() == np.unique(ngrams, axis=1).tolist()
    assert ngrams[:, unique_indices][:, inverse_indices].tolist() == ngrams.tolist()


@pytest.mark.parametrize(
    "context", [("hot", "pair"), ("da", "da"), ("never", "seen"), ("the beginning",)]
)
def test_probabilities_sum_to_one_within_quantization_error(context):
    for stored, tolerance in ((float, 1e-9), (as_stored, 0.04)):
        model = plain.NgramModel(TEXTS, 3, stored)
        total = sum(
            model.probability(context, token)
            for token in [*model.vocabulary, "any unknown word"]
        )
        assert total == pytest.approx(1, abs=tolerance)


@pytest.mark.parametrize(
    "form",
    [
        NgramSettings(3, block_bytes=3000, shard_size=320),
        NgramSettings(2),
        NgramSettings(5, shard_size=640),
    ],
)
def test_scores_match_reference_regardless_of_sharding(spark, form):
    rows = [*enumerate(TEXTS), (11, TEXTS[11]), (None, TEXTS[12])]
    train_mask = [doc_id is not None and doc_id % 7 != 0 for doc_id, _ in rows]
    model = plain.NgramModel(
        [
            text
            for (_, text), is_train in zip(rows, train_mask, strict=True)
            if is_train
        ],
        form.order,
        as_stored,
    )
    expected = [
        (doc_id, not is_train, *model.scores(text))
        for (doc_id, text), is_train in zip(rows, train_mask, strict=True)
    ]
    assert_scores(
        train_and_score(documents(spark, rows), expr("doc_id % 7 != 0"), form), expected
    )


def test_saved_model_is_memory_mapped_and_scores_new_documents(spark, tmp_path):
    model_dir = str(tmp_path / "a model")
    train_model(
        documents(spark, enumerate(TEXTS)), model_dir, NgramSettings(shard_size=320)
    )
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "hot pair unheard-of",
                *(generate_text(n + 900, 500, 80) for n in range(12)),
            ]
        )
    )
    model = plain.NgramModel(TEXTS, 3, as_stored)
    assert_scores(
        score_documents(documents(spark, rows), model_dir),
        [(n, True, *model.scores(text)) for n, text in rows],
    )

    trie = NgramTrie.from_table(
        memory_map_table(Path(model_dir, "tries/0.arrow").as_uri())
    )
    assert not trie.levels[-1].words.low.flags.owndata and not list(
        Path(model_dir).rglob("*.tmp")
    )
    with pytest.raises(FileExistsError):
        train_model(documents(spark, []), model_dir)


def test_held_out_text_scores_higher_than_shuffled_text(spark):
    rng = random.Random(1)
    phrases = [generate_text(seed, 4, 300) for seed in range(30)]
    texts = [" ".join(rng.choices(phrases, k=20)) for _ in range(61)]
    rows = [*enumerate(texts), (61, " ".join(rng.sample(texts[60].split(), 80)))]
    original, shuffled = (
        train_and_score(documents(spark, rows), expr("doc_id < 60"))
        .orderBy("doc_id")
        .tail(2)
    )
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert original.score > original.base_score > shuffled.score


def test_handles_empty_training_set_and_empty_input(spark):
    assert_scores(
        train_and_score(documents(spark, [(1, "a b")]), lit(False)),
        [(1, True, 3, 0, 0, 0.0, 0.0)],
    )
    assert_scores(train_and_score(documents(spark, []), lit(True)), [])
