"""Integration tests for the jobs and the corpus pipeline on the sample tables."""

import hashlib
import math
import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from riskloom.llm import jobs
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, sort_rows, generate_text, table

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def read(data_dir: str | Path, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(Path(data_dir, name), columns=list(columns))
            .to_pydict()
            .values(),
            strict=True,
        )
    )


@pytest.fixture(scope="module")
def docs(sample_dir) -> list[tuple]:
    return read(sample_dir, "documents.parquet", "doc_id", "text")


def test_url_verdicts(spark, sample_dir):
    verdicts = jobs.url_verdicts(spark, sample_dir).collect()
    pages = read(sample_dir, "pages.parquet", "page_id", "url")
    assert sort_rows(row[:2] for row in verdicts) == sort_rows(
        (page_id, url.split("/")[2]) for page_id, url in pages
    )
    assert {row.verdict for row in verdicts} == {"allow", "block"}
    assert len({row.bad_rate for row in verdicts}) > 3


def test_packed_pieces_have_low_padding_overhead(spark, sample_dir):
    sequence_lengths = {}
    for piece in jobs.packed_pieces(spark, sample_dir).orderBy("offset").collect():
        assert piece.offset == sequence_lengths.get(piece.sequence_id, 0)
        sequence_lengths[piece.sequence_id] = piece.offset + piece.length
    assert max(sequence_lengths.values()) <= 1024
    assert sum(sequence_lengths.values()) > 0.995 * 1024 * len(sequence_lengths)


def test_sampled_segmentations_decode_exactly(spark, sample_dir, docs):
    samples_df = jobs.sampled_segmentations(spark, sample_dir)
    assert tuple(
        samples_df.selectExpr(
            "count(DISTINCT doc_id)", "bool_and(decodes_exactly)"
        ).first()
    ) == (len(docs), True)


def test_language_model_scores(spark, sample_dir, docs):
    held_out = {
        doc_id: text
        for doc_id, text in docs
        if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    model = plain.NgramModel(
        [text for doc_id, text in docs if doc_id not in held_out], 3
    )
    scored_rows = (
        jobs.language_model_scores(spark, sample_dir).filter("held_out").collect()
    )
    assert {row.doc_id for row in scored_rows} == held_out.keys()
    for row in scored_rows:
        assert row[2:] == pytest.approx(model.scores(held_out[row.doc_id]), rel=1e-9)
    assert sum(row.score for row in scored_rows) > sum(
        row.base_score for row in scored_rows
    )


def test_nearest_embeddings(spark, sample_dir):
    rows = read(sample_dir, "embeddings.parquet", "vec_id", "embedding")
    vectors = {vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in rows}
    expected = plain.exact_top_k(
        {n: vector for n, vector in vectors.items() if n % 50 == 0}, vectors, 5
    )
    assert sort_rows(jobs.nearest_embeddings(spark, sample_dir).collect()) == expected


def test_simhash_groups(spark, sample_dir, docs):
    fingerprints = [(doc_id, plain.simhash(text)) for doc_id, text in docs]
    component_ids = plain.components(fingerprints, 3)
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints
    ]
    assert sort_rows(jobs.simhash_groups(spark, sample_dir).collect()) == sort_rows(
        expected
    )


def test_substring_dedup_stats(spark, sample_dir, docs, tmp_path):
    rows = [*docs, *enumerate([*EDGE_CASE_TEXTS, " a \n b\n c \t"], 10**6)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = []
    for (doc_id, text), retained_words in zip(
        rows, plain.deduplicate_passages(rows, 13), strict=True
    ):
        num_words = len(plain.words(text))
        expected.append(
            (
                doc_id,
                num_words,
                num_words - len(retained_words),
                hashlib.sha256(" ".join(retained_words).encode()).hexdigest(),
            )
        )
    assert sort_rows(
        jobs.substring_dedup_stats(spark, str(tmp_path)).collect()
    ) == sort_rows(expected)


def test_pipeline_applies_every_stage(spark, sample_dir, tmp_path):
    sequences = corpus_pipeline.run(spark, sample_dir, str(tmp_path)).collect()
    filtered_docs, deduped_docs, trimmed_docs = (
        read(tmp_path, name, "doc_id", "text") for name, _ in corpus_pipeline.STAGES[:3]
    )

    labels = read(sample_dir, "labels.parquet", "doc_id", "quality", "toxic")
    assert sum(
        (doc_id in dict(filtered_docs)) == (quality > toxic)
        for doc_id, quality, toxic in labels
    ) > 0.97 * len(labels)
    component_ids = plain.components(
        [(doc_id, plain.simhash(text)) for doc_id, text in filtered_docs], 3
    )
    assert dict(deduped_docs).keys() == set(component_ids.values())
    expected_words = {
        doc_id: words
        for (doc_id, _), words in zip(
            deduped_docs, plain.deduplicate_passages(deduped_docs, 13), strict=True
        )
        if words
    }
    assert {
        doc_id: plain.words(text) for doc_id, text in trimmed_docs
    } == expected_words
    assert {
        doc_id for sequence in sequences for doc_id in sequence.doc_ids
    } == expected_words.keys()


@pytest.mark.parametrize(
    ("stage", "survivors"),
    [
        (corpus_pipeline.drop_unfit, [3, 3, 4, 5]),
        (corpus_pipeline.drop_near_duplicates, [1, 3, 5]),
        (corpus_pipeline.cut_repeated_passages, [None, 1, 2, 3, 3, 5]),
    ],
)
def test_stages_preserve_schema_on_edge_case_and_empty_input(
    spark, tmp_path, stage, survivors
):
    spark.sql("SELECT 3L AS doc_id, 1 AS quality, 0 AS toxic").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    passage = generate_text(1, 60)
    texts = [
        (1, None),
        (2, ""),
        (3, passage),
        (3, passage),
        (4, passage),
        (5, f"{generate_text(2, 50_000)} {passage}"),
    ]
    texts.append((None, "no id"))
    input_df = table(
        spark,
        [
            (doc_id, text, None, None, len(text) if text else None)
            for doc_id, text in texts
        ],
        DOCS_SCHEMA,
    )
    result_df = stage(spark, input_df, str(tmp_path))
    rows = result_df.collect()
    assert result_df.dtypes == input_df.dtypes
    assert sort_rows(row[:1] for row in rows) == [(doc_id,) for doc_id in survivors]
    assert all(
        set(row[5:]) == {"extra"} and (row.n_chars or 0) == len(row.text or "")
        for row in rows
    )
    assert stage(spark, input_df.limit(0), str(tmp_path)).isEmpty()
