"""Tests for document quality scoring. All low-quality and toxic text is synthetic."""

import random

from riskloom.llm.quality import score_document_quality
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table

DOCS_SCHEMA = "doc_id long, text string, source string, lang string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def example(seed: int) -> tuple[str, int, int]:
    """Generate a labeled ``(text, quality, toxic)`` example."""
    rng = random.Random(seed)
    words = generate_text(seed, rng.choice([20, 100, 600])).split()
    category = seed % 10
    if category == 0:
        return " ".join(f"{word.upper()}!!" for word in words), 0, 0
    if category == 1:
        return " ".join(word for word in words[:20] for _ in range(9)), 0, 0
    if category == 2:
        for i in rng.sample(range(len(words)), 2 + len(words) // 50):
            words[i] = rng.choice(["zonkhead,", "Zonkheads", "vlurp"])
    return " ".join(words), 1, int(category == 2)


def collect_quality_results(
    spark, docs: list[tuple], labels: list[tuple], **options
) -> list:
    input_dfs = table(spark, docs, DOCS_SCHEMA), table(spark, labels, LABELS_SCHEMA)
    return score_document_quality(*input_dfs, "source", "lang", **options).collect()


def test_classifies_held_out_documents_with_capped_training_sample(spark):
    examples = [example(seed) for seed in range(900)]
    docs = [(n, text, f"site{n % 7}", "en") for n, (text, _, _) in enumerate(examples)]
    labels = [
        (n, quality, toxic) for n, (_, quality, toxic) in enumerate(examples[:500])
    ]
    docs += [
        (900, generate_text(1, 100_000), "site0", "en"),
        (901, f"{generate_text(2, 2000)} {'vlurp ' * 60}", "site0", "en"),
    ]
    keep_by_id = {
        row.doc_id: row.keep
        for row in collect_quality_results(spark, docs, labels, max_training_rows=300)
    }
    assert (
        sum(keep_by_id[n] == (examples[n][1:] == (1, 0)) for n in range(500, 900))
        >= 396
    )
    assert keep_by_id[900] and not keep_by_id[901]


def test_site_quality_determines_prediction_for_identical_texts(spark):
    sites = (
        [("good", "a", 1)] * 60
        + [("bad", "a", 0)] * 30
        + [("bad", "b", 0)] * 30
        + [("sparse", "a", 0)]
    )
    sites += [("mixed", "news", 1)] * 30 + [("mixed", "ads", 0)] * 30
    unlabeled = [
        ("good", "new"),
        ("bad", "new"),
        ("mixed", "news"),
        ("mixed", "ads"),
        ("sparse", "a"),
        ("bad", "a"),
    ]
    docs = [
        (n, "the same words", *site[:2]) for n, site in enumerate(unlabeled + sites)
    ]
    labels = [(n, site[2], 0) for n, site in enumerate(sites, len(unlabeled))]
    rows_by_id = {
        row.doc_id: row for row in collect_quality_results(spark, docs, labels)
    }
    assert [rows_by_id[n].keep for n in range(4)] == [True, False, True, False]
    assert rows_by_id[5].site_quality < rows_by_id[4].site_quality < 0.5


def test_handles_edge_case_documents_and_labels(spark):
    docs = [(n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)] * 2 + [
        (None, "no id", "s", "en")
    ]
    rows = collect_quality_results(spark, docs, [])
    assert len(rows) == len(docs)
    assert {row.doc_id for row in rows if not row.keep} == {0, 1, 2}

    labels = [
        (8, 1, 0),
        (8, 0, None),
        (3, None, None),
        (4, 1, 0),
        (5, 1, 0),
        (0, 1, 0),
        (77, 0, 1),
        (None, 0, 0),
    ]
    rows = collect_quality_results(spark, docs, labels)
    assert len(rows) == len(docs) and all(0 <= row.quality <= 1 for row in rows)
    assert {row.keep for row in rows if row.doc_id == 8} == {False}
    assert collect_quality_results(spark, [], labels) == []
