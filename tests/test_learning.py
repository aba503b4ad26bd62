"""Tests that models perform well on holdout data and that holdout data does not leak into training."""

import random
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import col, lower, when

from riskloom.functions.fields import CATEGORIES
from riskloom.functions.times import utc_timestamp_literal
from riskloom.learning import forecast, repairs
from riskloom.learning.name_matching import predict_name_matches
from riskloom.learning.outliers import detect_outlier_reports
from riskloom.learning.segments import segment_companies
from riskloom.learning.themes import NO_THEME, discover_themes
from riskloom.operators.validation import accepted, validate
from riskloom.plans.inputs import TRAINING_CUTOFF, load_validated_reports
from riskloom.sources.tables import read_table
from tests.building import days_ago, make_dataframe, incident, make_report
from tests.comparing import collect_sorted_rows, collect_sql_rows


def overwrite_from_cutoff(df, timestamp_col: str, target_col: str, value):
    """Set ``target_col`` to ``value`` for rows at or after the training cutoff."""
    return df.withColumn(
        target_col,
        when(
            col(timestamp_col) >= utc_timestamp_literal(TRAINING_CUTOFF), value
        ).otherwise(col(target_col)),
    )


def make_word(index: int, vocab_size: int) -> str:
    """Return a synthetic word from a vocabulary of ``vocab_size`` words."""
    return "w" + "".join(
        chr(ord("a") + int(digit)) for digit in str(index % vocab_size)
    )


def test_category_model_trains_only_on_reports_before_cutoff(
    spark, sample_dir, tmp_path
):
    reports = load_validated_reports(spark, sample_dir)
    predictions = repairs.predict_category(reports, TRAINING_CUTOFF, str(tmp_path))
    rows = collect_sorted_rows(predictions)
    accuracy = mean(
        actual == predicted
        for _, kind, actual, predicted, _ in rows
        if kind == "holdout"
    )
    assert accuracy >= 0.75
    assert spark.read.parquet(
        f"{tmp_path}/category_model_quality"
    ).first().accuracy == pytest.approx(accuracy)
    assert all(
        predicted in CATEGORIES and 0 <= probability <= 1
        for *_, predicted, probability in rows
    )
    unknown_category_reports = reports.filter(
        "reason_code = 'unknown_category' AND description IS NOT NULL"
    )
    assert collect_sorted_rows(
        predictions.filter("kind = 'repair' AND actual IS NULL"), "report_id"
    ) == collect_sorted_rows(unknown_category_reports, "report_id")

    relabelled = overwrite_from_cutoff(reports, "received_at", "category", "financial")
    relabelled_predictions = repairs.predict_category(
        relabelled, TRAINING_CUTOFF, str(tmp_path)
    )
    assert collect_sorted_rows(
        relabelled_predictions.drop("actual")
    ) == collect_sorted_rows(predictions.drop("actual"))


def test_severity_model_beats_median_baseline_without_label_leakage(
    spark, sample_dir, tmp_path
):
    reports = load_validated_reports(spark, sample_dir)
    rows = collect_sorted_rows(
        repairs.predict_severity(reports, TRAINING_CUTOFF, str(tmp_path))
    )
    holdout = [
        (actual, predicted) for _, kind, actual, predicted in rows if kind == "holdout"
    ]
    baseline_mae = min(
        mean(abs(actual - constant) for actual, _ in holdout)
        for constant in range(1, 6)
    )
    assert (
        mean(abs(actual - predicted) for actual, predicted in holdout)
        <= 0.7 * baseline_mae
    )
    assert all(1 <= predicted <= 5 for *_, predicted in rows)
    assert (
        len(rows) - len(holdout)
        == reports.filter("reason_code = 'invalid_severity'").count()
    )

    relabelled_predictions = repairs.predict_severity(
        overwrite_from_cutoff(reports, "received_at", "severity", 1),
        TRAINING_CUTOFF,
        str(tmp_path),
    )
    assert [
        row[-1] for row in collect_sorted_rows(relabelled_predictions)
    ] == pytest.approx([row[-1] for row in rows], abs=1e-5)


@pytest.mark.parametrize(
    ("training", "category", "severity"),
    [(0, None, None), (1, "fraud_reputation", 4.0)],
)
def test_repair_models_handle_zero_or_one_training_rows(
    spark, tmp_path, training, category, severity
):
    train_rows = [
        make_report(
            received_at=days_ago(90), category="fraud", severity="4", description="42"
        )
    ] * training
    reports = validate(
        make_dataframe(
            spark,
            "raw_reports",
            [*train_rows, make_report(description="Шум", source=None)],
        )
    )
    assert collect_sorted_rows(
        repairs.predict_category(reports, TRAINING_CUTOFF, str(tmp_path)), "predicted"
    ) == [(category,)]
    assert collect_sorted_rows(
        repairs.predict_severity(reports, TRAINING_CUTOFF, str(tmp_path)), "predicted"
    ) == [(severity,)]


def test_repair_models_learn_rare_word_and_source_with_large_vocabulary(
    spark, tmp_path, caplog
):
    texts = [
        " ".join(make_word(40 * i + offset, 2500) for offset in range(40))
        for i in range(500)
    ]
    train_rows = [
        make_report(description=text, category=name, severity="2")
        for text in texts
        for name in ("cyber", "fraud")
    ]
    train_rows += [make_report(description="zebra", category="fraud", severity="5")] * 8
    train_rows += [
        make_report(description="quiet", source="Rare Post", severity="5")
    ] * 10
    train_rows += [make_report(description="quiet", severity="2")] * 100
    holdout_rows = [
        make_report(description="zebra"),
        make_report(description=None, source="Rare Post"),
        make_report(description="unseen"),
    ]
    reports = validate(
        make_dataframe(
            spark,
            "raw_reports",
            [row | {"received_at": days_ago(90)} for row in train_rows] + holdout_rows,
        )
    )
    rare_word, unseen_word = collect_sorted_rows(
        repairs.predict_category(reports, TRAINING_CUTOFF, str(tmp_path))
    )
    assert (rare_word[3], unseen_word[3]) == ("fraud_reputation", "cybersecurity")
    rare_word, rare_source, unseen_word = collect_sorted_rows(
        repairs.predict_severity(reports, TRAINING_CUTOFF, str(tmp_path))
    )
    assert min(rare_word[3], rare_source[3]) > unseen_word[3] + 0.4
    assert "not settled" not in caplog.text


def test_forecast_meets_auc_threshold_without_data_leakage(spark, sample_dir, tmp_path):
    incidents = read_table(spark, sample_dir, "incidents")
    rows = collect_sorted_rows(
        forecast.predict_severe_incident(incidents, TRAINING_CUTOFF, str(tmp_path))
    )
    positives, negatives = (
        [probability for *_, actual, probability in rows if actual == label]
        for label in (True, False)
    )
    auc = mean((pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives)
    assert auc >= 0.75
    assert spark.read.parquet(f"{tmp_path}/severe_incident_model_quality").first()[
        0
    ] == pytest.approx(auc)

    pre_cutoff_incidents = incidents.filter(
        col("stored_at") < utc_timestamp_literal(TRAINING_CUTOFF)
    )
    pre_cutoff_predictions = collect_sorted_rows(
        forecast.predict_severe_incident(
            pre_cutoff_incidents, TRAINING_CUTOFF, str(tmp_path)
        )
    )
    assert [row[-1] for row in pre_cutoff_predictions] == pytest.approx(
        [row[-1] for row in rows], abs=1e-5
    )


def test_name_matching_ignores_order_case_and_holdout_labels(
    spark, sample_dir, tmp_path
):
    reviews = read_table(spark, sample_dir, "name_reviews")
    predictions = predict_name_matches(reviews, TRAINING_CUTOFF, str(tmp_path))
    assert (
        mean(
            is_correct
            for (is_correct,) in collect_sorted_rows(
                predictions.filter("kind = 'holdout'"), "actual = predicted"
            )
        )
        >= 0.85
    )

    swapped = reviews.withColumns(
        {"name_a": lower("name_b"), "name_b": col("name_a")}
    ).repartition(3)
    swapped_predictions = predict_name_matches(
        overwrite_from_cutoff(swapped, "queued_at", "same_company", 1),
        TRAINING_CUTOFF,
        str(tmp_path),
    )
    assert collect_sorted_rows(
        swapped_predictions, "review_id", "probability"
    ) == collect_sorted_rows(predictions, "review_id", "probability")


def test_segments_are_compact_converged_and_deterministic(spark, sample_dir, tmp_path):
    incidents = read_table(spark, sample_dir, "incidents")
    rows = collect_sorted_rows(segment_companies(incidents, str(tmp_path)))
    share_exprs = ", ".join(f"avg((category = '{name}')::INT)" for name in CATEGORIES)
    expected = collect_sql_rows(
        f"SELECT company_name, count(*), {share_exprs} FROM incidents GROUP BY 1 HAVING count(*) >= 5",
        sample_dir,
    )
    assert [row[:2] for row in rows] == [row[:2] for row in expected]

    features = np.array([row[2:] for row in expected])
    segments = np.array([row[2] for row in rows])
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(6)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(rows)), segments]
    assert [row[3] for row in rows] == pytest.approx(assigned_distances)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert (
        assigned_distances.sum()
        <= 0.5 * ((features - features.mean(axis=0)) ** 2).sum()
    )
    assert np.array(
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/segment_centres"))
    )[:, 2:] == pytest.approx(centroids)
    assert [
        row[2]
        for row in collect_sorted_rows(
            segment_companies(incidents.repartition(7), str(tmp_path))
        )
    ] == list(segments)


def test_recovers_synthetic_themes_and_excludes_boilerplate(spark):
    category_by_theme = {
        "ransom lock": "cybersecurity",
        "phishing mail": "cybersecurity",
        "bond default": "financial",
        "port strike": "supply_chain",
    }
    rows = [
        incident(
            category=category,
            description=f"Sources say a {theme} hit the plant",
            company_name=f"Firm {i % 3}",
        )
        for theme, category in category_by_theme.items()
        for i in range(40)
    ]
    noise_rows = [
        incident(description=None),
        incident(description=" ".join(category_by_theme), category="cybersecurity"),
    ]
    themes = discover_themes(
        make_dataframe(spark, "incidents", rows + noise_rows), min_incidents=10
    ).collect()
    actual = {
        frozenset(row.typical_words): (
            row.category,
            row.incident_count,
            row.company_count,
        )
        for row in themes
    }
    assert actual == {
        frozenset(): ("cybersecurity", 2, 1),
        **{
            frozenset(theme.split()): (category, 40, 3)
            for theme, category in category_by_theme.items()
        },
    }
    assert all(
        row.top_companies[0] == "Firm 0" for row in themes if row.theme != NO_THEME
    )


def test_recovers_synthetic_themes_when_distinct_descriptions_outnumber_clusters(spark):
    rng = random.Random(3)
    vocabularies = [
        [make_word(20 * theme + n, 1000) for n in range(14)] for theme in range(12)
    ]
    rows = [
        incident(
            category=CATEGORIES[theme % 6],
            description=" ".join([*vocabulary[:5], *rng.sample(vocabulary[5:], 2)]),
        )
        for theme, vocabulary in enumerate(vocabularies)
        for _ in range(150)
    ]
    assert len({frozenset(row["description"].split()) for row in rows}) > 400
    themes = discover_themes(make_dataframe(spark, "incidents", rows)).collect()
    assert {frozenset(row.typical_words[:5]): row.incident_count for row in themes} == {
        frozenset(vocabulary[:5]): 150 for vocabulary in vocabularies
    }


def test_flags_injected_outliers_but_not_values_typical_for_source(spark):
    rng = random.Random(8)

    def make_typical_report(**overrides) -> dict:
        defaults = {
            "severity": rng.choice("12"),
            "confidence": f"0.{rng.randint(70, 90)}",
        }
        return (
            make_report(**defaults, received_at=days_ago(rng.uniform(0, 0.5)))
            | overrides
        )

    outliers = [
        make_typical_report(severity="5"),
        make_typical_report(confidence="0.05"),
        make_typical_report(description="Qxz vbn plm"),
        make_typical_report(published_at="1-1-2019"),
    ]
    low_confidence_reports = [
        make_typical_report(source="Rumour Mill", confidence=f"0.{rng.randint(40, 45)}")
        for _ in range(20)
    ]
    events = accepted(
        validate(
            make_dataframe(
                spark,
                "raw_reports",
                outliers
                + low_confidence_reports
                + [make_typical_report() for _ in range(800)],
            )
        )
    )
    assert collect_sorted_rows(
        detect_outlier_reports(events), "report_id", "unusual_in"
    ) == [
        (1, ["severity"]),
        (2, ["confidence"]),
        (3, ["wording"]),
        (4, ["timing"]),
    ]
