"""Tests for event scores, company profiles, statistics and trends."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from riskloom.operators.profiles import company_profiles, company_scores
from riskloom.operators.scoring import conform_events, score_events
from riskloom.operators.statistics import score_statistics
from riskloom.operators.trends import Schedule, forecast_score_decay, score_history
from riskloom.policy import ScoringPolicy
from tests.building import TODAY, days_ago, make_dataframe, incident, make_report
from tests.comparing import collect_sorted_rows

CUSTOM_POLICY = ScoringPolicy(
    ((2, 1.0), (10, 0.75), (45, 0.55)),
    floor_weight=0.3,
    top_events=3,
    medium_from=25,
    high_from=55,
)


def scored(spark, *incidents):
    return score_events(make_dataframe(spark, "incidents", list(incidents)), TODAY)


def reference_risk_score(
    incidents: list[dict], as_of: date, policy: ScoringPolicy
) -> tuple[float, str]:
    """Compute a company's expected risk score and level in plain Python."""

    def round_half_up(value: Decimal) -> Decimal:
        return value.quantize(Decimal("0.01"), ROUND_HALF_UP)

    def score_event(row: dict) -> Decimal:
        age_days = (as_of - row["published_at"].date()).days
        weight = next(
            (
                weight
                for max_age_days, weight in policy.recency_steps
                if age_days <= max_age_days
            ),
            policy.floor_weight,
        )
        return round_half_up(
            row["severity"]
            * 20
            * Decimal(str(row["confidence"]))
            * Decimal(str(weight))
        )

    top_scores = sorted(map(score_event, incidents))[-policy.top_events :]
    risk_score = float(round_half_up(sum(top_scores) / len(top_scores)))
    return (
        risk_score,
        ("LOW", "MEDIUM", "HIGH")[
            (risk_score >= policy.medium_from) + (risk_score >= policy.high_from)
        ],
    )


@pytest.fixture(scope="module")
def companies() -> dict[str, list[dict]]:
    rng = random.Random(3)
    incidents_by_company = defaultdict(list)
    for _ in range(400):
        name = f"Firm {int(rng.expovariate(0.1))}"
        timestamps = {
            "published_at": days_ago(rng.uniform(-40, 70)),
            "stored_at": days_ago(rng.uniform(-5, 50)),
        }
        incidents_by_company[name].append(
            incident(
                company_name=name,
                severity=rng.randint(1, 5),
                confidence=rng.randint(0, 1000) / 1000,
                **timestamps,
            )
        )
    return incidents_by_company


def test_age_is_counted_in_calendar_days(spark):
    events = scored(
        spark,
        *[
            incident(published_at=days_ago(days))
            for days in (-2, 0.001, 7, 7.001, 30.001)
        ],
    )
    assert collect_sorted_rows(events, "days_old", "event_risk_score") == [
        (-2, 30.0),
        (1, 30.0),
        (7, 30.0),
        (8, 24.0),
        (31, 18.0),
    ]


def test_company_score_averages_up_to_five_highest_event_scores(spark):
    alder_incidents = [
        incident(severity=severity, confidence=1.0)
        for severity in (5, 5, 5, 5, 5, 5, 1)
    ]
    birch_incidents = [
        incident(company_name="Birch"),
        incident(company_name="Birch", severity=4, confidence=0.6),
    ]
    assert collect_sorted_rows(
        company_scores(scored(spark, *alder_incidents, *birch_incidents))
    ) == [("Alder Works", 100.0, "HIGH", 7), ("Birch", 39.0, "LOW", 2)]


def test_profiles_break_ties_by_code_point_and_keep_companies_without_a_country(spark):
    category_country_pairs = [
        ("d", None),
        ("d", None),
        ("c", None),
        ("b", "austria"),
        ("a", "Zambia"),
    ]
    events = [
        incident(category=category, country=country)
        for category, country in category_country_pairs
    ]
    profiles = company_profiles(
        scored(spark, *events, incident(company_name="Birch", country=None))
    )
    assert collect_sorted_rows(
        profiles, "company_name", "top_categories", "country"
    ) == [
        ("Alder Works", ["d", "a", "b"], "Zambia"),
        ("Birch", ["financial"], None),
    ]


def test_statistics_use_interpolated_percentiles_and_population_stddev(spark):
    scores = spark.createDataFrame(
        [(1.0,), (2.0,), (4.0,), (9.0,)], "risk_score double"
    )
    assert collect_sorted_rows(score_statistics(scores)) == [(4.0, 3.0, 3.08, 7.5, 4)]


def test_conform_events_casts_compatible_types(spark):
    events = spark.sql(
        "SELECT 'Alder' company_name, 'financial' category, 4L severity, 0.1F confidence, "
        "TIMESTAMP_NTZ '2025-09-28 03:00:00' published_at"
    )
    conformed = conform_events(events)
    assert collect_sorted_rows(
        conformed, "severity", "confidence", "published_at", "country"
    ) == [(4, 0.1, datetime(2025, 9, 28, 3), None)]
    assert dict(conformed.dtypes)["severity"] == "int"


def test_score_events_rejects_missing_columns_and_incompatible_types(spark):
    with pytest.raises(
        ValueError, match="category is missing; severity is string, not int"
    ):
        score_events(
            make_dataframe(spark, "raw_reports", [make_report()]).drop("category")
        )


def test_score_history_matches_per_date_recompute(spark, companies):
    schedule = Schedule(TODAY - timedelta(days=39), TODAY, every_days=3)
    expected = []
    for as_of in (
        schedule.first + timedelta(days=offset) for offset in range(0, 40, 3)
    ):
        for name, incidents in companies.items():
            if known_incidents := [
                row for row in incidents if row["stored_at"].date() <= as_of
            ]:
                expected.append(
                    (
                        as_of,
                        name,
                        *reference_risk_score(known_incidents, as_of, CUSTOM_POLICY),
                        len(known_incidents),
                    )
                )
    incidents = make_dataframe(
        spark, "incidents", [row for rows in companies.values() for row in rows]
    )
    assert collect_sorted_rows(
        score_history(incidents, schedule, CUSTOM_POLICY)
    ) == sorted(expected)


def test_decay_forecast_matches_daily_recompute(spark, companies):
    expected = []
    for name, incidents in companies.items():
        dates = [TODAY + timedelta(days=offset) for offset in range(100)]
        risk_by_date = {
            as_of: reference_risk_score(incidents, as_of, CUSTOM_POLICY)
            for as_of in dates
        }
        score, level = risk_by_date[TODAY]
        if level != "LOW":
            first_downgrade = next(
                (
                    (as_of, *risk)
                    for as_of, risk in risk_by_date.items()
                    if risk[1] != level
                ),
                (None, None, None),
            )
            expected.append(
                (name, score, level, *first_downgrade, risk_by_date[dates[-1]][0])
            )
    incidents = make_dataframe(
        spark, "incidents", [row for rows in companies.values() for row in rows]
    )
    assert collect_sorted_rows(
        forecast_score_decay(incidents, TODAY, CUSTOM_POLICY)
    ) == sorted(expected)
