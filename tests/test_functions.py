"""Tests for column-level cleaning, parsing and scoring functions."""

import re
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import lit, timestamp_micros

from riskloom.functions import fields, scores, text, times
from riskloom.policy import ScoringPolicy
from tests.comparing import collect_sorted_rows

MARCH_4 = datetime(2025, 3, 4)

CASES = {
    fields.display_name: {
        " Alder \u00a0\tWorks, ": "Alder Works",
        "Alder ,": "Alder ",
        ",,": None,
        "null": "null",
    },
    fields.company_key: {
        "Alder Pvt. Ltd.": "alder",
        "Alder PVTLTD": "alder",
        "Alder, Inc. ": "alder",
        "Alder Co Ltd": "alder co",
        "Alderco": "alderco",
        "Caféco": "caf co",
        "\U00020bb7Inc": "inc",
        "Alder_co": "alder co",
        "Alder Corporation": "alder corporation",
        "A&B-2 LLP": "a b 2",
        "Co": "",
        "Берёза": "",
    },
    fields.category: {
        **{name: name for name in fields.CATEGORIES},
        "Legal-Regulatory": "legal_regulatory",
        "_supply\u2003-\tCHAIN ": "supply_chain",
        "supplychain": None,
        "": None,
    },
    fields.country: {
        "U.S.": "United States",
        " united\tARAB emirates": "United Arab Emirates",
        "GUINEA-BISSAU": "Guinea-Bissau",
        "côte d'ivoire": "Côte D'Ivoire",
        "GB": "Gb",
        " N/A ": None,
    },
    fields.severity: {
        "+4": 4,
        "\u00a004 ": 4,
        **dict.fromkeys(["4.0", "0", "6", "-1", "high", "٤", "99999999999", ""]),
    },
    fields.confidence: {
        **{"0": 0.0, "-0": 0.0, "1.": 1.0, " .5\n": 0.5, "5e-1": 0.5},
        **dict.fromkeys(
            [
                "1.4",
                "-0.2",
                "NaN",
                "inf",
                "0,6",
                "85%",
                "0.5d",
                "0x1p-1",
                "1e999",
                ".",
                "",
            ]
        ),
    },
    text.optional_text: {
        "\t\u00a0": None,
        " NONE\n": None,
        "n/a": None,
        "none left": "none left",
        "a\r\n b ": "a b",
    },
    times.parse_time: {
        "2025-03-04T10:30:00Z": datetime(2025, 3, 4, 10, 30),
        " 2025-3-4t1:2:3z": datetime(2025, 3, 4, 1, 2, 3),
        "2025-03-04  10:30:00": datetime(2025, 3, 4, 10, 30),
        "2025/09/28 03:00": datetime(2025, 9, 28, 3),
        "1-1-0001": datetime(1, 1, 1),
        "10-10-1582": datetime(1582, 10, 10),
        **dict.fromkeys(["4-3-2025", "MARCH\u00a04, 2025", "04 mar 2025"], MARCH_4),
        **dict.fromkeys(
            [
                "2025-03-04",
                "31-02-2025",
                "2025-03-04 24:00:00",
                "2025-03-04 23:59:60",
                "1-1-0000",
                "",
            ]
        ),
        **dict.fromkeys(
            [
                "Mar 4, 2025",
                "4 March 2025",
                "4-3-25",
                "004-3-2025",
                "2025-03-04T10:30:00.5Z",
            ]
        ),
        **dict.fromkeys(["2025-03-04T10:30:00+00:00", "4-3-2025March 4, 2025"]),
    },
}


def apply_rule(spark, rule, values, data_type="string") -> list:
    df = spark.createDataFrame(
        list(enumerate(values)), f"position int, value {data_type}"
    )
    return [
        result
        for _, result in collect_sorted_rows(df.select("position", rule("value")))
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("rule", CASES, ids=lambda rule: rule.__name__)
def test_cleaning_rule(spark, configure, rule, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    cases = CASES[rule] | {None: None}
    assert dict(zip(cases, apply_rule(spark, rule, cases), strict=True)) == cases


def test_description_key_removes_punctuation_without_collapsing_spaces(spark):
    assert apply_rule(
        spark, fields.description_key, ["A - b", "a-b", "a b!", None]
    ) == ["a  b", "ab", "a b", ""]


def test_whitespace_definition_matches_python(spark):
    characters = "x".join(map(chr, range(1, 0x3100)))
    assert apply_rule(spark, text.squish, [characters]) == [
        re.sub(r"\s", " ", characters)
    ]


def test_title_case_matches_python(spark):
    names = [
        "o'neil 2nd-hand",
        "ÖSTERREICH",
        "日本japan",
        "ΕΛΛΑΣ",
        "straße",
        "a.b.c",
        "(x)y",
    ]
    names += ["ΑΣ'Α", "ΑΣ.Α ΑΣ'", "Σ'Α"]
    assert apply_rule(spark, text.title_case, names) == [name.title() for name in names]


def test_supports_custom_category_spellings_and_time_formats(spark):
    assert apply_rule(
        spark,
        lambda value: fields.category(value, {"hack": "cybersecurity"}),
        ["HACK", "cyber"],
    ) == [
        "cybersecurity",
        None,
    ]
    date_only_formats = [times.TimeFormat("yyyy-MM-dd", r"\d{4}-\d\d-\d\d")]
    assert apply_rule(
        spark, lambda value: times.parse_time(value, date_only_formats), ["2025-03-04"]
    ) == [MARCH_4]


def test_utc_dates_round_down_before_and_after_epoch(spark):
    days = apply_rule(
        spark,
        lambda value: times.utc_date(timestamp_micros(value)),
        [-1, 0, 86_399_999_999],
        "bigint",
    )
    assert days == [date(1969, 12, 31), date(1970, 1, 1), date(1970, 1, 1)]


def test_as_of_dates_are_utc_and_default_to_today():
    assert times.as_of_date(
        datetime(2025, 7, 1, 3, tzinfo=timezone(timedelta(hours=5)))
    ) == date(2025, 6, 30)
    assert (
        datetime.now(UTC).date() <= times.as_of_date(None) <= datetime.now(UTC).date()
    )


def test_recency_weight_decreases_after_7_and_30_days(spark):
    assert apply_rule(
        spark, scores.recency_weight, [-1, 7, 8, 30, 31, None], "int"
    ) == [1.0, 1.0, 0.8, 0.8, 0.6, None]


def test_risk_level_thresholds_are_40_and_70(spark):
    levels = apply_rule(
        spark, scores.risk_level, [39.99, 40.0, 69.99, 70.0, None], "double"
    )
    assert levels == ["LOW", "MEDIUM", "MEDIUM", "HIGH", None]


def test_event_scores_match_decimal_half_up_rounding(spark):
    events = spark.range(40_001).selectExpr(
        "id / 40000 AS confidence", "explode(sequence(1, 5)) AS severity"
    )
    events = events.selectExpr("*", "explode(array(1D, 0.8D, 0.6D)) AS weight")
    scored = events.withColumn(
        "score", scores.event_score("severity", "confidence", "weight")
    )
    for row in scored.toArrow().to_pylist():
        exact = (
            row["severity"]
            * 20
            * Decimal(repr(row["confidence"]))
            * Decimal(repr(row["weight"]))
        )
        assert row["score"] == float(
            exact.quantize(Decimal("0.01"), ROUND_HALF_UP)
        ), row


def test_event_score_is_capped_and_propagates_null(spark):
    policy = ScoringPolicy(points_per_severity=50)
    scored = apply_rule(
        spark,
        lambda value: scores.event_score(value, lit(1.0), lit(1.0), policy),
        [1, 5, None],
        "int",
    )
    assert scored == [50.0, 100.0, None]


def test_mean_score_rounds_half_up(spark):
    assert apply_rule(
        spark,
        scores.mean_score,
        [[40.16, 35.41], [0.01, 0.0, 0.0], []],
        "array<double>",
    ) == [37.79, 0, None]


@pytest.mark.parametrize(
    "settings",
    [
        {"recency_steps": ()},
        {"recency_steps": ((9, 1.0), (3, 0.8))},
        {"floor_weight": 0.9},
        {"top_events": 0},
        {"high_from": 30},
    ],
)
def test_rejects_invalid_scoring_policies(settings):
    with pytest.raises(ValueError):
        ScoringPolicy(**settings)
