"""Summary statistics for company scores and scored events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.functions.times import utc_date, utc_month
from riskloom.operators.ranking import running_total
from riskloom.operators.search import top_companies_by_risk, risk_sort_order
from riskloom.policy import DEFAULT_POLICY, ScoringPolicy


def score_statistics(companies: DataFrame) -> DataFrame:
    """Return one row with the exact mean, median, population standard deviation and 90th percentile of the scores.

    Empty input returns zeros. Companies are pre-aggregated by score, which leaves at most 10,001 rows to summarise.
    """
    histogram = companies.groupBy(expr("rint(risk_score * 100) AS hundredths")).agg(
        expr("count(*) AS companies")
    )
    mean_sql = "sum(hundredths * companies) / sum(companies)"
    metrics = {
        "mean": mean_sql,
        "median": "percentile(hundredths, 0.5, companies)",
        "std_dev": f"sqrt(abs(sum(hundredths * hundredths * companies) / sum(companies) - pow({mean_sql}, 2)))",
        "p90": "percentile(hundredths, 0.9, companies)",
    }
    rounded_metrics = [
        f"coalesce(rint(round({sql}, 7)) / 100, 0) AS {name}"
        for name, sql in metrics.items()
    ]
    return histogram.selectExpr(
        *rounded_metrics, "coalesce(sum(companies), 0) AS count"
    )


def leaderboard(companies: DataFrame, limit: int = 10) -> DataFrame:
    """Return the highest-risk companies with their rank, risk level and a two-decimal ``label`` for charts."""
    return top_companies_by_risk(companies, limit).selectExpr(
        "place",
        "company_name",
        "risk_score",
        "risk_level",
        "string(CAST(risk_score AS decimal(5, 2))) AS label",
    )


def rank_companies(profiles: DataFrame) -> DataFrame:
    """Rank companies overall (``place``) and by country (``country_place``). Null countries form one group."""
    ranked = running_total(profiles, [], risk_sort_order(), "1", "place")
    return running_total(ranked, ["country"], ["place"], "1", "country_place")


def country_category_rollup(
    scored: DataFrame, policy: ScoringPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate event risk over a cube of country and category.

    ``grain`` identifies the grouping set, and rolled-up dimensions are labelled ``ALL``.
    """
    per_company = scored.groupBy(
        expr("coalesce(country, '') AS country"), "category", "company_name"
    ).agg(
        expr("count(*) AS events"),
        expr(f"count_if(event_risk_score >= {policy.high_from}) AS high_events"),
        expr("sum(bigint(rint(event_risk_score * 100))) AS hundredths"),
        expr("max(event_risk_score) AS max_score"),
    )
    metrics = {
        "event_count": "sum(events)",
        "company_count": "count(DISTINCT company_name)",
        "high_events": "sum(high_events)",
        "mean_score": "sum(hundredths) / sum(events) / 100",
        "max_score": "max(max_score)",
    }
    grain = "array('country_category', 'country', 'category', 'total')[int(grouping_id())] AS grain"
    return (
        per_company.cube("country", "category")
        .agg(expr(grain), *[expr(f"{sql} AS {name}") for name, sql in metrics.items()])
        .selectExpr(
            "grain",
            "coalesce(country, 'ALL') AS country",
            "coalesce(category, 'ALL') AS category",
            *metrics,
        )
    )


def score_quantiles(scored: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate event score percentiles per category and month, with relative rank error at most ``1 / accuracy``."""
    return (
        scored.groupBy("category", utc_month("published_at").alias("published_month"))
        .agg(
            expr("count(*) AS event_count"),
            expr(
                f"percentile_approx(event_risk_score, array(0.5, 0.9, 0.99), {accuracy}) AS at"
            ),
        )
        .selectExpr(
            "category",
            "published_month",
            "event_count",
            "at[0] AS p50",
            "at[1] AS p90",
            "at[2] AS p99",
        )
    )


def incident_spikes(
    events: DataFrame,
    recent_days: int = 7,
    baseline_days: int = 28,
    min_events: int = 5,
    min_ratio: float = 3,
) -> DataFrame:
    """Find the days on which a company's recent incident rate is at least ``min_ratio`` times the preceding baseline.

    Events are pre-aggregated by company and day, so the window holds one row per day even for the largest company.
    """
    window = "PARTITION BY company_name ORDER BY unix_date(spike_date)"
    recent = f"OVER ({window} RANGE {recent_days - 1} PRECEDING)"
    baseline = f"OVER ({window} RANGE BETWEEN {recent_days + baseline_days - 1} PRECEDING AND {recent_days} PRECEDING)"
    return (
        events.groupBy("company_name", utc_date("published_at").alias("spike_date"))
        .agg(expr("count(*) AS events"), expr("max(severity) AS severity"))
        .selectExpr(
            "company_name",
            "spike_date",
            f"sum(events) {recent} AS recent_events",
            f"coalesce(sum(events) {baseline}, 0) AS baseline_events",
            f"max(severity) {recent} AS max_severity",
        )
        .filter(f"recent_events >= {min_events}")
        .filter(
            f"recent_events * {baseline_days} >= {min_ratio} * baseline_events * {recent_days}"
        )
    )
