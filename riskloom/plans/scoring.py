"""Jobs that score incidents and companies, and summarise the scores."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import profiles, scoring, statistics
from riskloom.plans.inputs import AS_OF, load_scored_incidents
from riskloom.schemas import FIELDS


def conform_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incidents with their stored schema and conform them to the typed nine-field event schema."""
    incidents = spark.read.parquet(f"{data_dir}/incidents.parquet")
    return scoring.conform_events(incidents).selectExpr("incident_no", *FIELDS)


def score_incidents(
    spark: SparkSession, data_dir: str, *, as_of: date | None = AS_OF
) -> DataFrame:
    """Score every incident by severity, confidence and recency. ``as_of=None`` uses the current date."""
    return load_scored_incidents(spark, data_dir, as_of)


def company_risk_score(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute each company's risk score, risk level and incident count. Cheaper than building a full profile."""
    return profiles.company_scores(load_scored_incidents(spark, data_dir, as_of))


def company_profiles(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Build each company's profile: risk score, risk level, incident count, top categories and country."""
    return profiles.company_profiles(load_scored_incidents(spark, data_dir, as_of))


def score_breakdown(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Break down each company's score into its contributing incidents and their shares."""
    incident_columns = (
        "incident_no",
        "category",
        "severity",
        "confidence",
        "recency_weight",
        "event_risk_score",
    )
    breakdown = profiles.explain_scores(
        load_scored_incidents(spark, data_dir, as_of), tie_break="incident_no"
    )
    return breakdown.selectExpr(
        "company_name", "place", *incident_columns, "risk_score", "share"
    )


def score_stats(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute exact company score statistics: mean, median, standard deviation, 90th percentile and count."""
    return statistics.score_statistics(company_risk_score(spark, data_dir, as_of=as_of))


def top_companies(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, size: int = 10
) -> DataFrame:
    """Return the top ``size`` companies by risk score, with their risk level and a chart label."""
    return statistics.leaderboard(
        company_risk_score(spark, data_dir, as_of=as_of), size
    )


def rank_companies(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Rank all companies by risk score, overall and within their country."""
    companies = company_profiles(spark, data_dir, as_of=as_of)
    return statistics.rank_companies(
        companies.selectExpr("company_name", "risk_score", "country")
    )


def country_category_rollup(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate event risk by country and category, with subtotals and a grand total."""
    return statistics.country_category_rollup(
        load_scored_incidents(spark, data_dir, as_of)
    )


def approx_score_quantiles(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the median and upper percentiles of event scores per category and month, for alert thresholds."""
    return statistics.score_quantiles(load_scored_incidents(spark, data_dir, as_of))
