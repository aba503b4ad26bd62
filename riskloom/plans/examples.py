"""Example calls to the search jobs, each with every filter set."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans import searching

EXAMPLE_COMPANY = "ombrivane tessark freight"


def search_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty riskiest HIGH companies of the United States that score at least 72."""
    filters = {"risk_level": "high", "country": "united states", "min_score": 72}
    return searching.search_companies(spark, data_dir, **filters, limit=20)


def search_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One carrier's supply chain incidents in the United States in spring 2025 that score at least 36."""
    filters = {
        "company": EXAMPLE_COMPANY,
        "category": "SUPPLY_CHAIN",
        "country": "united states",
        "min_score": 36,
    }
    return searching.search_events(
        spark, data_dir, **filters, start=date(2025, 4, 1), end=date(2025, 6, 28)
    )


def lookup_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the example company's profile."""
    return searching.lookup_company(spark, data_dir, name=EXAMPLE_COMPANY)
