"""Choose one display name per company.

``report_id`` is any unique, orderable value; a lower one means that the report was seen earlier.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, regexp_replace

from riskloom.functions.fields import strip_legal_suffix
from riskloom.operators.skew import salted_join
from riskloom.storage.scratch import materialize


def count_spellings(events: DataFrame) -> DataFrame:
    """One row per ``company_key`` and ``company_name``, with its ``votes`` and its ``first_seen`` report."""
    return events.groupBy("company_key", "company_name").agg(
        expr("count(*) AS votes"), expr("min(report_id) AS first_seen")
    )


def select_most_frequent_names(spellings: DataFrame) -> DataFrame:
    """Select the most frequent spelling per ``company_key``, breaking ties by earliest report."""
    return spellings.groupBy("company_key").agg(
        expr("min_by(company_name, struct(-votes, first_seen)) AS company_name"),
        expr("max(votes) AS name_reports"),
        expr("sum(votes) AS reports"),
        expr("count(*) AS spellings"),
    )


def canonical_names(events: DataFrame) -> DataFrame:
    """Return each company's canonical name. Pass accepted events before deduplication so that duplicates count."""
    return select_most_frequent_names(count_spellings(events))


def with_canonical_names(df: DataFrame, names: DataFrame) -> DataFrame:
    """Set each row's ``company_name`` to the one that the stored table ``names`` holds for its ``company_key``."""
    lookup = names.selectExpr(
        "company_key", "company_name AS _name", "reports AS _reports"
    )
    joined = salted_join(
        df, lookup, "company_key", size="_reports", spread_by="report_id"
    )
    return joined.withColumn("company_name", col("_name")).selectExpr(*df.columns)


def find_key_collisions(events: DataFrame) -> DataFrame:
    """Find spellings whose letters differ from those of their company's canonical name (``counted_as``).

    The match key drops every letter outside a-z, so all names in other scripts share the empty key and are scored
    as one company. ``share`` is the fraction of that company's reports that use the spelling.
    """

    def extract_letters(name_col: str) -> Column:
        return regexp_replace(strip_legal_suffix(name_col), r"\P{L}+", "")

    spellings = materialize(count_spellings(events), "spellings")
    names = materialize(
        select_most_frequent_names(spellings), "names"
    ).withColumnRenamed("company_name", "counted_as")
    return (
        salted_join(
            spellings, names, "company_key", size="spellings", spread_by="company_name"
        )
        .filter(extract_letters("company_name") != extract_letters("counted_as"))
        .selectExpr(
            "company_name",
            "company_key",
            "counted_as",
            "votes AS reports",
            "votes / reports AS share",
        )
    )
