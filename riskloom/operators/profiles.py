"""Aggregate scored events into company profiles.

Events are pre-aggregated by company and value, which distributes a large company across tasks and leaves at most
one row per distinct score, category and country for the final per-company aggregation.
"""

from functools import lru_cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import collect_list, desc, expr, try_divide

from riskloom.functions.scores import (
    collect_top_scores,
    mean_score,
    risk_level,
    sum_in_hundredths,
)
from riskloom.operators.ranking import top_n_per_group
from riskloom.policy import DEFAULT_POLICY, ScoringPolicy
from riskloom.schemas import PROFILE_COLUMNS


def with_risk(
    companies: DataFrame, policy: ScoringPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add ``risk_score`` and ``risk_level``, computed from each company's highest event scores in ``top_scores``."""
    score, level = _risk_columns(policy)
    return companies.withColumn("risk_score", score).withColumn("risk_level", level)


def company_scores(
    scored_events: DataFrame, policy: ScoringPolicy = DEFAULT_POLICY
) -> DataFrame:
    """One row per ``company_name`` with its ``risk_score``, ``risk_level`` and ``event_count``."""
    return scores_from_counts(count_by_score(scored_events), "company_name", policy)


def count_by_score(scored_events: DataFrame) -> DataFrame:
    """The number of ``events`` per ``company_name`` and ``event_risk_score``."""
    return scored_events.groupBy("company_name", "event_risk_score").agg(
        expr("count(*) AS events")
    )


def scores_from_counts(
    counts: DataFrame, company_col: str, policy: ScoringPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute ``company_scores`` from the number of ``events`` per company and ``event_risk_score``."""
    companies = counts.groupBy(company_col).agg(
        collect_top_scores("event_risk_score", "events", policy).alias("top_scores"),
        expr("sum(events) AS event_count"),
    )
    return with_risk(companies, policy).selectExpr(
        company_col, "risk_score", "risk_level", "event_count"
    )


def company_profiles(
    scored_events: DataFrame,
    policy: ScoringPolicy = DEFAULT_POLICY,
    company_col: str = "company_name",
) -> DataFrame:
    """Compute ``company_scores`` plus each company's most frequent categories and country in one scan, without joins.

    Ties are broken by code point order. ``country`` is null if none of the company's events has one.
    """
    return profiles_from_counts(
        count_facets(scored_events, company_col), policy, company_col
    )


def count_facets(scored_events: DataFrame, company_col: str) -> DataFrame:
    """Count ``events`` for the grouping sets (company, score), (company, category) and (company, country)."""
    facets = ("event_risk_score", "category", "country")
    return scored_events.groupingSets(
        [(company_col, facet) for facet in facets], company_col, *facets
    ).agg(expr("count(*) AS events"), expr("grouping(category) = 0 AS by_category"))


def profiles_from_counts(
    counts: DataFrame, policy: ScoringPolicy, company_col: str
) -> DataFrame:
    """Compute ``company_profiles`` from the output of ``count_facets``."""
    categories_expr = "sort_array(collect_list(struct(-events, category)) FILTER (WHERE category IS NOT NULL))"
    companies = counts.groupBy(company_col).agg(
        collect_top_scores("event_risk_score", "events", policy).alias("top_scores"),
        expr("sum(events) FILTER (WHERE by_category) AS event_count"),
        expr(
            f"slice({categories_expr}.category, 1, {policy.top_categories}) AS top_categories"
        ),
        expr(
            "min(IF(country IS NULL, NULL, struct(-events, country))).country AS country"
        ),
    )
    return with_risk(companies, policy).selectExpr(company_col, *PROFILE_COLUMNS[1:])


def top_events(
    scored_events: DataFrame, tie_break: str, policy: ScoringPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the events that make up each company's score, ranked in ``place``; ties sort by ``tie_break``."""
    order_by = [desc("event_risk_score"), tie_break]
    return top_n_per_group(
        scored_events, ["company_name"], order_by, policy.top_events, place="place"
    )


def explain_scores(
    scored_events: DataFrame, tie_break: str, policy: ScoringPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return ``top_events`` with the company's ``risk_score`` and each event's ``share`` (null if the score is 0)."""
    top_scores = collect_list("event_risk_score").over(
        Window.partitionBy("company_name")
    )
    return (
        with_risk(
            top_events(scored_events, tie_break, policy).withColumn(
                "top_scores", top_scores
            ),
            policy,
        )
        .withColumn(
            "share",
            try_divide("event_risk_score", sum_in_hundredths("top_scores") / 100),
        )
        .drop("top_scores")
    )


@lru_cache
def _risk_columns(policy: ScoringPolicy) -> tuple[Column, Column]:
    return mean_score("top_scores"), risk_level("risk_score", policy)
