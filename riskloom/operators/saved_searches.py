"""Run a table of saved searches in one job.

A search may leave text filters unset. Each input row is exploded once per combination of set and unset filters,
so searches are matched to rows with an equi-join on ``scope`` instead of a cross join.
"""

from itertools import product

from pyspark.sql import DataFrame

from riskloom.operators.ranking import running_total
from riskloom.operators.search import risk_sort_order
from riskloom.operators.skew import lookup_join
from riskloom.policy import MAX_SCORE, RISK_LEVELS

_MIN_SCORE_RULE = {
    f"min_score NOT BETWEEN 0 AND {MAX_SCORE}": f"min_score must be from 0 to {MAX_SCORE}"
}
_EVENT_FILTERS = (
    "company",
    "category",
    "country",
    "min_score",
    "coalesce(start_at, end_at)",
)
_VALIDATION_RULES = {
    "companies": {
        f"lower(risk_level) NOT IN {tuple(map(str.lower, RISK_LEVELS))}": "unknown risk_level",
        **_MIN_SCORE_RULE,
        "row_limit < 1": "row_limit must be at least 1",
    },
    "events": {
        " + ".join(f"int({name} IS NOT NULL)" for name in _EVENT_FILTERS)
        + " < 2": "fewer than two filters",
        **_MIN_SCORE_RULE,
    },
}


def find_invalid_searches(searches: DataFrame, route: str) -> DataFrame:
    """Return the ``search_id`` and ``reason`` of each invalid search for a route (``companies`` or ``events``)."""
    return (
        _validate_searches(searches, route)
        .filter("reason IS NOT NULL")
        .select("search_id", "reason")
    )


def run_company_searches(searches: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return one row per company search and matching company, with its rank within that search in ``place``.

    Companies are ranked once per scope, however many searches share it. The minimum score and row limit only
    truncate that ranking, so neither changes a company's rank.
    """
    valid_searches = _filter_valid_searches(searches, "companies").selectExpr(
        "search_id",
        _search_scope_expr("risk_level", "country"),
        "min_score",
        "row_limit",
    )
    exploded = profiles.selectExpr(
        "company_name",
        "risk_score",
        "risk_level",
        _explode_scopes_expr("risk_level", "country"),
    )
    matched = lookup_join(
        exploded, valid_searches, "scope", spread_by="company_name", how="left_semi"
    )
    ranked = running_total(matched, ["scope"], risk_sort_order(), "1", "place")
    return (
        lookup_join(ranked, valid_searches, "scope", spread_by="company_name")
        .filter("(risk_score < min_score OR place > row_limit) IS NOT TRUE")
        .selectExpr("search_id", "place", "company_name", "risk_score", "risk_level")
    )


def run_event_searches(searches: DataFrame, scored_events: DataFrame) -> DataFrame:
    """Return one row per event search and matching event, with ``search_id`` and the columns of ``scored_events``."""
    valid_searches = _filter_valid_searches(searches, "events").selectExpr(
        "search_id",
        _search_scope_expr("company", "category", "country"),
        "min_score",
        "start_at",
        "end_at",
    )
    return (
        scored_events.selectExpr(
            "*", _explode_scopes_expr("company_name", "category", "country")
        )
        .transform(lookup_join, valid_searches, "scope", spread_by="*")
        .filter(
            "(event_risk_score < min_score OR published_at < start_at OR published_at > end_at) IS NOT TRUE"
        )
        .selectExpr("search_id", *scored_events.columns)
    )


def _validate_searches(searches: DataFrame, route: str) -> DataFrame:
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for condition, reason in _VALIDATION_RULES[route].items()
    )
    return searches.filter(f"route = '{route}'").selectExpr(
        "*", f"CASE {cases} END AS reason"
    )


def _filter_valid_searches(searches: DataFrame, route: str) -> DataFrame:
    return _validate_searches(searches, route).filter("reason IS NULL")


def _search_scope_expr(*filter_cols: str) -> str:
    """Build the SQL for the ``scope`` join key: an array of lowercased text filters, with null for unset ones."""
    return f"array({', '.join(f'lower({name})' for name in filter_cols)}) AS scope"


def _explode_scopes_expr(*columns: str) -> str:
    """Build the SQL that explodes a row into one row per ``scope`` it matches."""
    combinations = product(
        *[(f"lower(coalesce({name}, ''))", "NULL") for name in columns]
    )
    scopes = [f"array({', '.join(combination)})" for combination in combinations]
    return f"explode(array({', '.join(scopes)})) AS scope"
