"""Apply manual alias rules on top of the built-in mappings, and suggest aliases for unrecognised values."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, when

from riskloom.functions import fields
from riskloom.functions.columns import compute_once
from riskloom.functions.text import optional_text
from riskloom.operators.skew import lookup_join


def count_values(reports: DataFrame, field: str, alias: str) -> DataFrame:
    """Count ``reports`` per distinct non-null value of ``field``, output as ``alias``, so each is cleaned only once."""
    return (
        reports.filter(f"{field} IS NOT NULL")
        .groupBy(col(field).alias(alias))
        .agg(expr("count(*) AS reports"))
    )


def match_category_rules(reports: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule_id`` and ``canonical`` from the latest rule that maps the raw category to a valid category."""
    valid_rules = rules.filter(
        f"field_name = 'category' AND canonical IN {fields.CATEGORIES}"
    )
    return _join_latest_rules(
        reports, fields.category_key("category"), valid_rules, fields.category_key
    )


def apply_country_rules(reports: DataFrame, rules: DataFrame) -> DataFrame:
    """Standardise the raw ``country``, adding the ``builtin_country`` and the ``rule_id`` that overrode it, if any."""
    valid_rules = rules.filter("field_name = 'country' AND canonical IS NOT NULL")
    join_key = when(isnotnull("builtin_country"), fields.country_key("country"))
    matched = _join_latest_rules(
        reports.withColumn("builtin_country", fields.country("country")),
        join_key,
        valid_rules,
        fields.country_key,
    )
    return matched.withColumn("country", coalesce("canonical", "builtin_country")).drop(
        "canonical"
    )


def suggest_corrections(
    reports: DataFrame, max_distance: int = 2, min_length: int = 5
) -> DataFrame:
    """Suggest a correction for each unknown category and country from the closest alias by Levenshtein distance.

    Aliases shorter than ``min_length`` are ignored. The suggestion is null if none is within ``max_distance``.
    """

    def build_closest_match_expr(aliases: Mapping[str, str]) -> str:
        candidates = [
            f"struct(levenshtein(lookup_key, '{key}') AS distance, '{key}' AS key, '{value}' AS suggestion)"
            for key, value in aliases.items()
            if len(key) >= min_length
        ]
        return f"array_min(array({', '.join(candidates)}))"

    alias_maps = {
        "category": fields.CATEGORY_ALIASES,
        "country": fields.COUNTRY_ALIASES,
    }
    lookup_key = when(
        expr("field_name = 'category'"), fields.category_key("value")
    ).when(optional_text("value").isNotNull(), fields.country_key("value"))
    is_unknown = " OR ".join(
        f"field_name = '{name}' AND lookup_key NOT IN {('', *aliases)}"
        for name, aliases in alias_maps.items()
    )
    cases = " ".join(
        f"WHEN '{name}' THEN {build_closest_match_expr(aliases)}"
        for name, aliases in alias_maps.items()
    )
    return (
        reports.unpivot([], list(alias_maps), "field_name", "value")
        .groupBy("field_name", "value")
        .count()
        .transform(compute_once, lookup_key=lookup_key)
        .filter(is_unknown)
        .groupBy("field_name", "lookup_key")
        .agg(expr("sum(count) AS reports"))
        .selectExpr("*", f"CASE field_name {cases} END AS best")
        .selectExpr("*", f"IF(best.distance <= {max_distance}, best, NULL) AS near")
        .selectExpr(
            "field_name", "lookup_key", "reports", "near.suggestion", "near.distance"
        )
    )


def _join_latest_rules(
    df: DataFrame, join_key: Column, rules: DataFrame, key_fn: Callable[[str], Column]
) -> DataFrame:
    latest_rules = rules.groupBy(key_fn("spelling").alias("_key")).agg(
        expr("max(rule_id) AS rule_id"), expr("max_by(canonical, rule_id) AS canonical")
    )
    return lookup_join(
        df.withColumn("_key", join_key), latest_rules, "_key", spread_by="*", how="left"
    ).drop("_key")
