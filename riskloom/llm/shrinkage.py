"""Empirical-Bayes rate estimates for nested groups, such as hosts within domains, using only grouped aggregations."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, expr, lit

from riskloom.llm.beta import beta_quantile
from riskloom.operators.skew import salted_join
from riskloom.storage.scratch import materialize
from riskloom.storage.shipping import ship_library

# Prior strength in pseudo-counts: at least one labelled row, and capped so that a large group can outweigh it.
MIN_STRENGTH = 1.0
MAX_STRENGTH = 1000.0


def with_group_posteriors(
    df: DataFrame,
    group_cols: Sequence[str],
    outcome_col: str,
    spread_by: str,
    credibility: float | None = None,
) -> DataFrame:
    """Add ``rate_mean`` and ``rate_sd`` from the beta posterior of the outcome rate in each row's innermost group.

    Each group's prior is centred on its parent's posterior, excluding the group's own rows to avoid double-counting
    labels. Top-level groups are centred on the global rate. Prior strength is estimated per level and increases as
    between-group variance decreases. Unlabelled groups fall back to their prior; with no labels, every mean is 0.5.

    Args:
        df: Input rows. Should be materialized, since it is read twice.
        group_cols: Non-null grouping columns, ordered from outermost to innermost.
        outcome_col: Column with values in [0, 1], null for unlabelled rows.
        spread_by: Column that varies within a group, used to salt large groups across tasks.
        credibility: If set, also add ``rate_bound``, the lower bound that the rate exceeds with this probability.
    """
    count_aggs = count(outcome_col).alias("_trials"), expr(
        f"coalesce(sum(double({outcome_col})), 0) AS _hits"
    )
    leaf_df = materialize(
        df.groupBy(*group_cols).agg(*count_aggs, expr("count(*) AS _rows")), "leaves"
    )
    global_rate = leaf_df.selectExpr(
        "coalesce((sum(_hits) + 1) / (sum(_trials) + 2), 0.5D)"
    ).first()[0]

    parent_df = None
    for depth, group_col in enumerate(group_cols):
        parent_cols = list(group_cols[:depth])
        sum_aggs = [F.sum(name).alias(name) for name in ("_trials", "_hits", "_rows")]
        group_df = leaf_df.groupBy(*parent_cols, group_col).agg(
            *sum_aggs, expr("count(*) AS _leaves")
        )
        if parent_df is None:
            group_df = group_df.withColumn("_prior", lit(global_rate))
        else:
            parent_stats_df = parent_df.selectExpr(
                *parent_cols, "_alpha", "_weight", "_leaves AS _children"
            )
            group_df = salted_join(
                group_df,
                parent_stats_df,
                parent_cols,
                size="_children",
                spread_by=group_col,
            ).selectExpr(
                *group_df.columns, "(_alpha - _hits) / (_weight - _trials) AS _prior"
            )
        group_df = materialize(group_df, "groups")
        strength = _prior_strength(group_df)
        parent_df = group_df.selectExpr(
            "*",
            f"_hits + {strength}D * _prior AS _alpha",
            f"_trials + {strength}D AS _weight",
        )

    summary_cols = [
        expr("_alpha / _weight AS rate_mean"),
        expr(
            "sqrt(greatest(0, _alpha * (_weight - _alpha)) / (_weight + 1)) / _weight AS rate_sd"
        ),
    ]
    if credibility is not None:
        ship_library(df.sparkSession)
        summary_cols.append(_posterior_quantile(1 - credibility).alias("rate_bound"))
    posterior_df = parent_df.select(*group_cols, "_rows", *summary_cols)
    return salted_join(
        df, posterior_df, group_cols, size="_rows", spread_by=spread_by
    ).drop("_rows")


def _posterior_quantile(probability: float) -> Column:
    @arrow_udf("double")
    def quantile(alpha: pa.Array, beta: pa.Array) -> pa.Array:
        return pa.array(beta_quantile(probability, alpha.to_numpy(), beta.to_numpy()))

    return quantile("_alpha", expr("_weight - _alpha"))


def _prior_strength(group_df: DataFrame) -> float:
    """Estimate the beta prior strength k by the method of moments, from the intraclass correlation 1 / (k + 1).

    Each group's pairwise terms are divided by its size, so its weight grows linearly rather than quadratically.
    """
    sum_squares = "_hits * pow(1 - _prior, 2) + (_trials - _hits) * pow(_prior, 2)"
    covariance = f"sum((pow(_hits - _trials * _prior, 2) - ({sum_squares})) / _trials)"
    variance = "sum((_trials - 1) * _prior * (1 - _prior))"
    correlation = (
        group_df.filter("_trials > 1")
        .selectExpr(f"try_divide({covariance}, {variance})")
        .first()[0]
        or 0.0
    )
    return max(MIN_STRENGTH, 1 / max(correlation, 1 / (MAX_STRENGTH + 1)) - 1)
