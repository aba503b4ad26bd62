"""Per-group ranking, running totals and percentiles that avoid shuffling a whole group to one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number

from riskloom.functions.columns import ColumnOrName
from riskloom.operators.skew import salted_join
from riskloom.storage.scratch import materialize


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int = 1,
    place: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows per group, optionally with a 1-based row number in the column named by ``place``.

    Spark limits each group to ``n`` rows per task before the shuffle, so large groups add no extra shuffle cost.
    """
    rank_col = place or "_place"
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return ranked.filter(f"{rank_col} <= {n}").drop("_place")


def running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    amount_expr: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the inclusive cumulative sum of the SQL expression ``amount_expr`` within each group.

    An amount of 1 yields row numbers. ``order_by`` must have no ties within a group.

    Rows are range-partitioned into roughly equal partitions, regardless of group sizes. Each partition computes a
    local cumulative sum, then adds the total of the preceding partitions from an offset table with one row per
    group and partition.
    """
    # Wrap the group columns in a struct so that null keys also match in the join.
    group_key = f"struct({', '.join(group_cols)})" if group_cols else "0"
    # Range boundaries are sampled, so materialize to make both reads see the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_by).selectExpr(
            "*",
            f"{group_key} AS _group",
            "spark_partition_id() AS _slice",
            f"{amount_expr} AS _amount",
        ),
        "slices",
    )
    offsets = (
        partitioned.groupBy("_group", "_slice")
        .agg(expr("sum(_amount) AS _total"))
        .selectExpr(
            "_group",
            "_slice",
            "sum(_total) OVER (PARTITION BY _group ORDER BY _slice) - _total AS _before",
        )
    )
    window = (
        Window.partitionBy("_group", "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(offsets, ["_group", "_slice"])
        .withColumn(output_col, col("_before") + F.sum("_amount").over(window))
        .selectExpr(*df.columns, output_col)
    )


def exact_percentiles(
    counts: DataFrame, group_col: str, value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated percentiles per group, as columns named by the keys of ``quantiles``.

    Spark's exact ``percentile`` collects a group's distinct values in one task; this looks them up by position.

    Args:
        counts: A materialized table with one row per non-null group and value, and its count in ``occurrences``.
    """
    group_sizes = counts.groupBy(group_col).agg(expr("sum(occurrences) AS _size"))
    cumulative = running_total(
        counts.select(group_col, value_col, "occurrences"),
        [group_col],
        [value_col],
        "occurrences",
        "_through",
    )
    percentile_exprs = []
    for name, quantile in quantiles.items():
        position = f"{quantile}D * (_size - 1)"
        low = f"min({value_col}) FILTER (WHERE _through > floor({position}))"
        high = f"min({value_col}) FILTER (WHERE _through > ceil({position}))"
        percentile_exprs.append(
            expr(
                f"{low} + max({position} - floor({position})) * ({high} - {low}) AS {name}"
            )
        )
    joined = salted_join(
        cumulative,
        materialize(group_sizes, "group-sizes"),
        group_col,
        "_size",
        spread_by=value_col,
    )
    return joined.groupBy(group_col).agg(*percentile_exprs)
