"""Helpers for building column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters reuse their values.

    Predicate pushdown inlines a projected expression into the filter, so Spark evaluates it twice. Filters on a
    generator's output are not pushed down, so the columns are emitted through a single-row generator.
    """
    packed_df = rows.select(
        "*",
        struct(*[col.alias(name) for name, col in columns.items()]).alias("_packed"),
    )
    return packed_df.selectExpr("* EXCEPT (_packed)", "inline(array(_packed))")
