"""Export tables as JSON Lines, CSV and Parquet so that every value round-trips unchanged."""

import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from riskloom.session import run_concurrently
from riskloom.storage.scratch import write_table

FILE_FORMATS = ("json", "csv", "parquet")
LIST_SEPARATOR = "; "

_TIME_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# An explicit line separator prevents the CSV library from normalizing line breaks inside quoted values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    **_TIME_OPTIONS,
}


def flatten_lists(rows: DataFrame) -> DataFrame:
    """Convert each array column to a delimited string, since CSV doesn't support arrays."""
    array_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, ArrayType)
    ]
    return (
        rows.withColumns(
            {name: array_join(name, LIST_SEPARATOR) for name in array_columns}
        )
        if array_columns
        else rows
    )


def write_json(rows: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the rows as JSON Lines."""
    rows.write.mode("overwrite").options(**_TIME_OPTIONS).json(path)


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the rows as CSV. Nulls are written as empty fields, and empty strings are quoted."""
    flatten_lists(rows).write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def write_text_copies(rows: DataFrame, folder: str, name: str) -> None:
    """Write ``<name>_json`` and ``<name>_csv``. The input is evaluated twice, so pass a materialized table."""
    run_concurrently(
        rows.sparkSession,
        partial(write_json, rows, f"{folder}/{name}_json"),
        partial(write_csv, rows, f"{folder}/{name}_csv"),
    )


def export(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``<name>_parquet``, ``<name>_json`` and ``<name>_csv``, and return the Parquet table.

    The input is evaluated only once: the JSON and CSV copies are written from the Parquet output.
    """
    parquet_df = write_table(rows, f"{folder}/{name}_parquet")
    write_text_copies(parquet_df, folder, name)
    return parquet_df


def read_export(
    spark: SparkSession, folder: str, name: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read one format of an exported table with its original schema. CSV returns arrays as delimited strings."""
    path = f"{folder}/{name}_{file_format}"
    if file_format == "parquet":
        return spark.read.schema(schema).parquet(path)
    if file_format == "json":
        return spark.read.schema(schema).options(**_TIME_OPTIONS).json(path)
    if file_format == "csv":
        csv_fields = [
            (
                StructField(f.name, StringType())
                if isinstance(f.dataType, ArrayType)
                else f
            )
            for f in schema
        ]
        # Use a null marker that matches no real value, so that only unquoted empty fields are read as null.
        reader = spark.read.options(
            multiLine=True, nullValue=uuid.uuid4().hex, **_CSV_OPTIONS
        )
        return reader.schema(StructType(csv_fields)).csv(path)
    raise ValueError(f"file_format must be one of {', '.join(FILE_FORMATS)}")


def read_all_formats(
    spark: SparkSession, folder: str, name: str, schema: StructType
) -> DataFrame:
    """Union all three exports, tagged by ``file_format``, with arrays converted to strings so they are comparable."""
    export_dfs = [
        flatten_lists(read_export(spark, folder, name, fmt, schema)).selectExpr(
            f"'{fmt}' AS file_format", "*"
        )
        for fmt in FILE_FORMATS
    ]
    return reduce(DataFrame.unionByName, export_dfs)
