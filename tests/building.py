"""Builders for small test input tables. All names and text are synthetic."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from riskloom.schemas import INPUT_TABLES

TODAY = date(2025, 7, 1)
MIDNIGHT = datetime(2025, 7, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def days_ago(days: float) -> datetime:
    """Return the UTC timestamp ``days`` days before the start of ``TODAY``."""
    return MIDNIGHT - timedelta(days=days)


def record(**overrides) -> dict:
    """Build the nine raw fields of a valid report."""
    return {
        "event_id": "E-1",
        "company_name": "Alder Works",
        "category": "cyber",
        "severity": "3",
        "confidence": "0.5",
        "published_at": "2025-06-30T10:00:00Z",
        "country": "usa",
        "source": "Wire",
        "description": "Servers went down",
    } | overrides


def make_report(**overrides) -> dict:
    """Build a valid ``raw_reports`` row."""
    return {"feed": "api", "received_at": days_ago(0.25), **record()} | overrides


def incident(**overrides) -> dict:
    """Build an ``incidents`` row that by default scores 30 as of ``TODAY``."""
    typed = {
        "category": "financial",
        "severity": 3,
        "confidence": 0.5,
        "published_at": days_ago(1),
        "country": "Japan",
    }
    return record() | typed | {"stored_at": days_ago(1)} | overrides


def make_response(
    page: int, has_more: bool = True, results: list | None = None, **overrides
) -> dict:
    """Build a successful ``api_responses`` row for pull 1, with one record by default."""
    body = json.dumps(
        {
            "has_more": has_more,
            "results": [record(event_id=f"P{page}")] if results is None else results,
        }
    )
    request = {"pull_id": 1, "page": page, "attempt": 1, "requested_at": MIDNIGHT}
    return request | {"http_status": 200, "body": body} | overrides


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with an input table's schema. The first column defaults to the 1-based row number."""
    columns = [column.split() for column in INPUT_TABLES[table_name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist(
        [{schema.names[0]: row_id} | row for row_id, row in enumerate(rows, 1)], schema
    )


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with an input table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def store(folder: Path, **tables: list[dict]) -> str:
    """Write input tables to a folder as Parquet, and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), folder / f"{table_name}.parquet"
        )
    return str(folder)
