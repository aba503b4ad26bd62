"""Compare Spark results with expected rows or with DuckDB."""

import importlib
import importlib.util
import math
from collections.abc import Callable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.schemas import INPUT_TABLES


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting ``columns``. Timestamps are converted to naive UTC."""
    return _to_sorted_tuples((df.selectExpr(*columns) if columns else df).toArrow())


def get_file_mtimes(directory: str) -> dict[Path, int]:
    """Return the modification time of each file under a directory, which must contain at least one file."""
    mtimes = {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
    assert mtimes
    return mtimes


def get_reference_sql(job: Callable) -> str | None:
    """Return the reference SQL query for a job, or ``None`` if it has none."""
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return pa.table(connection.sql(query))


def collect_sql_rows(query: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query and return its rows in the same format as ``collect_sorted_rows``."""
    return _to_sorted_tuples(run_sql(query, data_dir))


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the schema and rows match the DuckDB result, comparing floats to nine significant digits."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert [(f.name, _normalize_type(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type(f.type)) for f in expected.schema
    ]
    for actual_row, expected_row in zip(
        _to_sorted_tuples(actual), _to_sorted_tuples(expected), strict=False
    ):
        assert all(
            map(_equal, actual_row, expected_row)
        ), f"\n{actual_row!r:.900}\n{expected_row!r:.900}"
    assert actual.num_rows == expected.num_rows


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    columns = [
        [_to_naive_utc(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return sorted(
        zip(*columns, strict=True), key=lambda row: [_sort_key(value) for value in row]
    )


def _to_naive_utc(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _sort_key(value) -> tuple:
    if isinstance(value, float):
        return True, round(value, 6)
    return value is not None, repr(value) if isinstance(value, list | dict) else value


def _normalize_type(data_type: pa.DataType) -> str:
    return "list" if pa.types.is_list(data_type) else str(data_type).partition("[")[0]


def _equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
