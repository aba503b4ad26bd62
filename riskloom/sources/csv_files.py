"""Read delivered CSV files, resolving columns from each file's own header.

Spark's CSV reader applies one header to all files, but these deliveries reorder, drop and add columns. Records and
fields are therefore parsed from each file's ``content`` with SQL expressions, in the JVM. The regexes never
backtrack, and malformed quoting only affects the file that contains it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.operators.skew import salted_join
from riskloom.schemas import FIELDS
from riskloom.storage.scratch import materialize

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_EXPECTED_HEADER_SQL = f"array({', '.join(repr(name) for name in FIELDS)})"
_DATA_LINES = "slice(lines, 2, size(lines))"


def csv_records(files_df: DataFrame) -> DataFrame:
    """Return one row per data record, keyed by ``file_id`` and ``record_no``, with the nine fields as raw strings.

    Missing columns, missing trailing fields and empty fields become null. For duplicate column names, the last is used.
    """
    positions = [
        f"int(size(header) - nullif(array_position(reverse(header), '{name}'), 0))"
        for name in FIELDS
    ]
    return (
        _with_lines(files_df)
        .selectExpr("file_id", "lines", f"array({', '.join(positions)}) AS positions")
        .selectExpr(
            "file_id", "positions", f"posexplode({_DATA_LINES}) AS (line_no, line)"
        )
        .selectExpr(
            "file_id",
            "line_no + 1 AS record_no",
            "positions",
            f"{_split_cells_sql('line')} AS cells",
        )
        .selectExpr(
            "file_id",
            "record_no",
            *[
                f"get(cells, positions[{index}]) AS {name}"
                for index, name in enumerate(FIELDS)
            ],
        )
        .selectExpr(
            "file_id",
            "record_no",
            *[f"nullif({_unquote_sql(name)}, '') AS {name}" for name in FIELDS],
        )
    )


def audit_deliveries(files_df: DataFrame) -> DataFrame:
    """Return one row per file with its header mismatches, total and ragged record counts, and any file it duplicates."""
    ragged_sql = f"filter({_DATA_LINES}, line -> size({_split_cells_sql('line')}) != size(header))"
    audit_df = materialize(
        _with_lines(files_df).selectExpr(
            "file_id",
            f"sort_array(array_except({_EXPECTED_HEADER_SQL}, header)) AS missing_columns",
            f"sort_array(array_except(header, {_EXPECTED_HEADER_SQL})) AS unknown_columns",
            f"bigint(size({_DATA_LINES})) AS records",
            f"bigint(size({ragged_sql})) AS ragged_records",
            "IF(content != '', sha2(content, 256), 'empty ' || file_id) AS digest",
        ),
        "deliveries",
    )
    originals_df = audit_df.groupBy("digest").agg(
        expr("min(file_id) AS original"), expr("count(*) AS deliveries")
    )
    return (
        salted_join(
            audit_df,
            materialize(originals_df, "originals"),
            "digest",
            size="deliveries",
            spread_by="file_id",
        )
        .selectExpr(*audit_df.columns, "nullif(original, file_id) AS repeat_of")
        .drop("digest")
    )


def _with_lines(files_df: DataFrame) -> DataFrame:
    """Add ``lines`` (the file's non-empty records) and ``header`` (the column names from the first record)."""
    header_sql = f"transform({_split_cells_sql('get(lines, 0)')}, cell -> {_unquote_sql('cell')})"
    lines_df = files_df.selectExpr(
        "*",
        f"regexp_extract_all(coalesce(content, ''), r'{_RECORD_PATTERN}', 0) AS lines",
    )
    return lines_df.selectExpr("*", f"coalesce({header_sql}, array()) AS header")


def _split_cells_sql(line: str) -> str:
    return f"regexp_extract_all(',' || {line}, r',({_FIELD_PATTERN})', 1)"


def _unquote_sql(cell: str) -> str:
    return f"""IF(startswith({cell}, '"'), replace(substr({cell}, 2, length({cell}) - 2), '""', '"'), {cell})"""
