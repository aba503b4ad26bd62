"""Salted and broadcast joins for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

# Target row count per salt bucket; a key with more rows is a hot key.
ROWS_PER_SALT = 20_000
MAX_SALTS = 65_536
# A key outside the top 10,000 holds less than 1/10,000 of the rows and needs no salting.
MAX_HOT_KEYS = 10_000
MAX_BROADCAST_ROWS = 50_000
MAX_BROADCAST_BYTES = 32 << 20


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    size: str,
    spread_by: str,
) -> DataFrame:
    """Inner join to a lookup table with one row per key, salting hot keys to distribute them across tasks.

    Only the lookup rows of hot keys are replicated, and only the list of hot keys is broadcast.

    Args:
        rows: The "many" side of the many-to-one join.
        lookup: The "one" side. It is read twice, so pass a materialized table. Keys missing from it aren't salted,
            so filter out hot keys after the join rather than before.
        on: The join keys.
        size: The column of ``lookup`` that holds each key's approximate row count in ``rows``.
        spread_by: A column of ``rows`` that varies within a key, or ``*`` for all columns. It is hashed to derive
            the salt, so partitioning is deterministic across task retries.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    salted_rows = _with_salt(
        rows, _hot_keys(lookup, join_keys, size), join_keys, spread_by
    )
    replicated_lookup = lookup.selectExpr(
        "*", f"explode(sequence(0, {_salts(size)} - 1)) AS _salt"
    )
    return salted_rows.join(replicated_lookup, [*join_keys, "_salt"]).drop("_salt")


def spread_join(
    rows: DataFrame, other: DataFrame, on: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join like ``salted_join``, but detect hot keys by counting ``rows``, at the cost of extra scans of the join key.

    ``other`` may have any number of rows per key, and ``how`` must be an inner join or any kind of left join. Rows
    with null or unmatched keys are salted as well.
    """
    key_counts = rows.groupBy(on).agg(expr("count(*) AS _size"))
    if not has_hot_key(key_counts, "_size"):
        return rows.join(other, on, how)
    hot_keys = _hot_keys(key_counts, [on], "_size")
    replicated_other = other.join(hot_keys, on, "left").selectExpr(
        "* EXCEPT (_salts)", "explode(sequence(0, coalesce(_salts, 1) - 1)) AS _salt"
    )
    return (
        _with_salt(rows, hot_keys, [on], spread_by)
        .join(replicated_other, [on, "_salt"], how)
        .drop("_salt")
    )


def lookup_join(
    rows: DataFrame, table: DataFrame, on: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Broadcast join to ``table`` if its measured size is within the limits; otherwise fall back to ``spread_join``."""
    return (
        rows.join(broadcast(table), on, how)
        if _is_small(table)
        else spread_join(rows, table, on, spread_by, how)
    )


def has_hot_key(key_counts: DataFrame, size: str) -> bool:
    """Return whether any key's row count, in the column named by ``size``, exceeds ``ROWS_PER_SALT``."""
    return not key_counts.filter(f"{size} > {ROWS_PER_SALT}").isEmpty()


def broadcast_if_small(table: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint if the table's measured row count and byte size are within the broadcast limits."""
    return broadcast(table) if _is_small(table, max_rows) else table


def _is_small(table: DataFrame, max_rows: int | None = None) -> bool:
    max_rows = MAX_BROADCAST_ROWS if max_rows is None else max_rows
    json_bytes_expr = "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    row_count, size_bytes = (
        table.limit(max_rows + 1).selectExpr("count(*)", json_bytes_expr).first()
    )
    return row_count <= max_rows and size_bytes <= MAX_BROADCAST_BYTES


def _salts(size: str) -> str:
    return f"int(greatest(1, least(ceil({size} / {ROWS_PER_SALT}), {MAX_SALTS})))"


def _hot_keys(key_counts: DataFrame, join_keys: Sequence[str], size: str) -> DataFrame:
    top_keys = (
        key_counts.filter(f"{size} > {ROWS_PER_SALT}")
        .orderBy(desc(size), *join_keys)
        .limit(MAX_HOT_KEYS)
    )
    return broadcast(top_keys.selectExpr(*join_keys, f"{_salts(size)} AS _salts"))


def _with_salt(
    rows: DataFrame, hot_keys: DataFrame, join_keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Add a ``_salt`` column. Null join keys never match, so their rows can use the full salt range."""
    num_salts_expr = (
        f"IF({' OR '.join(f'{key} IS NULL' for key in join_keys)}, {MAX_SALTS}, _salts)"
    )
    salt_expr = (
        f"int(coalesce(pmod(xxhash64({spread_by}), {num_salts_expr}), 0)) AS _salt"
    )
    return (
        rows.join(hot_keys, join_keys, "left").selectExpr("*", salt_expr).drop("_salts")
    )
