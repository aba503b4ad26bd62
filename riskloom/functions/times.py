"""Timestamp parsing and date arithmetic in UTC, independent of the session and system time zones."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    lit,
    timestamp_micros,
    trunc,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    when,
)

from riskloom.functions.columns import ColumnOrName, as_column
from riskloom.functions.text import SPACE, squish

SECONDS_PER_DAY = 86_400
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_YEAR = r"(?!0000)\d{4}"


class TimeFormat(NamedTuple):
    """A Spark datetime pattern and the regex (``shape``) that input must match before it is parsed."""

    pattern: str
    shape: str


# Supported formats for publication timestamps.
TIME_FORMATS = (
    TimeFormat("yyyy-M-d'T'H:m:s'Z'", rf"{_YEAR}-\d\d?-\d\d?[Tt]\d\d?:\d\d?:\d\d?[Zz]"),
    TimeFormat("yyyy-M-d H:m:s", rf"{_YEAR}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?"),
    TimeFormat("yyyy/M/d H:m", rf"{_YEAR}/\d\d?/\d\d? \d\d?:\d\d?"),
    TimeFormat("d-M-yyyy", rf"\d\d?-\d\d?-{_YEAR}"),
    TimeFormat("MMMM d, yyyy", rf"[A-Za-z]++ \d\d?, {_YEAR}"),
    TimeFormat("d MMM yyyy", rf"\d\d? [A-Za-z]{{3}} {_YEAR}"),
)


def parse_time(
    raw: ColumnOrName, formats: Sequence[TimeFormat] = TIME_FORMATS
) -> Column:
    """Parse a string in any of the given formats as a UTC timestamp, returning null if it is invalid.

    The formats are combined as optional sections of one pattern. A regex pre-check rejects empty strings and
    strings that concatenate two formats, and avoids the cost of a JVM exception for each non-matching value.
    """
    matches_any = _matches_format(raw, "|".join(regex for _, regex in formats))
    combined_pattern = "".join(f"[{pattern}]" for pattern, _ in formats)
    return when(
        matches_any,
        try_to_timestamp(concat(squish(raw), lit(" Z")), lit(f"{combined_pattern} X")),
    )


def detect_time_format(
    raw: ColumnOrName, formats: Sequence[TimeFormat] = TIME_FORMATS
) -> Column:
    """Return the 1-based index of the first format whose regex matches. The date itself may still be invalid."""
    return coalesce(
        *[
            when(_matches_format(raw, regex), index)
            for index, (_, regex) in enumerate(formats, 1)
        ]
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1_000_000


def utc_timestamp_literal(value: date) -> Column:
    """Build a timestamp literal. A date is treated as midnight UTC, and a naive datetime as UTC."""
    return timestamp_micros(lit((_to_utc(value) - _EPOCH) // timedelta(microseconds=1)))


def as_of_date(value: date | None) -> date:
    """Return the UTC date of a date or datetime, defaulting to today."""
    return _to_utc(value or datetime.now(UTC)).date()


def _to_utc(value: date) -> datetime:
    if not isinstance(value, datetime):
        return datetime.combine(value, time(), UTC)
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def _matches_format(raw: ColumnOrName, regex: str) -> Column:
    return as_column(raw).rlike(
        rf"\A{SPACE}*+(?:{regex.replace(' ', SPACE + '++')}){SPACE}*+\z"
    )
