"""Decode JSON documents containing a ``results`` array of reports, entirely in the JVM."""

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    btrim,
    col,
    concat,
    expr,
    from_json,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    to_json,
    transform,
    when,
)

from riskloom.functions.columns import ColumnOrName, as_column, compute_once
from riskloom.schemas import FIELDS, RAW_FIELDS_DDL

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}
_FIELD_NAME_PATTERN = rf'"(?:{"|".join(FIELDS)})"\s*+:\s*+'
_NUMBER_IN_FIELD = (
    rf"({_FIELD_NAME_PATTERN})(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)"
)
_TEXT_ELEMENT_WITH_BRACE = r'([\[,]\s*+")(?=\{|\\u007[bB])'
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Match an array or object. The regex can't recurse, so values nested deeper than this are re-serialized by Spark.
_MAX_DEPTH = 16
_NESTED_VALUE_PATTERN = reduce(
    lambda inner, _: rf'[\[{{](?:[^"\[\]{{}}]++|{_STRING_PATTERN}|{inner})*+[\]}}]',
    range(_MAX_DEPTH),
    "(?!)",
)
# Appended to the input during validation. It is random so that no input can spoof the end marker.
_END_SENTINEL = f"end{uuid.uuid4().hex}"


def is_json_object(text: ColumnOrName) -> Column:
    """Return whether the text is exactly one complete JSON object.

    ``from_json`` stops after the first value and ignores trailing content, so the text is parsed as the
    first of two array elements.
    """
    sentinel = f'{{"{_END_SENTINEL}":1}}'
    pair = from_json(
        concat(lit("["), text, lit(f",{sentinel}]")),
        f"array<struct<{_END_SENTINEL}: int>>",
        _STRICT_JSON_OPTIONS,
    )
    return to_json(pair).eqNullSafe(f"[{{}},{sentinel}]")


def is_json_value(text: ColumnOrName) -> Column:
    """Return whether the text is exactly one complete JSON value of any type."""
    pair = from_json(
        concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return array_position(pair, _END_SENTINEL).eqNullSafe(2)


def decode(document: ColumnOrName, schema: str) -> Column:
    """Parse a JSON object with the given schema; fields that don't match their declared type become null."""
    return from_json(document, schema, _STRICT_JSON_OPTIONS)


def with_json_object(
    df: DataFrame, json_column: str, schema: str, output_column: str
) -> DataFrame:
    """Add the result of ``decode`` as ``output_column``, or null if the input isn't exactly one complete JSON object.

    Valid input is checked and decoded in a single parse. Spark reports type mismatches and syntax errors the same way,
    so only rows with such an error are parsed again to distinguish the two.
    """
    wrapped = concat(
        lit(f'{{"{_END_SENTINEL}":['), json_column, lit(f',{{"{_END_SENTINEL}":1}}]}}')
    )
    wrapper_schema = (
        f"{_END_SENTINEL} array<struct<{schema}, {_END_SENTINEL} int>>, flaw string"
    )
    parsed_df = compute_once(
        df,
        _parsed=from_json(
            wrapped,
            wrapper_schema,
            _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "flaw"},
        ),
    )
    pair = f"_parsed.{_END_SENTINEL}"
    is_valid = expr(
        f"_parsed.flaw IS NULL AND {pair}.{_END_SENTINEL} <=> array(NULL, 1)"
    )
    decoded = when(is_valid, col(pair)[0].dropFields(_END_SENTINEL)).when(
        is_json_object(json_column), decode(json_column, schema)
    )
    return compute_once(parsed_df, **{output_column: decoded}).drop("_parsed")


def decode_results(document: ColumnOrName) -> Column:
    """Parse a document's ``results`` into an array of ``decode_record`` structs, or null if it has no such array.

    Elements are decoded individually, so a non-object element doesn't affect the others.
    """
    # Prefix string elements that start with a brace with a space, so they aren't mistaken for objects once decoded.
    text = as_column(document)
    preserved = preserve_json_literals(document)
    needs_padding = text.contains('"{') | text.contains('"\\u007')
    padded = when(
        needs_padding, regexp_replace(preserved, _TEXT_ELEMENT_WITH_BRACE, "$1 ")
    ).otherwise(preserved)
    return transform(decode(padded, "results array<string>")["results"], decode_record)


def decode_record(element: Column) -> Column:
    """Parse one report's JSON into a struct of a ``malformed`` flag and its nine string ``fields``."""
    is_object = element.startswith("{").eqNullSafe(True)
    return struct(
        (~is_object).alias("malformed"),
        when(is_object, decode(element, RAW_FIELDS_DDL)).alias("fields"),
    )


def explode_records(
    documents_df: DataFrame, results: ColumnOrName, keep: Sequence[str]
) -> DataFrame:
    """Return one row per decoded result, with the ``keep`` columns, ``record_no``, ``malformed`` and the nine fields."""
    return documents_df.select(
        *keep, posexplode(results).alias("position", "record")
    ).selectExpr(
        *keep, "position + 1 AS record_no", "record.malformed", "record.fields.*"
    )


def preserve_json_literals(document: ColumnOrName) -> Column:
    """Quote numbers, arrays and objects in report fields so Spark doesn't normalize them, e.g. ``0.50`` to ``0.5``."""
    nested_field_pattern = rf"\A({_FIELD_NAME_PATTERN})(?s:(.+))"

    def quote_nested_value(token: Column) -> Column:
        name, value = (
            regexp_extract(token, nested_field_pattern, group) for group in (1, 2)
        )
        quoted_value = btrim(to_json(array(value)), lit("[]"))
        return when(
            token.rlike(nested_field_pattern), concat(name, quoted_value)
        ).otherwise(token)

    text = as_column(document)
    tokens = regexp_extract_all(
        text,
        lit(
            rf'{_FIELD_NAME_PATTERN}{_NESTED_VALUE_PATTERN}|{_STRING_PATTERN}|[^"]++|"'
        ),
        0,
    )
    flattened = when(
        text.rlike(rf"{_FIELD_NAME_PATTERN}[\[{{]"),
        array_join(transform(tokens, quote_nested_value), ""),
    ).otherwise(text)
    return regexp_replace(flattened, _NUMBER_IN_FIELD, '$1"$2"')
