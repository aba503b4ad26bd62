"""Text normalization helpers for whitespace, null markers and letter case."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    expr,
    initcap,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    trim,
    try_element_at,
    unhex,
)

from riskloom.functions.columns import ColumnOrName

SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
# Match any whitespace sequence except a single ASCII space, so already normalized text is never rewritten.
_IRREGULAR_WHITESPACE = f"{SPACE}(?:{SPACE}++|(?<! ))"
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_INNER_SIGMA = rf"Σ(?=[\p{{Mn}}\p{{Me}}\p{{Cf}}\p{{Lm}}\p{{Sk}}'.:·‘’]+[{_CASED}])"

# Placeholders that feeds use for missing optional values, matched case-insensitively.
NULL_MARKERS = ("null", "none", "n/a")


def squish(text: ColumnOrName) -> Column:
    """Collapse consecutive Unicode whitespace into a single space, and trim."""
    return trim(regexp_replace(text, _IRREGULAR_WHITESPACE, " "))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return coalesce(text, lit("")).rlike(rf"\A{SPACE}*+\z")


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def optional_text(text: ColumnOrName) -> Column:
    """Normalize whitespace, and replace empty strings and null markers with null."""
    null_marker_pattern = rf"\A{SPACE}*+(?i:{'|'.join(NULL_MARKERS)}){SPACE}*+\z"
    return empty_to_null(
        trim(
            regexp_replace(text, f"{null_marker_pattern}|{_IRREGULAR_WHITESPACE}", " ")
        )
    )


def title_case(squished: ColumnOrName) -> Column:
    """Capitalize each sequence of letters, including after a hyphen or an apostrophe.

    ``initcap`` only splits words on spaces, so each sequence gets a temporary tab-and-space prefix, which can't occur
    in whitespace-normalized input. Any sigma that would then be treated as word-final is lowercased first.
    """
    delimited = regexp_replace(
        regexp_replace(squished, _INNER_SIGMA, "σ"), f"[{_CASED}]+", "\t $0"
    )
    return replace(initcap(delimited), lit("\t "), lit(""))


def look_up(key: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Look up the key in a small static mapping, returning null if it is missing."""
    return try_element_at(
        create_map(*[lit(text) for entry in mapping.items() for text in entry]), key
    )


def words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase letter sequences, in any script. Null returns an empty array."""
    return regexp_extract_all(
        lower(coalesce(text, lit(""))), lit(r"\p{L}[\p{L}\p{M}]*"), 0
    )


def filter_by_vocabulary(column: str, vocabulary: Sequence[str]) -> Column:
    """Filter a token array to a vocabulary using a hash lookup. Both must contain tokens as produced by ``words``."""
    vocabulary_sql = ", ".join(f"'{word}'" for word in vocabulary) or "NULL"
    return expr(f"filter({column}, word -> word IN ({vocabulary_sql}))")


def fingerprint(text: ColumnOrName) -> Column:
    """Return a 32-byte SHA-256 digest, to reduce shuffle size when long text is only compared for equality."""
    return unhex(sha2(text, 256))
