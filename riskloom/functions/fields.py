"""Cleaning rules for report fields. Each returns null for invalid input instead of raising an error."""

from collections.abc import Mapping
from string import ascii_lowercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat_ws,
    isnotnull,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    trim,
    when,
)

from riskloom.functions.columns import ColumnOrName
from riskloom.functions.text import (
    SPACE,
    empty_to_null,
    look_up,
    optional_text,
    squish,
    title_case,
)

# Aliases for the six canonical categories. Keys use the normalized form returned by category_key.
CATEGORY_ALIASES = {
    "cybersecurity": "cybersecurity",
    "cyber security": "cybersecurity",
    "cyber": "cybersecurity",
    "legal regulatory": "legal_regulatory",
    "legal": "legal_regulatory",
    "regulatory": "legal_regulatory",
    "financial": "financial",
    "financial distress": "financial",
    "finance": "financial",
    "supply chain": "supply_chain",
    "leadership": "leadership",
    "leadership change": "leadership",
    "management": "leadership",
    "fraud reputation": "fraud_reputation",
    "fraud": "fraud_reputation",
    "reputation": "fraud_reputation",
}
CATEGORIES = tuple(dict.fromkeys(CATEGORY_ALIASES.values()))

# Built-in country aliases. Keys use the normalized form returned by country_key.
COUNTRY_ALIASES = {
    "usa": "United States",
    "us": "United States",
    "unitedstates": "United States",
    "uk": "United Kingdom",
    "unitedkingdom": "United Kingdom",
    "uae": "United Arab Emirates",
    "unitedarabemirates": "United Arab Emirates",
    "aus": "Australia",
    "australia": "Australia",
    "india": "India",
    "japan": "Japan",
    "germany": "Germany",
    "singapore": "Singapore",
}

# Regex patterns for the legal suffixes to strip from company names.
LEGAL_SUFFIXES = ("ltd", r"pvt\.? ?ltd", "limited", "inc", "llc", "llp", "corp", "co")

_DECIMAL_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
# Listed explicitly: Java 17 matches a multi-range character class about 50x slower when many tasks share a JVM.
_KEY_CHARACTERS = ascii_lowercase + digits


def display_name(raw: ColumnOrName) -> Column:
    """Normalize a company name's whitespace and strip surrounding commas, preserving case and legal suffix."""
    return empty_to_null(btrim(squish(raw), lit(",")))


def strip_legal_suffix(name: ColumnOrName) -> Column:
    """Lowercase a display name and remove at most one trailing legal suffix."""
    return regexp_replace(
        lower(name),
        rf"(?:\A|[^\p{{L}}\p{{N}}_])(?:{'|'.join(LEGAL_SUFFIXES)})\.? *\z",
        "",
    )


def company_key(name: ColumnOrName) -> Column:
    """Build a company's matching key from the a-z and 0-9 tokens in its name, excluding the legal suffix."""
    return trim(regexp_replace(strip_legal_suffix(name), f"[^{_KEY_CHARACTERS}]+", " "))


def category_key(raw: ColumnOrName) -> Column:
    """Normalize a category to its lookup key: lowercase, with single spaces as separators."""
    return trim(regexp_replace(lower(raw), f"[-_{SPACE}]+", " "))


def category(
    raw: ColumnOrName, spellings: Mapping[str, str] = CATEGORY_ALIASES
) -> Column:
    """Map an alias to its canonical category, or null if unknown. No fuzzy matching is applied."""
    return look_up(category_key(raw), spellings)


def country_key(raw: ColumnOrName) -> Column:
    """Normalize a country to its lookup key: lowercase, without periods or whitespace."""
    return regexp_replace(lower(raw), f"[.{SPACE}]+", "")


def country(
    raw: ColumnOrName, spellings: Mapping[str, str] = COUNTRY_ALIASES
) -> Column:
    """Map an alias to its canonical country name, falling back to the cleaned value in title case."""
    return coalesce(
        look_up(country_key(raw), spellings), title_case(optional_text(raw))
    )


def severity(raw: ColumnOrName) -> Column:
    """Parse a severity as an integer from 1 to 5."""
    return regexp_extract(raw, _full_match_pattern(r"\+?0*+([1-5])"), 1).try_cast("int")


def confidence(raw: ColumnOrName) -> Column:
    """Parse a confidence as a decimal number from 0 to 1. A plain cast would also accept ``0.5d`` and ``0x1p-1``."""
    number = regexp_extract(
        raw, _full_match_pattern(f"({_DECIMAL_NUMBER})"), 1
    ).try_cast("double")
    return when(number.between(0, 1), F.abs(number))


def description_key(description: ColumnOrName) -> Column:
    """Normalize a cleaned description to lowercase letters, digits and spaces. Null becomes an empty string."""
    return regexp_replace(
        lower(coalesce(description, lit(""))), f"[^{_KEY_CHARACTERS} ]", ""
    )


def incident_key(
    company: ColumnOrName, category_name: ColumnOrName, description: ColumnOrName
) -> Column:
    """Build an incident's deduplication key from its company key, category and description key."""
    return concat_ws("|", company, category_name, description_key(description))


def completeness(*optional_fields: ColumnOrName) -> Column:
    """Count the cleaned fields that are not null."""
    return sum(isnotnull(field).cast("int") for field in optional_fields)


def _full_match_pattern(pattern: str) -> str:
    return rf"\A{SPACE}*+{pattern}{SPACE}*+\z"
