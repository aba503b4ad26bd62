"""Detect near-duplicate incidents by text similarity."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    collect_list,
    concat,
    desc,
    expr,
    reverse,
    sort_array,
    unix_date,
)

from riskloom.functions.text import filter_by_vocabulary
from riskloom.functions.times import utc_date
from riskloom.storage.scratch import materialize

# Number of most frequent words to order by frequency; all others are treated as equally rare.
COUNTED_WORDS = 1000
# Texts with more distinct words than this match on single-word signatures, because they have too many word pairs.
LONG_TEXT = 64


def find_near_duplicate_pairs(
    incidents: DataFrame, min_similarity: float = 0.8, max_days: int = 3
) -> DataFrame:
    """Find pairs of incidents with the same company and category, close publication dates and similar word sets.

    The result is exact. Prefix filtering compares only incidents that share a signature of their rarest words, as
    no other pair can reach the threshold (Xiao et al., "Efficient similarity joins for near duplicate detection").

    Args:
        incidents: One row per incident, with ``report_id``, ``dedup_key``, ``company_key``, ``category`` and
            ``published_at``.
        min_similarity: Minimum Jaccard similarity of the two word sets.
        max_days: Maximum number of days between the UTC publication dates.
    """
    if not 0 < min_similarity <= 1 or max_days < 0:
        raise ValueError(
            "min_similarity must be above 0 and at most 1, and max_days can't be negative"
        )
    words = expr("array_remove(split(substring_index(dedup_key, '|', -1), ' '), '')")
    texts = incidents.select(
        "report_id",
        "company_key",
        "category",
        unix_date(utc_date("published_at")).alias("day"),
        sort_array(array_distinct(words)).alias("words"),
    )
    texts = materialize(texts, "texts")
    block_keys = ("company_key", "category")
    return (
        _generate_candidate_pairs(
            texts, Fraction(min_similarity).limit_denominator(10_000), max_days
        )
        .join(
            texts.selectExpr("report_id AS report_a", *block_keys, "words AS words_a"),
            "report_a",
        )
        .join(
            texts.selectExpr("report_id AS report_b", *block_keys, "words AS words_b"),
            ["report_b", *block_keys],
        )
        .selectExpr("*", "size(array_intersect(words_a, words_b)) AS shared")
        .selectExpr(
            "*", "shared / (size(words_a) + size(words_b) - shared) AS similarity"
        )
        .selectExpr("report_a", "report_b", "company_key", "similarity")
        .filter(f"similarity >= {min_similarity}D")
    )


def _generate_candidate_pairs(
    texts: DataFrame, threshold: Fraction, max_days: int
) -> DataFrame:
    """Return pairs within ``max_days`` that share a signature and whose overlap upper bound meets the threshold."""
    numerator, denominator = threshold.as_integer_ratio()
    period_days = max(2 * max_days, 1)
    signatures = _generate_signatures(texts, threshold)
    longer_side = signatures.selectExpr(
        f"xxhash64(signature, floor(day / {period_days})) AS bucket", "struct(*) AS y"
    )
    periods_expr = f"sequence(floor((day - {max_days}) / {period_days}), floor((day + {max_days}) / {period_days}))"
    shorter_side = (
        signatures.filter(
            f"most_shared * {numerator + denominator}L >= length * {2 * numerator}L"
        )
        .selectExpr("*", f"explode({periods_expr}) AS period")
        .selectExpr("xxhash64(signature, period) AS bucket", "struct(*) AS x")
    )
    # Force a sort-merge join: the planner ignores the row growth from exploding signatures and might broadcast a side.
    return (
        shorter_side.join(longer_side.hint("merge"), "bucket")
        .filter(
            f"(x.length, x.report_id) < (y.length, y.report_id) AND abs(x.day - y.day) <= {max_days}"
        )
        .filter(
            f"least(x.most_shared, y.most_shared) * {numerator + denominator}L >= (x.length + y.length) * {numerator}L"
        )
        .selectExpr(
            "least(x.report_id, y.report_id) AS report_a",
            "greatest(x.report_id, y.report_id) AS report_b",
        )
        .distinct()
    )


def _generate_signatures(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate a signature for each word pair or single word that could be the rarest shared with a similar text.

    Up to ``spare`` of a text's words may be missing from a similar text, so the first two shared words fall within
    a prefix of length ``spare + 2``. ``most_shared`` is the resulting upper bound on the overlap of the two texts.
    """
    min_overlap = (
        f"int(ceil(length * {threshold.numerator}L / {threshold.denominator}))"
    )
    prefixes = texts.withColumn("words", _sort_words_by_rarity(texts)).selectExpr(
        "report_id",
        "day",
        "size(words) AS length",
        f"length - {min_overlap} AS spare",
        "transform(slice(words, 1, spare + 2), word -> xxhash64(company_key, category, word)) AS tokens",
    )
    max_second_index = (
        f"IF(length <= {int(LONG_TEXT / threshold)}, size(tokens) - 1, first)"
    )
    return (
        materialize(prefixes, "rarest-words")
        .filter("length > 0")
        .selectExpr("*", "explode(sequence(0, spare)) AS first")
        .selectExpr("*", f"explode(sequence(first, {max_second_index})) AS second")
        .filter(f"second > first OR length > {LONG_TEXT} OR length - spare < 2")
        .selectExpr(
            "report_id",
            "day",
            "length",
            "xxhash64(tokens[first], tokens[second]) AS signature",
            "length - second + int(second > first) AS most_shared",
        )
    )


def _sort_words_by_rarity(texts: DataFrame) -> Column:
    """Sort each text's words in a global order, rarest first: by log3 frequency band, then reverse alphabetically."""
    bands = (
        texts.selectExpr("explode(words) AS word")
        .groupBy("word")
        .count()
        .orderBy(desc("count"), "word")
        .limit(COUNTED_WORDS)
        .groupBy(expr("floor(log(3, count)) AS band"))
        .agg(collect_list("word"))
        .collect()
    )
    words_by_band = [
        filter_by_vocabulary("words", vocabulary)
        for _, vocabulary in sorted(bands, reverse=True)
    ]
    return reverse(array_distinct(concat(*words_by_band, "words")))
