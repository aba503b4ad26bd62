"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two  WORDS",
    "\x0bedges\x0c and\r\nbreaks ",
    "no\u00a0break\u2003spaces\x1cand\x85others stay inside words",
    "ÉCOLE École İ ß 数据 🙂 a\x00b ▁mark",
    "again " * 40,
    "x" * 3000,
]
# Column names that the operators use internally.
CLASHING_COLUMNS = (
    *(
        "block",
        "_block",
        "_row",
        "shard",
        "node",
        "key",
        "mask",
        "size",
        "count",
        "rank",
        "score",
        "host",
        "path",
    ),
    *(
        "fingerprint",
        "component_id",
        "n_words",
        "n_removed",
        "start",
        "length",
        "offset",
        "ids",
        "keep",
        "quality",
    ),
    *("row", "rest", "rule", "verdict", "sound", "evidence", "trains", "with.dot"),
)


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate random text with word frequencies heavily skewed toward low word IDs."""
    rng = random.Random(seed)
    return " ".join(word(int(vocab_size ** rng.random())) for _ in range(num_words))


def word(word_id: int) -> str:
    """Map an integer ID to a unique pronounceable word."""
    return "".join(
        "bdfgklmnrs"[int(digit)] + "aeiou"[i % 5]
        for i, digit in enumerate(str(word_id))
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns named after the operators' internal columns to expose name collisions."""
    return df.select(
        "*",
        *[
            lit("extra").alias(name)
            for name in CLASHING_COLUMNS
            if name not in df.columns
        ]
    )


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str, num_partitions: int = 3
) -> DataFrame:
    """Create a partitioned DataFrame from ``rows`` and add the clashing columns."""
    return with_clashing_columns(
        spark.createDataFrame(
            spark.sparkContext.parallelize(list(rows), num_partitions), schema
        )
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of ``(doc_id, text)`` rows using ``table``."""
    return table(spark, rows, "doc_id long, text string", num_partitions)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return rows as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
