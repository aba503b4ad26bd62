"""Reader for the corpus tables.

- ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
- ``labels``: ``doc_id``, ``quality``, ``toxic`` (0/1 labels for a subset of the documents)
- ``pages``: ``page_id``, ``url``, ``html``
- ``conversations``: ``conv_id``, ``turn``, ``role``, ``text``
- ``embeddings``: ``vec_id``, ``embedding``
"""

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")
