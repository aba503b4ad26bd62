"""Build packed training sequences from raw documents: quality filtering, two deduplication stages, and packing.

Each stage's output is written before the next stage reads it. All stages except packing preserve their input columns,
regardless of column names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import length, struct, when

from riskloom.llm.packing import assemble_sequences, pack_documents
from riskloom.llm.quality import score_document_quality
from riskloom.llm.simhash import near_duplicate_groups
from riskloom.llm.substrings import remove_duplicate_substrings
from riskloom.llm.tables import read_corpus_table
from riskloom.operators.ranking import top_n_per_group
from riskloom.operators.skew import broadcast_if_small
from riskloom.storage.scratch import (
    materialize,
    new_scratch_path,
    temporary_tables,
    write_table,
)

# Broadcast up to this many IDs (8 MB). Above this threshold, the join shuffles the documents.
MAX_BROADCAST_IDS = 1_000_000


def drop_unfit(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects: junk, toxic, null and blank texts.

    The classifier uses ``source`` as the host and ``lang`` as the path. Rows that share a ``doc_id`` are treated as
    one document and are all dropped if any is rejected. Rows with a null ``doc_id`` are also dropped.
    """
    scored_df = score_document_quality(
        docs, read_corpus_table(spark, sf_dir, "labels"), host="source", path="lang"
    )
    return _exclude_documents(docs, scored_df.filter("NOT keep"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each SimHash group. Null and blank texts form one group.

    Among rows that share a ``doc_id``, the one whose text sorts first is used. Rows with a null ``doc_id`` are dropped.
    """
    dup_ids = materialize(
        docs.groupBy("doc_id").count().filter("count > 1").select("doc_id"),
        "repeated-ids",
    )
    if not dup_ids.isEmpty():
        dup_rows = docs.join(dup_ids, "doc_id", "left_semi").select(
            "doc_id", "text", struct(docs["*"]).alias("row")
        )
        docs = _exclude_documents(docs, dup_ids).union(
            top_n_per_group(dup_rows, ["doc_id"], ["text"]).select("row.*")
        )
    return _exclude_documents(
        docs, near_duplicate_groups(docs).filter("doc_id != component_id")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 13 or more words that appear in an earlier document, and update ``n_chars``.

    Documents with all words removed are dropped. Those with none removed, including null and blank ones, are unchanged.
    """
    df = remove_duplicate_substrings(
        docs.select("doc_id", "text", struct(docs.drop("text")["*"]).alias("rest"))
    )
    columns = {name: F.col("rest")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = when(F.col("n_removed") > 0, length("text")).otherwise(
            columns["n_chars"]
        )
    return df.filter("n_removed = 0 OR n_removed < n_words").select(
        [col.alias(name) for name, col in columns.items()]
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows and pack them into 1,024-token sequences, each listing its source ``doc_ids``."""
    return assemble_sequences(pack_documents(docs))


STAGES = [
    ("quality_classifier", drop_unfit),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to ``output_dir`` (default: scratch space)."""
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with temporary_tables(spark):
            docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


def _exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    ids = materialize(excluded_df.select("doc_id"), "dropped-ids")
    ids = broadcast_if_small(ids, MAX_BROADCAST_IDS)
    return docs.filter(docs["doc_id"].isNotNull()).join(
        ids, docs["doc_id"] == ids["doc_id"], "left_anti"
    )
