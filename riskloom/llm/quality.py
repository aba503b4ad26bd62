"""Score document quality by combining a text classifier with a site-level prior."""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, xxhash64

from riskloom.functions.columns import ColumnOrName, as_column
from riskloom.llm import blocks
from riskloom.llm.shrinkage import with_group_posteriors
from riskloom.llm.text_classifier import DefectClassifier
from riskloom.operators.ranking import top_n_per_group
from riskloom.storage.scratch import materialize

# Defects that make a document unsuitable for training, as SQL predicates over the label columns.
DEFECTS = {"junk": "quality = 0", "toxic": "toxic = 1"}


def score_document_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: ColumnOrName,
    path: ColumnOrName,
    defects: Mapping[str, str] = DEFECTS,
    min_quality: float = 0.5,
    max_training_rows: int = 20_000,
) -> DataFrame:
    """Compute each document's ``quality`` (the posterior probability that it is defect-free) and a ``keep`` flag.

    The prior is ``site_quality``: the defect-free rate for the document's path, shrunk towards the host rate, which is
    in turn shrunk towards the global rate, using beta-binomial priors fitted to all labels. A text classifier supplies
    ``evidence``, a log likelihood ratio, and a probability ``p_<name>`` for each defect.

    Returns one row per input row, including duplicates. Extra columns are ignored, and empty input produces empty
    output. Texts are never truncated. A null or blank text has nothing to train on, so it scores zero and isn't kept. A
    null host or path is treated as an empty string. A label that is null for one defect is used only if it flags
    another, and conflicting labels resolve to defective. If there are no labels, every non-blank document is kept. The
    ``min_quality`` threshold is inclusive.

    Args:
        docs: DataFrame with ``doc_id`` and ``text``.
        labels: DataFrame with ``doc_id`` and the columns referenced by ``defects``, for a subset of the documents.
        host: Column holding the document's site.
        path: Column holding the document's section within that site.
        max_training_rows: Maximum number of labelled documents used to train the classifier, sampled by id hash.
    """
    flags = [
        expr(f"bool_or({condition}) AS {name}") for name, condition in defects.items()
    ]
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(*flags)
        .withColumn("sound", expr(f"int(NOT ({' OR '.join(defects)}))"))
    )
    doc_labels = materialize(
        doc_labels.filter("sound IS NOT NULL").fillna(False, list(defects)), "labels"
    )
    classifier = DefectClassifier.fit(
        _training_sample(docs, doc_labels.drop("sound"), max_training_rows),
        list(defects),
    )
    prob_columns = [f"p_{name}" for name in defects]

    def classify_block(_: int, block: pa.Table) -> pa.Table:
        log_p_absent = -np.logaddexp(0, np.clip(classifier.log_odds(block), -30, 30))
        log_p_clean = log_p_absent.sum(axis=0)
        evidence = (
            log_p_clean - np.log(-np.expm1(log_p_clean)) - _logit(classifier.sound_rate)
        )
        metadata = block.drop_columns("text")
        return pa.table(
            [*metadata.columns, evidence, *-np.expm1(log_p_absent)],
            [*metadata.column_names, "evidence", *prob_columns],
        )

    df = docs.select(
        col("doc_id").cast("long"),
        coalesce(as_column(host).cast("string"), lit("")).alias("host"),
        coalesce(as_column(path).cast("string"), lit("")).alias("path"),
        coalesce(col("text").rlike(r"\S"), lit(False)).alias("has_words"),
        "text",
    )
    schema = "doc_id long, host string, path string, has_words boolean, evidence double"
    classified = blocks.map_blocks(
        df,
        classify_block,
        schema + "".join(f", {name} double" for name in prob_columns),
    )
    labelled = materialize(
        classified.join(doc_labels.select("doc_id", "sound"), "doc_id", "left"),
        "evidence",
    )
    with_site_rates = with_group_posteriors(
        labelled, ["host", "path"], "sound", spread_by="doc_id"
    )
    quality_sql = (
        "IF(has_words, rate_mean / (rate_mean + (1 - rate_mean) * exp(-evidence)), 0)"
    )
    return with_site_rates.selectExpr(
        "doc_id",
        f"{quality_sql} AS quality",
        f"has_words AND {quality_sql} >= {min_quality}D AS keep",
        "host",
        "path",
        "rate_mean AS site_quality",
        "evidence",
        *prob_columns,
    )


def _training_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample labelled documents by id hash. Only ids are sorted; the bounded sample is broadcast-joined to texts."""
    sampled = (
        labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    texts = (
        docs.select("doc_id", "text")
        .filter(col("text").isNotNull())
        .join(broadcast(sampled), "doc_id")
    )
    return materialize(top_n_per_group(texts, ["doc_id"], ["text"]), "training-sample")


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
