"""Scratch tables on the cluster's shared storage, where they survive executor loss."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from riskloom.session import get_shuffle_partitions
from riskloom.storage import files

logger = logging.getLogger(__name__)
_scoped_scratch_folder: ContextVar[str | None] = ContextVar(
    "block_folder", default=None
)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path under ``spark.checkpoint.dir``.

    What is written there lasts as long as the application, or as the ``temporary_tables`` block around the call.
    """
    return f"{_get_current_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in the block on exit. DataFrames that read them must not be used afterwards."""
    with files.temporary_folder(spark, _get_current_folder(spark)) as folder:
        token = _scoped_scratch_folder.set(folder)
        try:
            yield
        finally:
            _scoped_scratch_folder.reset(token)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and return a DataFrame that reads it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Evaluate ``df`` once into a scratch table and return that table, truncating the lineage.

    Unlike a cache or an RDD checkpoint, the table supports column pruning for downstream reads and gives
    the planner accurate size statistics, so it is only broadcast when it really is small.
    """
    return write_table(df, new_scratch_path(df.sparkSession, label))


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete any intermediate scratch tables it created."""
    path = new_scratch_path(spark, label)
    with temporary_tables(spark):
        return write_table(build_df(), path)


def materialize_bucketed(df: DataFrame, key: str, label: str) -> DataFrame:
    """Materialize ``df`` as a bucketed table, so that joins and aggregations on ``key`` don't shuffle it.

    Each task writes one file per bucket it has rows for, so each input partition should contain few distinct keys.
    """
    spark = df.sparkSession
    num_buckets = min(
        get_shuffle_partitions(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    table_name = f"riskloom_{uuid.uuid4().hex}"
    writer = df.write.bucketBy(num_buckets, key).options(
        path=new_scratch_path(spark, label), compression="zstd"
    )
    writer.saveAsTable(table_name, format="parquet")
    try:
        return spark.table(table_name)
    finally:
        # The DataFrame retains the file locations and bucket spec, so the catalog entry is no longer needed.
        spark.sql(f"DROP TABLE {table_name}")


def write_report(
    df: DataFrame, path: str, message: str, condition: str = "true"
) -> DataFrame:
    """Write a report table for manual review, and log a warning with the count if any rows match a SQL condition."""
    report_df = write_table(df, path)
    if match_count := report_df.filter(condition).count():
        logger.warning("%d %s; see %s", match_count, message, path)
    return report_df


def get_application_folder(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``. Only a local master may leave that unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return _create_application_folder(spark.sparkContext, checkpoint_dir)


def _get_current_folder(spark: SparkSession) -> str:
    return _scoped_scratch_folder.get() or get_application_folder(spark)


@cache
def _create_application_folder(context: SparkContext, shared: str | None) -> str:
    if shared is None:
        if context.master != "local" and not context.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        shared = tempfile.gettempdir()
    return files.create_temp_folder(SparkSession.active(), shared)
