"""An incident archive partitioned by UTC month of publication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_date

from riskloom.functions.times import utc_month
from riskloom.schemas import INPUT_TABLES
from riskloom.storage import files


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archived incidents, including the ``published_month`` partition column."""
    return spark.read.schema(
        f"{INPUT_TABLES['incidents']}, published_month date"
    ).parquet(path)


def add_to_archive(incidents: DataFrame, path: str) -> None:
    """Append the incidents whose ``incident_no`` is not already in the affected month partitions.

    Only the ids in those partitions are read, and existing files are never rewritten. The load is idempotent, so
    an interrupted run can be completed by rerunning it.
    """
    spark = incidents.sparkSession
    incoming = incidents.withColumn("published_month", utc_month("published_at"))
    if files.exists(spark, path):
        months = incoming.selectExpr("collect_set(unix_date(published_month))").first()[
            0
        ]
        existing = read_archive(spark, path).filter(
            unix_date("published_month").isin(months)
        )
        incoming = incoming.join(existing, "incident_no", "left_anti")
    incoming.hint("rebalance", "published_month").write.mode("append").partitionBy(
        "published_month"
    ).parquet(path)
