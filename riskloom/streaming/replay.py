"""Backfill a streaming job from a stored table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.tables import read_for_parsing
from riskloom.storage import files
from riskloom.streaming.job import StreamJob, read_stream


def replay(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job: StreamJob,
    num_deliveries: int = 3,
    streams: Sequence[str] = ("true",),
    state_partitions: int | None = None,
) -> DataFrame:
    """Run an unmodified job on the table rows whose IDs it has not yet received, and return its result.

    Rows are hash-partitioned by ID into deliveries, so they arrive out of order. For each delivery, the job resumes
    from its checkpoint, processes the available data and stops, as it would under a scheduler. An interrupted replay
    can be rerun, and processes its pending deliveries first.

    Args:
        streams: One SQL filter condition per input stream of the job.
        state_partitions: See ``read_stream``.
    """
    df = read_for_parsing(spark, data_dir, table)
    id_column = df.columns[0]
    staging_dir = f"{job.folder}/waiting"
    inbox_dir = f"{job.folder}/inbox"

    def process_available() -> None:
        stream = read_stream(spark, inbox_dir, table, state_partitions)
        job.start(
            *[stream.filter(condition) for condition in streams]
        ).awaitTermination()

    def process_staged(run_id: int) -> None:
        for name in sorted(files.list_names(spark, f"{staging_dir}/{run_id}")):
            if name.startswith("delivery="):
                files.move(
                    spark,
                    f"{staging_dir}/{run_id}/{name}",
                    f"{inbox_dir}/{run_id}_{name.removeprefix('delivery=')}",
                )
                process_available()

    if num_runs := len(files.list_complete_folders(spark, staging_dir)):
        if files.exists(spark, inbox_dir):
            process_available()
        process_staged(num_runs - 1)
    if files.exists(spark, inbox_dir):
        delivered = spark.read.schema(df.schema).parquet(
            inbox_dir, recursiveFileLookup=True
        )
        df = df.join(delivered, id_column, "left_anti")
    partitioned = df.selectExpr(
        "*", f"pmod(xxhash64({id_column}), {num_deliveries}) AS delivery"
    )
    partitioned.write.mode("overwrite").partitionBy("delivery").parquet(
        f"{staging_dir}/{num_runs}"
    )
    process_staged(num_runs)
    if not files.exists(spark, inbox_dir):
        # Write an empty first delivery so the job still creates its tables.
        df.limit(0).write.parquet(f"{inbox_dir}/nothing")
        process_available()
    return job.result()
