"""Base classes for checkpointed streaming jobs that write each micro-batch exactly once.

No job uses a watermark: reports can arrive months late and must still be counted, so late data is never dropped.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.schemas import INPUT_TABLES
from riskloom.session import clone_session
from riskloom.storage.scratch import temporary_tables
from riskloom.storage.tables import KeyedTable


def read_stream(
    spark: SparkSession,
    path: str,
    table: str,
    state_partitions: int | None = None,
    **options: object,
) -> DataFrame:
    """Stream the Parquet files under ``path`` using the declared schema of an input table.

    A job's first run permanently fixes its number of state store partitions: ``state_partitions`` if given, otherwise
    the session's shuffle partition count. Size it for all the keys the job will ever see.
    """
    if state_partitions is not None:
        spark = clone_session(
            spark, {"spark.sql.shuffle.partitions": str(state_partitions)}
        )
    return (
        spark.readStream.schema(INPUT_TABLES[table])
        .options(recursiveFileLookup=True, **options)
        .parquet(path)
    )


class StreamJob(ABC):
    """Maintains the tables in ``folder``. Restarting with the same folder resumes from the checkpoint."""

    output_mode = "append"

    def __init__(self, folder: str) -> None:
        self.folder = folder

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams before they reach the ``foreachBatch`` sink."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one prepared micro-batch. An interrupted batch is retried with the same rows and batch ID."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``1 minute``, or else process all available data and stop."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_tables(batch_df.sparkSession):
                self.apply(batch_df, batch_id)

        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()


class AggregateJob(StreamJob):
    """A streaming aggregation that keeps its state in Spark's state store and upserts changed rows."""

    output_mode = "update"
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(folder)
        self.table = KeyedTable(spark, f"{folder}/table", self.keys)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in self.table.batches():
            # The batch is already committed, but it must still be evaluated for the state store to advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.upsert(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.table.read()
