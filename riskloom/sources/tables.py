"""Read the landed Parquet tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.schemas import INPUT_TABLES
from riskloom.storage import files

# Typical row group size. Parquet files can only be split at row group boundaries.
ROW_GROUP_BYTES = 64 << 20
# Below this much compressed text, task startup overhead exceeds the parsing time.
MIN_TASK_BYTES = 128 << 10


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<data_dir>/<name>.parquet``, which may be a file or a folder."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table like ``read_table``, for workloads where parsing a row costs far more than shuffling it.

    A table with too few input splits to use every core is repartitioned first. Large tables are returned unchanged.
    """
    df = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= num_cores:
        return df
    size_bytes = files.size_in_bytes(spark, f"{data_dir}/{name}.parquet")
    num_tasks = min(num_cores, size_bytes // MIN_TASK_BYTES)
    return (
        df.repartition(num_tasks, df.columns[0])
        if num_tasks > max(1, 2 * size_bytes / ROW_GROUP_BYTES)
        else df
    )
