"""Parquet tables with exactly-once writes of numbered batches.

Each batch is an ordinary Spark write to its own folder, and is committed once Spark marks that folder complete.
A failed write is invisible to readers and is retried on restart; a batch that is already committed is skipped.
Committed folders are immutable, so readers need no locks. A table supports one writer at a time.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    desc,
    expr,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from riskloom.storage import files
from riskloom.storage.key_filter import KeyBloomFilter
from riskloom.storage.scratch import materialize, temporary_tables

# Session config key for the bucket count of new keyed tables. Aim for a few GB per bucket.
BUCKETS_SETTING = "spark.riskloom.tableBuckets"
DEFAULT_BUCKETS = 4
# Number of salts used to spread a skewed group across tasks in a partial-key lookup.
_LOOKUP_SALTS = 32
# A group is salted if it exceeds _LARGE_GROUP_ROWS rows and is among the _MAX_LARGE_GROUPS largest.
_LARGE_GROUP_ROWS = 1000
_MAX_LARGE_GROUPS = 10_000


class EmptyTableError(LookupError):
    """Raised when a table is read before its first batch is committed."""


class _BatchFolders:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted({_parse_batch_id(folder) for folder in self._folders()})

    def next_batch(self) -> int:
        """Return the next batch ID, for writers that do not assign their own."""
        return max(self.batches(), default=0) + 1

    def _folders(self) -> list[str]:
        """List committed folders in write order: by batch ID, with a batch's changes before its snapshot."""
        return sorted(
            files.list_complete_folders(self.spark, self.path),
            key=lambda folder: (_parse_batch_id(folder), folder),
        )


class AppendTable(_BatchFolders):
    """An append-only table."""

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append the rows, unless this batch is already committed."""
        if not files.is_complete(self.spark, f"{self.path}/rows_{batch_id}"):
            df.write.mode("overwrite").parquet(f"{self.path}/rows_{batch_id}")

    def read(self, since_batch: int = 0) -> DataFrame:
        """Read all batches, or only those from ``since_batch`` onward."""
        if paths := [
            f"{self.path}/{folder}"
            for folder in self._folders()
            if _parse_batch_id(folder) >= since_batch
        ]:
            return self.spark.read.parquet(*paths)
        raise EmptyTableError(f"nothing has been written to {self.path}")


class KeyedTable(_BatchFolders):
    """A merge-on-read table with one row per non-null key, supporting upserts and deletes.

    Each folder is partitioned by a hash bucket of the first key column. A batch reads only the affected buckets and
    writes only the changed rows. After ``snapshot_every`` changes, a bucket is compacted into a snapshot, so a reader
    never has to resolve more than that many versions of a key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        snapshot_every: int = 16,
    ) -> None:
        super().__init__(spark, path)
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        self._layout: tuple[int, StructType] | None = None
        self._partitions: dict[str, list[str]] = {}

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally pruned to the buckets that the first key column of ``near`` maps to.

        Keys with multiple versions are identified by hash, which avoids shuffling the remaining rows.
        """
        bucket_paths = self._live(near).values()
        df = self._scan(paths[0] for paths in bucket_paths)
        if change_paths := [path for paths in bucket_paths for path in paths[1:]]:
            changes = self._scan(change_paths)
            key_hash = self._key_hash()
            versions = self._scan(path for paths in bucket_paths for path in paths)
            duplicate_filter = KeyBloomFilter(
                versions.groupBy(key_hash.alias("_hash"))
                .count()
                .filter("count > 1")
                .select("_hash")
            )
            _, single_version_rows = duplicate_filter.split(versions, key_hash)
            df, _ = duplicate_filter.split(df, key_hash)
            changes, _ = duplicate_filter.split(changes, key_hash)
            latest_changes = (
                self._newest(changes)
                if any(paths[2:] for paths in bucket_paths)
                else changes
            )
            df = (
                df.join(changes, self.keys, "left_anti")
                .unionByName(latest_changes)
                .unionByName(single_version_rows)
            )
        return self._visible(df)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching ``keys_df``, which has the first key column and optionally other keys.

        Only skewed keys are replicated per salt, so that side of the join stays close to the size of ``keys_df``.
        """
        join_keys = keys_df.columns

        def filter_by_keys(versions: DataFrame) -> DataFrame:
            if not (other_keys := [key for key in self.keys if key not in join_keys]):
                return versions.join(keys_df, join_keys, "left_semi")
            sizes = (
                versions.groupBy(*join_keys)
                .agg(expr("count(*) AS _size"))
                .filter(f"_size > {_LARGE_GROUP_ROWS}")
            )
            skewed = broadcast(
                sizes.orderBy(desc("_size"), *join_keys).limit(_MAX_LARGE_GROUPS)
            )
            num_salts = f"IF(_size IS NULL, 1, {_LOOKUP_SALTS})"
            salted = versions.join(skewed, join_keys, "left").withColumn(
                "_salt", pmod(F.hash(*other_keys), expr(num_salts))
            )
            keys_with_size = keys_df.distinct().join(skewed, join_keys, "left")
            salted_keys = keys_with_size.selectExpr(
                *join_keys, f"explode(sequence(0, {num_salts} - 1)) AS _salt"
            )
            return salted.join(salted_keys, salted_keys.columns, "left_semi")

        return self._current(keys_df, filter_by_keys)

    def upsert(self, batch_id: int, df: DataFrame, delete_when: str = "false") -> None:
        """Upsert ``df`` (one row per key), deleting the keys of rows that match the SQL condition ``delete_when``."""
        committed = self.batches()
        if batch_id in committed:
            return
        if committed and batch_id < committed[-1]:
            raise ValueError(
                f"batch {batch_id} is older than batch {committed[-1]} of {self.path}"
            )
        changes = df.selectExpr(
            "*", f"{batch_id}L AS _batch", f"({delete_when}) IS TRUE AS _deleted"
        )
        if not committed:
            self._layout = (
                int(self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))),
                changes.schema,
            )
            files.write_json_atomic(
                self.spark,
                f"{self.path}/layout.json",
                [self._layout[0], changes.schema.jsonValue()],
            )
        self._write(changes, f"{'changes' if committed else 'snapshot'}_{batch_id}")
        if len(committed) >= self.snapshot_every:
            if to_compact := [
                path
                for paths in self._live().values()
                if paths[self.snapshot_every :]
                for path in paths
            ]:
                self._write(
                    self._newest(self._scan(to_compact)).filter("NOT _deleted"),
                    f"snapshot_{batch_id}",
                )

    def merge(
        self,
        batch_id: int,
        df: DataFrame,
        replace_when: str = "true",
        **update_exprs: str,
    ) -> None:
        """Insert new keys and update existing ones, like ``MERGE INTO``. Conditions are SQL over ``old`` and ``new``.

        Args:
            replace_when: Condition under which a source row replaces the stored row.
            update_exprs: Expressions for columns derived from both rows, such as ``copies="old.copies + new.copies"``.
        """
        if not (committed := self.batches()) or batch_id <= committed[-1]:
            self.upsert(batch_id, df)
            return
        select_exprs = {name: f"winner.{name}" for name in df.columns}
        select_exprs |= {
            name: f"IF(old IS NULL, new.{name}, {sql}) AS {name}"
            for name, sql in update_exprs.items()
        }
        row_struct = f"struct({', '.join(df.columns)})"
        key_hash = self._key_hash()
        with temporary_tables(self.spark):
            # Bloom-filter each side by the other's keys, so the join shuffles little more than the matching rows.
            df = materialize(df, "arrivals")
            source_filter = KeyBloomFilter(df.select(key_hash.alias("_hash")))
            target = materialize(
                self._current(
                    df, lambda versions: source_filter.split(versions, key_hash)[0]
                ),
                "stored",
            )
            candidates, unmatched = KeyBloomFilter(
                target.select(key_hash.alias("_hash"))
            ).split(df, key_hash)
            merged = (
                candidates.selectExpr(*self.keys, f"{row_struct} AS new")
                .join(
                    target.selectExpr(*self.keys, f"{row_struct} AS old"),
                    self.keys,
                    "left",
                )
                .selectExpr(
                    "*", f"IF(old IS NULL OR ({replace_when}), new, old) AS winner"
                )
                .selectExpr(*select_exprs.values())
            )
            self.upsert(batch_id, merged.unionByName(unmatched))

    def _stored_layout(self) -> tuple[int, StructType]:
        """Return the bucket count and schema, both fixed by the first batch."""
        if self._layout is None:
            if not self.batches():
                raise EmptyTableError(f"nothing has been written to {self.path}")
            num_buckets, schema = files.read_json(
                self.spark, f"{self.path}/layout.json"
            )
            self._layout = num_buckets, StructType.fromJson(schema)
        return self._layout

    def _bucket(self) -> Column:
        num_buckets, schema = self._stored_layout()
        return pmod(
            xxhash64(col(self.keys[0]).cast(schema[self.keys[0]].dataType)),
            lit(num_buckets),
        )

    def _key_hash(self) -> Column:
        schema = self._stored_layout()[1]
        return xxhash64(*[col(key).cast(schema[key].dataType) for key in self.keys])

    def _write(self, versions: DataFrame, folder: str) -> None:
        bucketed = versions.withColumn("_bucket", self._bucket()).hint(
            "rebalance", "_bucket"
        )
        bucketed.write.mode("overwrite").partitionBy("_bucket").parquet(
            f"{self.path}/{folder}", compression="zstd"
        )

    def _live(self, near: DataFrame | None = None) -> dict[int, list[str]]:
        """Map non-empty buckets (only those of ``near``, if given) to partition paths from their last snapshot on."""
        buckets = range(self._stored_layout()[0])
        if near is not None:
            buckets = near.select(collect_set(self._bucket())).first()[0]
        paths_by_bucket = {}
        pending = {f"_bucket={bucket}": bucket for bucket in buckets}
        for folder in reversed(self._folders()):
            if not pending:
                break
            if folder not in self._partitions:
                self._partitions[folder] = files.list_names(
                    self.spark, f"{self.path}/{folder}"
                )
            for partition in pending.keys() & self._partitions[folder]:
                bucket = (
                    pending.pop(partition)
                    if folder.startswith("snapshot")
                    else pending[partition]
                )
                paths_by_bucket.setdefault(bucket, []).insert(
                    0, f"{self.path}/{folder}/{partition}"
                )
        return paths_by_bucket

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(self._stored_layout()[1]).parquet(*paths)

    def _current(
        self, near: DataFrame, filter_by_keys: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the current rows for a subset of keys, filtering before resolving versions."""
        bucket_paths = self._live(near).values()
        versions = filter_by_keys(
            self._scan(path for paths in bucket_paths for path in paths)
        )
        return self._visible(
            self._newest(versions)
            if any(paths[1:] for paths in bucket_paths)
            else versions
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        version_rank = expr(
            f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY _batch DESC)"
        )
        return versions.withColumn("_age", version_rank).filter("_age = 1").drop("_age")

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.filter("NOT _deleted").select(
            [name for name in self._stored_layout()[1].names if name[0] != "_"]
        )


def _parse_batch_id(folder: str) -> int:
    return int(folder.rpartition("_")[2])
