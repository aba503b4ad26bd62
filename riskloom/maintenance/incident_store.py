"""Incrementally deduplicate batches of raw reports, storing the best record for each incident."""

from collections import Counter
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64, year

from riskloom.functions.times import utc_date, utc_timestamp_literal
from riskloom.operators.dedup import deduplicate_events, with_incident_key
from riskloom.operators.names import (
    count_spellings,
    select_most_frequent_names,
    with_canonical_names,
)
from riskloom.operators.validation import accepted, rejected, validate
from riskloom.session import run_concurrently
from riskloom.storage import files
from riskloom.storage.key_filter import KeyBloomFilter
from riskloom.storage.scratch import materialize, new_scratch_path, temporary_tables
from riskloom.storage.tables import AppendTable, KeyedTable

_NEW_IS_BETTER = "new.completeness > old.completeness OR new.completeness = old.completeness AND new.report_id < old.report_id"


class IncidentStore:
    """Tables in one folder: deduplicated records (``copies``), name frequencies (``spellings``) and ``quarantine``.

    Canonical names are resolved at read time, so a change in a company's most frequent spelling updates a single
    count instead of rewriting all of the company's incidents.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.copies = KeyedTable(
            spark, f"{folder}/copies", ["company_key", "dedup_key"]
        )
        self.spellings = KeyedTable(
            spark, f"{folder}/spellings", ["company_key", "company_name"]
        )
        self.quarantine = AppendTable(spark, f"{folder}/quarantine")
        self.taken = AppendTable(spark, f"{folder}/taken")
        self._ledger_path = f"{folder}/applied_batches.json"

    def applied_months(self) -> dict[int, int]:
        """Return the report count for each applied month, keyed by YYYYMM (e.g. 202503)."""
        return dict(
            sum((Counter({month: count}) for month, count in self._ledger()), Counter())
        )

    def apply(
        self, batch_id: int, validated: DataFrame, label: int | None = None
    ) -> None:
        """Merge a materialized batch of validated reports. Reapplying it after a failure completes the missing writes.

        The ``first_batch`` and ``kept_batch`` columns identify batches by ``label``, which defaults to the batch id.
        """
        events = accepted(validated)
        label = batch_id if label is None else label
        deduped = deduplicate_events(events).selectExpr(
            "*", f"{label}L AS first_batch", f"{label}L AS kept_batch"
        )
        run_concurrently(
            self.spark,
            lambda: self.copies.merge(
                batch_id,
                deduped,
                _NEW_IS_BETTER,
                copies="old.copies + new.copies",
                first_batch="least(old.first_batch, new.first_batch)",
            ),
            lambda: self.spellings.merge(
                batch_id,
                count_spellings(events),
                votes="old.votes + new.votes",
                first_seen="least(old.first_seen, new.first_seen)",
            ),
            lambda: self.quarantine.append(batch_id, rejected(validated)),
        )

    def apply_by_month(self, reports: DataFrame) -> None:
        """Given all landed reports, apply the unprocessed ones in one batch per UTC month of ``received_at``.

        Each batch's report ids are persisted before it is applied, so a failed batch resumes with the same reports.
        """
        if (pending_batch_id := len(self._ledger()) + 1) in self.taken.batches():
            self._apply_months(
                reports.join(
                    self.taken.read(pending_batch_id), "report_id", "left_semi"
                )
            )
        self._apply_months(self.unseen(reports))

    def unseen(self, reports: DataFrame) -> DataFrame:
        """Return the landed reports that have not been assigned to a batch.

        Only reports from the latest applied month onwards are read, unless the table's row count shows that earlier
        months have changed.
        """
        if not (commit_log := self._ledger()):
            return reports
        if latest := max(month for month, _ in commit_log):
            recent = reports.filter(
                col("received_at")
                >= utc_timestamp_literal(date(latest // 100, latest % 100, 1))
            )
            if reports.count() - recent.count() == sum(
                count for month, count in commit_log if month < latest
            ):
                first_batch_id = [month for month, _ in commit_log].index(latest) + 1
                return recent.join(
                    self.taken.read(first_batch_id), "report_id", "left_anti"
                )
        return reports.join(self.taken.read(), "report_id", "left_anti")

    def read(self) -> DataFrame:
        """Return one row per incident with its canonical company name. Rows that already have it skip the join."""
        incidents = self.copies.read()
        tables_in_sync = self.copies.batches() == self.spellings.batches()
        spellings = materialize(self.spellings.read(), "spellings")
        canonical = materialize(select_most_frequent_names(spellings), "names")
        if not tables_in_sync:
            return with_canonical_names(incidents, canonical)
        spelling_hash = xxhash64(*self.spellings.keys)
        noncanonical = spellings.join(
            canonical, self.spellings.keys, "left_anti"
        ).select(spelling_hash.alias("_hash"))
        to_rename, unchanged = KeyBloomFilter(noncanonical).split(
            incidents, spelling_hash
        )
        return with_canonical_names(to_rename, canonical).unionByName(unchanged)

    def _ledger(self) -> list[list[int]]:
        """Read the commit log, which holds the month and report count of each fully applied monthly batch."""
        return files.read_json(self.spark, self._ledger_path, [])

    def _apply_months(self, reports: DataFrame) -> None:
        """Validate and partition reports by month in one pass, then apply each month from its own partition."""
        received_date = utc_date("received_at")
        commit_log = self._ledger()
        # The dedup key duplicates the description, so drop it for staging and recompute it when its month is applied.
        pending = validate(
            reports.withColumn(
                "month", year(received_date) * 100 + F.month(received_date)
            )
        ).drop("dedup_key")
        with temporary_tables(self.spark):
            staging_path = new_scratch_path(self.spark, "months")
            pending.write.partitionBy("month").parquet(staging_path, compression="zstd")
            staged = self.spark.read.schema(pending.schema).parquet(staging_path)
            # If the first load has no reports, apply an empty batch as month 0 so the store is still readable.
            for month, count in sorted(staged.groupBy("month").count().collect()) or (
                [] if commit_log else [(0, 0)]
            ):
                commit_log.append([month, count])
                batch = with_incident_key(
                    staged.filter(f"month = {month}").drop("month")
                )
                self.taken.append(len(commit_log), batch.select("report_id"))
                self.apply(len(commit_log), batch, label=month)
                files.write_json_atomic(self.spark, self._ledger_path, commit_log)
