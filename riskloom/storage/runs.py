"""Versioned publishing: one folder per run, and a pointer file that only ever references a completed run."""

import json
import uuid
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from riskloom.storage import files

LATEST_RUN_FILE = "latest_run.json"
EVENTS_TABLE = "events_scored"
COMPANIES_TABLE = "company_scores"


class NoPublishedRunError(LookupError):
    """Raised when no run has been published in the output folder yet."""


@dataclass(frozen=True)
class Run:
    """The output tables of a single run, stored in ``<output_dir>/run_<run_id>``."""

    spark: SparkSession
    output_dir: str
    run_id: str

    @classmethod
    def new(cls, spark: SparkSession, output_dir: str) -> "Run":
        """Create a run with a unique ID that sorts by start time."""
        return cls(
            spark,
            output_dir,
            f"{datetime.now(UTC):%Y%m%d-%H%M%S-%f}-{uuid.uuid4().hex[:6]}",
        )

    @classmethod
    def latest(cls, spark: SparkSession, output_dir: str) -> "Run":
        """Return the most recently published run. Raises ``NoPublishedRunError`` if there is none."""
        pointer_path = f"{output_dir}/{LATEST_RUN_FILE}"
        if not files.exists(spark, pointer_path):
            raise NoPublishedRunError(f"no run has been published in {output_dir}")
        return cls(
            spark,
            output_dir,
            json.loads(files.read_text(spark, pointer_path))["run_id"],
        )

    @property
    def folder(self) -> str:
        """The folder containing the run's tables."""
        return f"{self.output_dir}/run_{self.run_id}"

    def path(self, table: str) -> str:
        """Return the path of one of the run's tables."""
        return f"{self.folder}/{table}"

    def has(self, *tables: str) -> bool:
        """Return whether all the given tables have been fully written."""
        return all(files.is_complete(self.spark, self.path(table)) for table in tables)

    def table(self, name: str) -> DataFrame:
        """Read one of the run's Parquet tables, such as ``rejects`` or ``summary``."""
        return self.spark.read.parquet(self.path(name))

    def events(self) -> DataFrame:
        """Read the scored events."""
        return self.table(f"{EVENTS_TABLE}_parquet")

    def companies(self) -> DataFrame:
        """Read the company profiles."""
        return self.table(f"{COMPANIES_TABLE}_parquet")

    def as_of(self) -> date:
        """Return the as-of date used to score the events of a full run."""
        return self.table("settings").first().as_of

    def create_views(self) -> None:
        """Register the run's ``events_scored`` and ``company_scores`` tables as temporary views."""
        self.events().createOrReplaceTempView(EVENTS_TABLE)
        self.companies().createOrReplaceTempView(COMPANIES_TABLE)

    def is_latest(self) -> bool:
        """Return whether the latest-run pointer references this run."""
        try:
            return Run.latest(self.spark, self.output_dir) == self
        except NoPublishedRunError:
            return False

    def is_superseded(self) -> bool:
        """Return whether the pointer (to this run or a later one) is newer than this completed run's summary."""
        pointer_path = f"{self.output_dir}/{LATEST_RUN_FILE}"
        finished_at = files.get_modification_time(
            self.spark, self.path("summary/_SUCCESS")
        )
        return (
            files.exists(self.spark, pointer_path)
            and files.get_modification_time(self.spark, pointer_path) > finished_at
        )

    def make_latest(self) -> None:
        """Publish this run by updating the latest-run pointer. Call only after all of its data is written."""
        pointer = {"run_id": self.run_id, "run_dir": f"run_{self.run_id}"}
        files.write_text_atomic(
            self.spark, f"{self.output_dir}/{LATEST_RUN_FILE}", json.dumps(pointer)
        )
