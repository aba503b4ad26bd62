"""Streaming jobs that ingest CSV files and API responses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskloom.maintenance.incident_store import IncidentStore
from riskloom.operators.names import select_most_frequent_names
from riskloom.operators.profiles import count_facets, profiles_from_counts
from riskloom.operators.ranking import top_n_per_group, running_total
from riskloom.operators.scoring import score_events
from riskloom.operators.validation import accepted, validate
from riskloom.policy import DEFAULT_POLICY, ScoringPolicy
from riskloom.schemas import FIELDS, PROFILE_COLUMNS
from riskloom.sources.api_pages import (
    MAX_ATTEMPTS,
    find_pagination_stops,
    parse_responses,
    filter_reachable_pages,
)
from riskloom.sources.csv_files import csv_records
from riskloom.sources.json_records import decode_results, explode_records
from riskloom.storage.scratch import materialize
from riskloom.storage.tables import KeyedTable
from riskloom.streaming.job import StreamJob

_PAGE_KEY_COLUMNS = ["pull_id", "page"]


class CsvIngest(StreamJob):
    """Runs end-to-end ingestion of CSV files. Profiles are stored by company key, so a new name replaces the old."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        as_of: date,
        policy: ScoringPolicy = DEFAULT_POLICY,
    ) -> None:
        super().__init__(folder)
        self.store = IncidentStore(spark, folder)
        self.profiles = KeyedTable(spark, f"{folder}/profiles", ["company_key"])
        self.as_of = as_of
        self.policy = policy

    def prepare(self, stream: DataFrame) -> DataFrame:
        return validate(
            csv_records(stream).selectExpr(
                "struct(file_id, record_no) AS report_id", *FIELDS
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        validated = materialize(batch_df, "validated")
        self.store.apply(batch_id, validated)
        affected_companies = materialize(
            accepted(validated).select("company_key").distinct(), "companies"
        )
        profiles = profiles_from_counts(
            self.facet_counts(affected_companies), self.policy, "company_key"
        )
        names = select_most_frequent_names(
            self.store.spellings.lookup(affected_companies)
        )
        self.profiles.upsert(
            batch_id,
            profiles.join(names, "company_key").selectExpr(
                "company_key", *PROFILE_COLUMNS
            ),
        )

    def facet_counts(self, companies: DataFrame) -> DataFrame:
        """Run ``count_facets`` for the given companies. Aggregating before the join avoids skew from large ones."""
        scored = score_events(
            self.store.copies.read(near=companies), self.as_of, self.policy
        )
        return count_facets(scored, "company_key").join(
            companies, "company_key", "left_semi"
        )

    def result(self) -> DataFrame:
        return self.profiles.read().drop("company_key")


class ApiPages(StreamJob):
    """Releases a page's records once all preceding pages have arrived.

    ``arrived`` holds the earliest valid attempt seen for each page, and ``released`` the pages reachable by pagination.
    A late-arriving earlier attempt replaces its page, and retracts subsequent pages if it ends the pull.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(folder)
        self.arrived = KeyedTable(spark, f"{folder}/arrived", _PAGE_KEY_COLUMNS)
        self.released = KeyedTable(spark, f"{folder}/released", _PAGE_KEY_COLUMNS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        valid_responses = parse_responses(
            stream.filter(f"attempt <= {MAX_ATTEMPTS}")
        ).filter("good")
        results = decode_results("body").alias("results")
        return valid_responses.select(
            *_PAGE_KEY_COLUMNS, "attempt", "response_id", "has_more", "records", results
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        earliest = materialize(
            top_n_per_group(batch_df, _PAGE_KEY_COLUMNS, ["attempt", "response_id"]),
            "responses",
        )
        self.arrived.merge(
            batch_id,
            earliest,
            replace_when="(new.attempt, new.response_id) < (old.attempt, old.response_id)",
        )

        pull_ids = materialize(earliest.select("pull_id").distinct(), "pulls")
        pages = self.arrived.lookup(pull_ids)
        changes = filter_reachable_pages(
            pages.select(*_PAGE_KEY_COLUMNS, "response_id"),
            materialize(find_pagination_stops(pages), "stops"),
        )
        if self.released.batches():
            released = self.released.lookup(pull_ids).selectExpr(
                *_PAGE_KEY_COLUMNS, "response_id AS released_id"
            )
            changes = (
                changes.join(released, _PAGE_KEY_COLUMNS, "full")
                .filter("response_id IS DISTINCT FROM released_id")
                .drop("released_id")
            )
        changes = materialize(changes, "due")
        contents = self.arrived.lookup(changes.select(*_PAGE_KEY_COLUMNS)).select(
            *_PAGE_KEY_COLUMNS, "records", "results"
        )
        self.released.upsert(
            batch_id,
            changes.join(contents, _PAGE_KEY_COLUMNS),
            delete_when="response_id IS NULL",
        )

    def records(self) -> DataFrame:
        """Return the records of all released pages."""
        return explode_records(self.released.read(), "results", keep=_PAGE_KEY_COLUMNS)

    def result(self) -> DataFrame:
        """Return the released pages, each with its record offset within its pull."""
        pages = self.released.read().drop("results")
        totals = running_total(
            pages, ["pull_id"], ["page"], "records", "records_through"
        )
        return totals.selectExpr(
            *pages.columns, "records_through - records AS records_before"
        )
