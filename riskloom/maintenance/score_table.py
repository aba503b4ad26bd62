"""A company score table that is updated incrementally by rescoring only the affected companies."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from riskloom.functions.times import utc_timestamp_literal
from riskloom.operators.profiles import (
    company_scores,
    count_by_score,
    scores_from_counts,
)
from riskloom.operators.scoring import score_events, weight_on
from riskloom.policy import DEFAULT_POLICY, ScoringPolicy
from riskloom.storage import files
from riskloom.storage.scratch import materialize
from riskloom.storage.tables import AppendTable, KeyedTable


class ScoreTable:
    """Each company's ``risk_score``, ``risk_level`` and ``event_count``, and the ``as_of`` date it was last scored."""

    def __init__(
        self, spark: SparkSession, folder: str, policy: ScoringPolicy = DEFAULT_POLICY
    ) -> None:
        self.rows = KeyedTable(spark, f"{folder}/company_scores", ["company_name"])
        self.policy = policy
        self._stale = AppendTable(spark, f"{folder}/stale_companies")
        self._state_path = f"{folder}/company_scores.json"

    def as_of(self) -> date:
        """Return the date as of which the whole table is current. Only ``advance`` updates it."""
        return date.fromisoformat(self._state()["as_of"])

    def load(self, incidents: DataFrame, as_of: date) -> None:
        """Run the initial load. Does nothing if the table is already loaded."""
        if self.rows.batches():
            return
        self._remember(as_of=as_of.isoformat(), first_stale_batch=0)
        scores = company_scores(
            score_events(incidents, as_of, self.policy), self.policy
        )
        self.rows.upsert(0, scores.withColumn("as_of", lit(as_of)))

    def rescore(
        self, companies: DataFrame, incidents: DataFrame, as_of: date | None = None
    ) -> DataFrame:
        """Rescore the given companies as of the table's date or a later one, deleting those without incidents.

        Returns ``companies`` with ``old_`` and ``new_`` columns for ``score``, ``level`` and ``events``.
        """
        stored_as_of = self.as_of()
        if (as_of := as_of or stored_as_of) < stored_as_of:
            raise ValueError(f"the scores are already as of {stored_as_of}")
        companies = materialize(companies, "to-rescore")
        names = companies.select("company_name")
        # Spark pushes this semi join below the aggregation when the names can be broadcast. Otherwise, the
        # aggregation has already reduced the skew from the largest companies.
        counts = count_by_score(score_events(incidents, as_of, self.policy)).join(
            names, "company_name", "left_semi"
        )
        score_changes = companies.join(
            _prefix_columns(self.rows.lookup(names), "old"), "company_name", "left"
        ).join(
            _prefix_columns(
                scores_from_counts(counts, "company_name", self.policy), "new"
            ),
            "company_name",
            "left",
        )
        score_changes = materialize(
            score_changes.fillna(0, ["old_events", "new_events"]), "moves"
        )
        updates = score_changes.selectExpr(
            "company_name",
            "new_score AS risk_score",
            "new_level AS risk_level",
            "new_events AS event_count",
            f"DATE '{as_of}' AS as_of",
        )
        self.rows.upsert(self.rows.next_batch(), updates, delete_when="event_count = 0")
        return score_changes

    def mark_stale(self, companies: DataFrame) -> None:
        """Queue companies for ``rescore_stale``. Call before changing their incidents so a failure can't skip them."""
        self._stale.append(self._stale.next_batch(), companies.select("company_name"))

    def rescore_stale(self, incidents: DataFrame) -> DataFrame:
        """Rescore the companies marked stale since the last call to this method."""
        score_changes = self.rescore(
            self._stale.read(self._state()["first_stale_batch"]).distinct(), incidents
        )
        self._remember(first_stale_batch=self._stale.next_batch())
        return score_changes

    def rescore_recounted(self, incidents: DataFrame) -> DataFrame:
        """Rescore the companies whose incident count differs from the stored count, e.g. after new incidents arrive."""
        counts = (
            incidents.groupBy("company_name")
            .count()
            .join(self.rows.read(), "company_name", "full")
        )
        return self.rescore(
            counts.filter("count IS DISTINCT FROM event_count").select("company_name"),
            incidents,
        )

    def advance(self, incidents: DataFrame, as_of: date) -> DataFrame:
        """Advance the table to a later date, rescoring only companies whose event weights change (``aged_events``)."""
        stored_as_of = self.as_of()
        # These bounds are pushed down to the scan, which can skip events too old or too recent to change weight.
        min_published_at = utc_timestamp_literal(
            stored_as_of - timedelta(days=self.policy.ages[-1])
        )
        max_published_at = utc_timestamp_literal(
            as_of - timedelta(days=self.policy.ages[0])
        )
        reweighted = (
            incidents.filter(
                col("published_at").between(min_published_at, max_published_at)
            )
            .filter(
                weight_on(stored_as_of, self.policy) != weight_on(as_of, self.policy)
            )
            .selectExpr("company_name", "1 AS events")
        )
        future_dated = (
            self.rows.read()
            .filter(col("as_of") > as_of)
            .selectExpr("company_name", "0")
        )
        to_rescore = (
            reweighted.union(future_dated)
            .groupBy("company_name")
            .agg(expr("sum(events) AS aged_events"))
        )
        score_changes = self.rescore(to_rescore, incidents, as_of)
        self._remember(as_of=as_of.isoformat())
        return score_changes

    def _state(self) -> dict:
        return files.read_json(self.rows.spark, self._state_path, {})

    def _remember(self, **updates: object) -> None:
        files.write_json_atomic(
            self.rows.spark, self._state_path, self._state() | updates
        )


def _prefix_columns(scores: DataFrame, prefix: str) -> DataFrame:
    renames = {
        "risk_score": f"{prefix}_score",
        "risk_level": f"{prefix}_level",
        "event_count": f"{prefix}_events",
    }
    return scores.select("company_name", *renames).withColumnsRenamed(renames)
