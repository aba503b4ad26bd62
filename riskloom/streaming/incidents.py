"""Streaming jobs over typed incidents.

Jobs keyed by company pre-aggregate each micro-batch, then merge the result into their table. This avoids the skew
of a per-key state function, which would send all of the largest company's rows to one task.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, window

from riskloom.functions.scores import collect_top_scores
from riskloom.operators.profiles import with_risk
from riskloom.operators.scoring import score_events
from riskloom.operators.skew import salted_join
from riskloom.policy import DEFAULT_POLICY, MAX_SCORE, SEVERE_THRESHOLD, ScoringPolicy
from riskloom.storage.scratch import materialize
from riskloom.storage.tables import KeyedTable
from riskloom.streaming.job import AggregateJob, StreamJob


class CategoryWindows(AggregateJob):
    """Counts incidents per category in seven-day sliding windows that start at every UTC midnight."""

    keys = ("window_start", "category")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            stream.groupBy(window("published_at", "7 days", "1 day"), "category")
            .agg(
                expr("count(*) AS event_count"),
                expr(f"count_if(severity >= {SEVERE_THRESHOLD}) AS severe_events"),
                expr(
                    f"avg(severity * {DEFAULT_POLICY.points_per_severity} * confidence) AS mean_impact"
                ),
            )
            .selectExpr(
                "window.start AS window_start",
                "window.end AS window_end",
                "* EXCEPT (window)",
            )
        )


class CompanyScores(StreamJob):
    """Incrementally updates each company's score. Its stored top event scores are the only state this requires."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        as_of: date,
        policy: ScoringPolicy = DEFAULT_POLICY,
    ) -> None:
        super().__init__(folder)
        self.table = KeyedTable(spark, f"{folder}/company_scores", ["company_name"])
        self.as_of = as_of
        self.policy = policy

    def prepare(self, stream: DataFrame) -> DataFrame:
        return score_events(stream, self.as_of, self.policy).select(
            "company_name", "event_risk_score", "published_at"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        counts = batch_df.groupBy("company_name", "event_risk_score").agg(
            expr("count(*) AS occurrences"),
            expr("count(*) AS events"),
            expr("max(published_at) AS latest"),
        )
        if self.table.batches():
            stored = self.table.lookup(counts.select("company_name")).selectExpr(
                "*", "posexplode(top_scores)"
            )
            counts = counts.union(
                stored.selectExpr(
                    "company_name",
                    "col",
                    "1L",
                    "IF(pos = 0, event_count, 0)",
                    "latest_published",
                )
            )
        companies = counts.groupBy("company_name").agg(
            collect_top_scores("event_risk_score", "occurrences", self.policy).alias(
                "top_scores"
            ),
            expr("sum(events) AS event_count"),
            expr("max(latest) AS latest_published"),
        )
        self.table.upsert(batch_id, with_risk(companies, self.policy))

    def result(self) -> DataFrame:
        return self.table.read().select(
            "company_name",
            "risk_score",
            "risk_level",
            "event_count",
            "latest_published",
        )


class CompanyEpisodes(StreamJob):
    """Sessionizes each company's incidents into episodes separated by at least ``gap_hours`` of inactivity.

    A late incident can extend an episode or merge two. Incidents are pre-aggregated into time slots as long as the
    gap, each of which falls within one episode, so a company's window processes slots rather than incidents.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_hours: int = 72) -> None:
        super().__init__(folder)
        self.table = KeyedTable(
            spark, f"{folder}/episodes", ["company_name", "first_published"]
        )
        self.quiet_seconds = gap_hours * 3600

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("company_name", "published_at", "severity")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        spans = (
            batch_df.groupBy(
                "company_name",
                expr(
                    f"floor(unix_seconds(published_at) / {self.quiet_seconds}) AS slot"
                ),
            )
            .agg(
                expr("min(published_at) AS first_published"),
                expr("max(published_at) AS last_published"),
                expr("count(*) AS event_count"),
                expr("max(severity) AS max_severity"),
                expr("false AS stored"),
            )
            .drop("slot")
        )
        if self.table.batches():
            spans = spans.unionByName(
                self.table.lookup(spans.select("company_name")).selectExpr(
                    "*", "true AS stored"
                )
            )

        window_spec = "PARTITION BY company_name ORDER BY first_published, stored"
        previous_end = f"max(last_published) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        gap_micros = f"unix_micros(first_published) - unix_micros({previous_end})"
        episodes = (
            spans.selectExpr(
                "*", f"{gap_micros} >= {self.quiet_seconds * 1_000_000}L AS after_pause"
            )
            .selectExpr("*", f"count_if(after_pause) OVER ({window_spec}) AS episode")
            .groupBy("company_name", "episode")
            .agg(
                expr("min(first_published) AS start"),
                expr("max(last_published) AS last_published"),
                expr("sum(event_count) AS event_count"),
                expr("max(max_severity) AS max_severity"),
                expr(
                    "collect_list(first_published) FILTER (WHERE stored) AS stored_starts"
                ),
                expr("NOT bool_and(stored) AS changed"),
            )
        )
        # If a stored episode now starts earlier or was merged into another, delete the row keyed by its old start.
        changes = (
            episodes.filter("changed")
            .selectExpr(
                "*",
                "explode(array_union(array(start), stored_starts)) AS first_published",
            )
            .selectExpr(
                "company_name",
                "first_published",
                "last_published",
                "IF(first_published = start, event_count, 0) AS event_count",
                "max_severity",
            )
        )
        self.table.upsert(batch_id, changes, delete_when="event_count = 0")

    def result(self) -> DataFrame:
        return self.table.read()


class WatchlistAlerts(StreamJob):
    """Maintains one alert per watchlist and company whose incidents meet the list's threshold.

    The largest company has both the most incidents and the most watchlist entries, so the two are never joined
    directly. Incidents are counted per score, a running total in descending score order evaluates each threshold
    once, and the watchlists are joined to those totals.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        watchlists: DataFrame,
        as_of: date,
        policy: ScoringPolicy = DEFAULT_POLICY,
    ) -> None:
        super().__init__(folder)
        self.table = KeyedTable(spark, f"{folder}/alerts", ["list_id", "watched_name"])
        self.watches = materialize(
            _prepare_watchlist_thresholds(watchlists, policy.high_from), "watches"
        )
        self.as_of = as_of
        self.policy = policy

    def prepare(self, stream: DataFrame) -> DataFrame:
        return score_events(stream, self.as_of, self.policy).selectExpr(
            "lower(company_name) AS watched_name",
            "int(rint(event_risk_score * 100)) AS hundredths",
            "incident_no",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        join_keys = ["watched_name", "hundredths"]
        score_window = "OVER (PARTITION BY watched_name ORDER BY hundredths DESC)"
        totals = (
            batch_df.unionByName(
                self.watches.select(*join_keys), allowMissingColumns=True
            )
            .groupBy(*join_keys)
            .agg(
                expr("count(incident_no) AS incidents"),
                expr("min(incident_no) AS first"),
                expr("count_if(incident_no IS NULL) AS lists"),
            )
            .selectExpr(
                *join_keys,
                "lists",
                f"sum(incidents) {score_window} AS hits",
                f"max(IF(incidents > 0, hundredths / 100, NULL)) {score_window} AS max_score",
                f"min(first) {score_window} AS first_incident_no",
            )
            .filter("lists > 0")
        )
        alerts = salted_join(
            self.watches,
            materialize(totals, "reached"),
            join_keys,
            size="lists",
            spread_by="list_id",
        )
        self.table.merge(
            batch_id,
            alerts.filter("hits > 0").select(
                *self.table.keys, "threshold", "hits", "max_score", "first_incident_no"
            ),
            hits="old.hits + new.hits",
            max_score="greatest(old.max_score, new.max_score)",
            first_incident_no="least(old.first_incident_no, new.first_incident_no)",
        )

    def result(self) -> DataFrame:
        return self.table.read()


def _prepare_watchlist_thresholds(
    watchlists: DataFrame, default_threshold: float
) -> DataFrame:
    """Return one row per list and name, with its ``threshold`` and the lowest qualifying score in ``hundredths``."""
    rounded_hundredths = f"rint(least(greatest(threshold, 0), {MAX_SCORE + 1}) * 100)"
    return (
        watchlists.filter("company_name IS NOT NULL")
        .groupBy("list_id", expr("lower(company_name) AS watched_name"))
        .agg(
            expr(
                f"min(coalesce(nanvl(alert_score, NULL), {default_threshold}D)) AS threshold"
            )
        )
        .selectExpr(
            "*",
            f"int({rounded_hundredths}) + int({rounded_hundredths} / 100 < threshold) AS hundredths",
        )
    )
