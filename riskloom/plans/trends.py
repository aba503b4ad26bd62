"""Jobs that track company risk over time."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.functions.times import utc_timestamp_literal
from riskloom.maintenance.history import LevelPeriods, write_history
from riskloom.operators import statistics, trends
from riskloom.operators.profiles import company_scores
from riskloom.operators.scoring import score_events
from riskloom.plans.inputs import AS_OF, resolve_output_dir, load_scored_incidents
from riskloom.sources.tables import read_table

WEEK = timedelta(weeks=1)


def company_score_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    weeks: int = 26,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill and store each company's weekly point-in-time scores, using only data available on each date."""
    history = trends.score_history(
        read_table(spark, data_dir, "incidents"), _build_weekly_schedule(as_of, weeks)
    )
    return write_history(
        history, f"{resolve_output_dir(spark, output_dir)}/score_history"
    )


def risk_level_periods(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    weeks: int = 26,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge this week's run into the risk level history (SCD Type 2), backfilling it first if none exists."""
    incidents = read_table(spark, data_dir, "incidents")
    periods = LevelPeriods(spark, resolve_output_dir(spark, output_dir))
    if not periods.rows.batches():
        backfill_schedule = _build_weekly_schedule(as_of - WEEK, weeks - 1)
        periods.load(
            trends.score_history(incidents, backfill_schedule),
            through=backfill_schedule.last,
        )
    known_incidents = incidents.filter(
        col("stored_at") < utc_timestamp_literal(as_of + timedelta(days=1))
    )
    periods.merge_run(company_scores(score_events(known_incidents, as_of)), as_of)
    return periods.read()


def risk_level_transitions(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, weeks: int = 26
) -> DataFrame:
    """Measure risk level stability as the week-over-week transition frequency for each pair of levels."""
    return trends.level_transitions(
        trends.score_history(
            read_table(spark, data_dir, "incidents"),
            _build_weekly_schedule(as_of, weeks),
        )
    )


def risk_level_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    weeks: int = 22,
    weeks_ahead: int = 4,
) -> DataFrame:
    """Backtest risk levels: compute the share of companies with a subsequent severe incident, per week and level."""
    schedule = _build_weekly_schedule(as_of - weeks_ahead * WEEK, weeks)
    return trends.backtest_levels(
        read_table(spark, data_dir, "incidents"), schedule, weeks_ahead
    )


def compare_runs(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compare this run with last week's, attributing each company's score change to ageing and new incidents."""
    return trends.compare_runs(
        read_table(spark, data_dir, "incidents"), as_of - WEEK, as_of
    )


def score_decay_outlook(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Forecast when each HIGH or MEDIUM company will drop a risk level, assuming no new incidents."""
    return trends.forecast_score_decay(read_table(spark, data_dir, "incidents"), as_of)


def confidence_floor_impact(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, floor: float = 0.25
) -> DataFrame:
    """Show how scores and levels would change if incidents below a confidence threshold were excluded."""
    return trends.confidence_floor_impact(
        load_scored_incidents(spark, data_dir, as_of), floor
    )


def single_source_risks(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Find the HIGH and MEDIUM companies whose risk level depends on a single source."""
    return trends.single_source_risks(load_scored_incidents(spark, data_dir, as_of))


def incident_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a company's incident count spikes above its recent baseline."""
    return statistics.incident_spikes(read_table(spark, data_dir, "incidents"))


def _build_weekly_schedule(end_date: date, weeks: int) -> trends.Schedule:
    return trends.Schedule(end_date - (weeks - 1) * WEEK, end_date)
