"""Company score history, forecasts and what-if analysis."""

from collections.abc import Mapping
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_first,
    col,
    desc,
    expr,
    get,
    lit,
    shiftright,
    sort_array,
    transform,
    when,
)

from riskloom.functions.scores import (
    event_score,
    collect_top_scores,
    mean_score,
    risk_level,
)
from riskloom.functions.times import utc_date, utc_timestamp_literal
from riskloom.operators.profiles import with_risk
from riskloom.operators.ranking import top_n_per_group
from riskloom.operators.scoring import score_on
from riskloom.policy import DEFAULT_POLICY, SEVERE_THRESHOLD, ScoringPolicy


class Schedule(NamedTuple):
    """As-of dates at a fixed interval, from ``first`` to ``last`` inclusive."""

    first: date
    last: date
    every_days: int = 7

    @property
    def runs(self) -> int:
        """The number of scheduled runs."""
        return (self.last - self.first).days // self.every_days + 1

    def first_run_from(self, date_sql: str) -> str:
        """Return SQL for the zero-based index of the first run on or after a date. The index may be out of range."""
        return (
            f"int(ceil(datediff({date_sql}, DATE '{self.first}') / {self.every_days}))"
        )

    def date_of(self, run_index_sql: str) -> str:
        """Return SQL for the as-of date of a run index."""
        return f"date_add(DATE '{self.first}', ({run_index_sql}) * {self.every_days})"


def score_history(
    incidents: DataFrame, schedule: Schedule, policy: ScoringPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each company's score on every scheduled ``as_of`` date, using only the incidents stored by that date.

    Incidents that first appear and decay at the same runs form a cohort, and only a cohort's top N can affect the
    score. The rest only contribute to the event count, which bounds the rows exploded per date for any company.
    """
    # Find the first run that includes each incident, and the later runs at which its recency weight decays.
    decay_runs = [
        f"least(greatest({schedule.first_run_from(f'day + {age + 1}')}, known), {schedule.runs})"
        for age in policy.ages
    ]
    events = (
        _with_score_by_age(incidents, policy)
        .withColumn("stored_on", utc_date("stored_at"))
        .selectExpr(
            "*", f"greatest({schedule.first_run_from('stored_on')}, 0) AS known"
        )
        .filter(f"known < {schedule.runs}")
        .selectExpr(
            "company_name",
            "known",
            f"array({', '.join(decay_runs)}) AS fades",
            "score_by_age",
        )
    )
    top_events = top_n_per_group(
        events,
        ["company_name", "known", "fades"],
        [desc("score_by_age")],
        policy.top_events,
    )
    new_event_counts = events.groupBy("company_name", "known").agg(
        expr("count(*) AS events")
    )
    age_bucket_sql = " + ".join(
        f"int(run >= fades[{step}])" for step in range(len(decay_runs))
    )
    per_run = (
        top_events.unionByName(new_event_counts, allowMissingColumns=True)
        .repartition("company_name")
        .selectExpr("*", f"explode(sequence(known, {schedule.runs - 1})) AS run")
        .groupBy("company_name", "run")
        .agg(
            collect_top_scores(f"score_by_age[{age_bucket_sql}]", policy=policy).alias(
                "top_scores"
            ),
            expr("sum(events) AS event_count"),
        )
    )
    as_of_sql = f"{schedule.date_of('run')} AS as_of"
    return with_risk(per_run, policy).selectExpr(
        as_of_sql, "company_name", "risk_score", "risk_level", "event_count"
    )


def level_transitions(history: DataFrame) -> DataFrame:
    """Count risk level transitions between consecutive runs, with each one's ``share`` of its ``from_level`` total."""
    return (
        history.selectExpr(
            "lag(risk_level) OVER (PARTITION BY company_name ORDER BY as_of) AS from_level",
            "risk_level AS to_level",
        )
        .filter("from_level IS NOT NULL")
        .groupBy("from_level", "to_level")
        .agg(expr("count(*) AS moves"))
        .selectExpr("*", "moves / sum(moves) OVER (PARTITION BY from_level) AS share")
    )


def backtest_levels(
    incidents: DataFrame,
    schedule: Schedule,
    horizon_runs: int,
    policy: ScoringPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Count companies with a severe incident stored in the next ``horizon_runs`` runs, per as-of date and risk level.

    ``lift`` is ``hit_rate`` divided by the base rate across all companies on that date, or null if there are no hits.
    """
    as_of_sql = schedule.date_of(f"{schedule.first_run_from('stored_on')} - runs_back")
    hits = (
        incidents.filter(f"severity >= {SEVERE_THRESHOLD}")
        .select("company_name", utc_date("stored_at").alias("stored_on"))
        .selectExpr("*", f"explode(sequence(1, {horizon_runs})) AS runs_back")
        .selectExpr("company_name", f"{as_of_sql} AS as_of")
        .distinct()
    )
    base_rate_sql = "sum(hit_companies) OVER (PARTITION BY as_of) / sum(companies) OVER (PARTITION BY as_of)"
    return (
        score_history(incidents, schedule, policy)
        .join(hits.selectExpr("*", "true AS hit"), ["company_name", "as_of"], "left")
        .groupBy("as_of", "risk_level")
        .agg(expr("count(*) AS companies"), expr("count(hit) AS hit_companies"))
        .selectExpr("*", "hit_companies / companies AS hit_rate")
        .selectExpr("*", f"try_divide(hit_rate, {base_rate_sql}) AS lift")
    )


def forecast_score_decay(
    incidents: DataFrame, as_of: date, policy: ScoringPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Forecast when decay alone first lowers each HIGH or MEDIUM company's risk level, and its fully decayed score.

    Only the top N incidents per company and publication date are kept, with all fully decayed dates in one group.
    Scores never increase over time, so the date is found by binary search over the days on which a weight decays.
    """
    incidents_with_age = _with_score_by_age(incidents, policy).selectExpr(
        "company_name",
        f"least(datediff(DATE '{as_of}', day), {policy.ages[-1] + 1}) AS age",
        "score_by_age",
    )
    decay_offsets = ", ".join(f"collect_set({age + 1} - age)" for age in policy.ages)
    companies = (
        top_n_per_group(
            incidents_with_age,
            ["company_name", "age"],
            [desc("score_by_age")],
            policy.top_events,
        )
        .groupBy("company_name")
        .agg(
            expr("collect_list(struct(age, score_by_age)) AS events"),
            expr(
                f"sort_array(filter(array_distinct(concat({decay_offsets})), days -> days > 0)) AS turning_days"
            ),
        )
    )

    def score_after(days: Column) -> Column:
        def apply_decay(event: Column) -> Column:
            return event["score_by_age"][
                sum((event["age"] + days > age).cast("int") for age in policy.ages)
            ]

        return mean_score(
            F.slice(
                sort_array(transform("events", apply_decay), asc=False),
                1,
                policy.top_events,
            )
        )

    def bisect_step(bounds: Column, _: Column) -> Column:
        """Run one binary search step for the first of ``turning_days`` with a score below the level's threshold."""
        mid = shiftright(bounds[0] + bounds[1], 1)
        meets_threshold = score_after(get("turning_days", mid)) >= col("level_from")
        return (
            when(bounds[0] >= bounds[1], bounds)
            .when(meets_threshold, array(mid + 1, bounds[1]))
            .otherwise(array(bounds[0], mid))
        )

    level_threshold = when(
        col("risk_score") >= policy.high_from, policy.high_from
    ).otherwise(policy.medium_from)
    search_steps = expr("sequence(0, int(log2(size(turning_days) + 1)))")
    drop_index = aggregate(
        search_steps, expr("array(0, size(turning_days))"), bisect_step
    )[0]
    return (
        companies.withColumn("risk_score", score_after(lit(0)))
        .filter(f"risk_score >= {policy.medium_from}")
        .withColumn("level_from", level_threshold)
        .withColumn("wait", get("turning_days", drop_index))
        .withColumn("drop_score", score_after(col("wait")))
        .select(
            "company_name",
            "risk_score",
            risk_level("risk_score", policy).alias("risk_level"),
            expr(f"date_add(DATE '{as_of}', wait) AS drop_date"),
            "drop_score",
            risk_level("drop_score", policy).alias("drop_level"),
            score_after(expr("coalesce(array_max(turning_days), 0)")).alias(
                "floor_score"
            ),
        )
    )


def compare_runs(
    incidents: DataFrame,
    old_as_of: date,
    new_as_of: date,
    policy: ScoringPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return companies that are new or whose score changed, attributing each change to decay and new incidents.

    The old run includes incidents stored by the end of its as-of date; the new run includes all incidents.
    """
    in_old_run = col("stored_at") < utc_timestamp_literal(old_as_of + timedelta(days=1))
    new_score = score_on(new_as_of, policy)
    scenarios = {
        "old": when(in_old_run, score_on(old_as_of, policy)),
        "aged": when(in_old_run, new_score),
        "new": new_score,
    }
    return (
        _score_views(incidents, scenarios, policy)
        .filter("old_score IS DISTINCT FROM new_score")
        .selectExpr(
            "company_name",
            "old_score",
            "old_level",
            "new_score",
            "new_level",
            "new_count - old_count AS new_events",
            "round(aged_score - old_score, 2) AS ageing_effect",
            "round(new_score - aged_score, 2) AS news_effect",
        )
    )


def confidence_floor_impact(
    scored: DataFrame, floor: float, policy: ScoringPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compare scores with and without events below the confidence ``floor``, for companies that have such events."""
    scenarios = {
        "risk": col("event_risk_score"),
        "strict": expr(f"IF(confidence < {floor}D, NULL, event_risk_score)"),
    }
    return (
        _score_views(scored, scenarios, policy)
        .filter("strict_count < risk_count")
        .selectExpr(
            "company_name",
            "risk_count AS event_count",
            "risk_count - strict_count AS weak_events",
            "risk_score",
            "risk_level",
            "strict_score",
            "strict_level",
        )
    )


def single_source_risks(
    scored: DataFrame, policy: ScoringPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Find HIGH and MEDIUM companies whose level drops if one source is excluded, and the highest-impact source.

    ``score_without`` and ``level_without`` are null if no other source reported on the company. Only the sources with
    the highest event scores can affect the result, so each company is first limited to its top
    ``policy.top_events + 1`` sources (six by default). Incidents with a null source always count and are never excluded.
    """
    per_source = (
        scored.groupBy("company_name", "source", "event_risk_score")
        .count()
        .groupBy("company_name", "source")
        .agg(collect_top_scores("event_risk_score", "count", policy).alias("scores"))
    )

    def score_from(sources_sql: str) -> Column:
        return mean_score(
            expr(
                f"slice(sort_array(flatten({sources_sql}.scores), false), 1, {policy.top_events})"
            )
        )

    leave_one_out_scores = (
        top_n_per_group(
            per_source,
            ["company_name"],
            [desc("scores"), "source"],
            policy.top_events + 1,
        )
        .selectExpr(
            "*",
            "collect_list(struct(source, scores)) OVER (PARTITION BY company_name) AS leaders",
        )
        .select(
            "company_name",
            score_from("leaders").alias("risk_score"),
            "source",
            score_from(
                "filter(leaders, other -> other.source IS DISTINCT FROM source)"
            ).alias("score_without"),
        )
        .filter("source IS NOT NULL")
    )
    levels = {
        "risk_level": risk_level("risk_score", policy),
        "level_without": risk_level("score_without", policy),
    }
    return (
        top_n_per_group(
            leave_one_out_scores,
            ["company_name"],
            [asc_nulls_first("score_without"), "source"],
        )
        .withColumns(levels)
        .filter(
            "risk_level != 'LOW' AND (score_without > risk_score OR level_without = risk_level) IS NOT TRUE"
        )
        .selectExpr(
            "company_name",
            "risk_score",
            "risk_level",
            "source",
            "score_without",
            "level_without",
        )
    )


def _score_views(
    events: DataFrame, scenarios: Mapping[str, Column], policy: ScoringPolicy
) -> DataFrame:
    """Compute ``<name>_score``, ``<name>_level`` and ``<name>_count`` per company for every scenario in one pass.

    ``scenarios`` maps each name to an event score expression. A null score excludes the event from that scenario.
    """
    score_counts = events.groupBy(
        "company_name", *[score.alias(name) for name, score in scenarios.items()]
    ).count()
    companies = score_counts.groupBy("company_name").agg(
        *[
            mean_score(collect_top_scores(name, "count", policy)).alias(f"{name}_score")
            for name in scenarios
        ],
        *[
            expr(f"sum(IF({name} IS NULL, 0, count)) AS {name}_count")
            for name in scenarios
        ],
    )
    return companies.withColumns(
        {f"{name}_level": risk_level(f"{name}_score", policy) for name in scenarios}
    )


def _with_score_by_age(incidents: DataFrame, policy: ScoringPolicy) -> DataFrame:
    """Add ``day`` (the publication date) and ``score_by_age`` (the score at each recency weight, by ascending age)."""
    weights = [weight for _, weight in policy.recency_steps] + [policy.floor_weight]
    scores = [
        event_score("severity", "confidence", lit(weight), policy) for weight in weights
    ]
    return incidents.withColumns(
        {"day": utc_date("published_at"), "score_by_age": array(*scores)}
    )
