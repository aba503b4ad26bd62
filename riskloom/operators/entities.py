"""Entity resolution beyond exact key matches: misspelt companies, renamed companies and related reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.functions.text import fingerprint
from riskloom.operators.graph import follow_chains, with_cluster_totals
from riskloom.operators.profiles import count_by_score, scores_from_counts
from riskloom.operators.skew import ROWS_PER_SALT, salted_join
from riskloom.policy import DEFAULT_POLICY, ScoringPolicy
from riskloom.storage.scratch import materialize

# Placeholder values that sources send for a missing event id.
PLACEHOLDER_IDS = ("0", "TBD")


def cluster_company_keys(events: DataFrame, min_length: int = 10) -> DataFrame:
    """Cluster company keys into connected components, linking keys at edit distance 1.

    Keys shorter than ``min_length`` are never linked. Each key gets its cluster's most reported key as
    ``cluster_key``, along with the cluster's size and report count.
    """
    keys = events.groupBy("company_key").agg(
        expr("count(*) AS reports"), expr("min(report_id) AS node")
    )
    keys = materialize(keys, "company-keys")
    return with_cluster_totals(
        keys,
        _one_edit_links(keys.filter(f"length(company_key) >= {min_length}")),
        expr("min_by(company_key, struct(-reports, company_key)) AS cluster_key"),
        expr("sum(reports) AS cluster_reports"),
    ).selectExpr(
        "company_key", "reports", "cluster_key", "cluster_size", "cluster_reports"
    )


def cluster_stories(events: DataFrame) -> DataFrame:
    """Cluster reports into stories: connected components linked by incident key, or by event id within a company."""
    company_event_key = expr(
        f"IF(event_id IN {PLACEHOLDER_IDS}, NULL, company_key || '|' || event_id)"
    )
    reports = events.select(
        "report_id",
        fingerprint("dedup_key").alias("node"),
        fingerprint(company_event_key).alias("id"),
    )
    reports = materialize(reports, "reports")
    shared_ids = (
        reports.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            expr("min(node) AS hub"),
            expr("min(node) != max(node) AS shared"),
            expr("count(*) AS uses"),
        )
        .filter(f"shared OR uses > {ROWS_PER_SALT}")
    )
    edges = salted_join(
        reports,
        materialize(shared_ids, "shared-ids"),
        "id",
        size="uses",
        spread_by="report_id",
    )
    incidents = with_cluster_totals(
        reports.groupBy("node").agg(
            expr("min(report_id) AS first_report"), expr("count(*) AS copies")
        ),
        edges.filter("shared").selectExpr("hub AS a", "node AS b").distinct(),
        expr("min(first_report) AS story_id"),
        expr("sum(copies) AS story_reports"),
    )
    return salted_join(
        reports,
        materialize(incidents, "stories"),
        "node",
        size="copies",
        spread_by="report_id",
    ).selectExpr(
        "report_id", "story_id", "story_reports", "cluster_size AS story_incidents"
    )


def resolve_renames(
    scored: DataFrame, renames: DataFrame, policy: ScoringPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Resolve each company's ``current_name``, with the combined score and event count of all companies sharing it.

    Only the latest rename of each name applies. A company whose rename chain contains a cycle keeps its name and is
    flagged as ``looped``.
    """
    rename_edges = (
        renames.filter("old_name != new_name")
        .groupBy(expr("old_name AS node"))
        .agg(expr("max_by(new_name, struct(decided_at, rename_id)) AS target"))
    )
    name_columns = ("company_name", "current_name", "hops", "looped")
    counts = (
        count_by_score(scored)
        .join(
            follow_chains(rename_edges).withColumnRenamed("node", "company_name"),
            "company_name",
            "left",
        )
        .selectExpr(
            "company_name",
            "IF(ended, target, company_name) AS current_name",
            "int(IF(ended, hops, 0)) AS hops",
            "ended IS FALSE AS looped",
            "event_risk_score",
            "events",
        )
    )
    counts = materialize(counts, "renamed-counts")
    scores = materialize(
        scores_from_counts(counts, "current_name", policy), "combined-scores"
    )
    return salted_join(
        counts.select(*name_columns).distinct(),
        scores,
        "current_name",
        size="event_count",
        spread_by="company_name",
    ).selectExpr(*name_columns, "event_count", "risk_score")


def _one_edit_links(keys: DataFrame) -> DataFrame:
    """Return enough edges to connect all keys at edit distance 1, without pairwise comparisons.

    Each key is expanded into its deletion neighbourhood: the key itself (``gap`` 0) and one variant per deleted
    position. A variant that is itself a key is one deletion away; keys with the same variant and position are one
    substitution apart. In both cases the group is linked to a single member. Groups stay small because a variant
    has at most one key per position and character of the keys' small alphabet.
    """
    deletion_variant = expr(
        "IF(gap = 0, company_key, overlay(company_key PLACING '' FROM gap FOR 1))"
    )
    deletion_match = "min(IF(gap = 0, node, NULL)) OVER (PARTITION BY remainder)"
    substitution_match = (
        "min(node) OVER (PARTITION BY remainder ORDER BY gap RANGE CURRENT ROW)"
    )
    return (
        keys.selectExpr(
            "node", "company_key", "explode(sequence(0, length(company_key))) AS gap"
        )
        .select("node", "gap", fingerprint(deletion_variant).alias("remainder"))
        .selectExpr(
            f"coalesce({deletion_match}, {substitution_match}) AS a", "node AS b"
        )
    )
