"""Discover recurring themes in incident descriptions."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, desc, expr, when

from riskloom.functions.text import words
from riskloom.learning.training import (
    fit_until_converged,
    repartition_deterministically,
    with_hashed_features,
)
from riskloom.operators.ranking import top_n_per_group
from riskloom.operators.skew import broadcast_if_small, salted_join
from riskloom.storage.scratch import materialize

NO_THEME = -1
# Minimum cosine similarity between centroids for their clusters to be merged into one theme.
THEME_SIMILARITY_THRESHOLD = 0.65


def discover_themes(
    incidents: DataFrame,
    max_clusters: int = 96,
    num_features: int = 1 << 12,
    min_incidents: int = 1,
) -> DataFrame:
    """Return one row per theme with its main category, typical words, size, mean severity and most affected companies.

    Descriptions are reduced to their topical words, hashed into ``num_features`` dimensions and clustered with
    k-means. The data is deliberately over-clustered and similar clusters are then merged, so the number of themes
    need not be known in advance. Incidents with no topical words, or whose theme has fewer than ``min_incidents``
    incidents, are assigned to theme -1, so the incident counts sum to the input row count.
    """
    distinct_words = array_distinct(words("description")).alias("words")
    docs = incidents.select(
        "incident_no", "company_name", "category", "severity", distinct_words
    )
    docs = materialize(_with_topical_words(materialize(docs, "texts")), "topics")
    hashed = with_hashed_features(docs, "words", "features", num_features)
    normalized = Normalizer(inputCol="features", outputCol="direction").transform(
        hashed
    )
    vector_counts = materialize(
        normalized.filter("size(words) > 0").groupBy("direction").count(), "wordings"
    )

    assigned, theme_expr = docs, "0"
    if (k := min(max_clusters, vector_counts.count())) > 1:
        kmeans = KMeans(
            k=k,
            featuresCol="direction",
            weightCol="count",
            initMode="random",
            tol=1e-2,
            seed=1,
        )
        model = fit_until_converged(
            kmeans, repartition_deterministically(vector_counts, "direction")
        )
        assigned = model.transform(normalized)
        theme_expr = f"array({', '.join(map(str, _merge_similar_clusters(np.array(model.clusterCenters()))))})[prediction]"
    themed = assigned.selectExpr(
        *docs.columns, f"IF(size(words) > 0, {theme_expr}, {NO_THEME}) AS theme"
    )
    themed = materialize(themed, "themed")
    theme_counts = themed.groupBy("theme").count().collect()
    frequent = col("theme").isin(
        [theme_id for theme_id, count in theme_counts if count >= min_incidents]
    )
    updates = {
        "theme": when(frequent, col("theme")).otherwise(NO_THEME),
        "words": when(frequent, col("words")),
    }
    return _summarise_themes(themed.withColumns(updates))


def _with_topical_words(
    docs: DataFrame, min_bits: float = 0.7, min_total_bits: float = 35
) -> DataFrame:
    """Filter ``words`` to those informative about the category, dropping boilerplate, places and names.

    A word is topical if the KL divergence of its category distribution from the overall one is at least ``min_bits``.
    The divergence times its document frequency must also reach ``min_total_bits``, so rare words don't pass by chance.
    """
    priors = (
        docs.groupBy("category")
        .count()
        .selectExpr("category", "count / sum(count) OVER () AS usual_share")
    )
    kl_divergence = (
        "sum(count * log2(count / usual_share)) / sum(count) - log2(sum(count))"
    )
    exploded = docs.selectExpr("incident_no", "category", "explode(words) AS word")
    word_stats = (
        exploded.groupBy("word", "category")
        .count()
        .join(broadcast_if_small(priors), "category")
        .groupBy("word")
        .agg(expr("sum(count) AS texts"), expr(f"{kl_divergence} AS bits"))
    )
    # Filter inside the aggregate: a plain filter would be pushed below the join, leaving frequent words unsalted.
    topical_expr = f"collect_list(word) FILTER (WHERE bits >= {min_bits} AND bits * texts >= {min_total_bits})"
    topical_words = (
        salted_join(
            exploded,
            materialize(word_stats, "topicality"),
            "word",
            size="texts",
            spread_by="incident_no",
        )
        .groupBy("incident_no")
        .agg(expr(f"sort_array({topical_expr}) AS words"))
    )
    return (
        docs.drop("words")
        .join(topical_words, "incident_no", "left")
        .withColumn("words", expr("nvl(words, array())"))
    )


def _merge_similar_clusters(centroids: np.ndarray) -> np.ndarray:
    """Return a theme ID per cluster, greedily grouping around the cluster with the most unassigned neighbours."""
    unit_vectors = centroids / np.linalg.norm(centroids, axis=1, keepdims=True)
    is_similar = unit_vectors @ unit_vectors.T >= THEME_SIMILARITY_THRESHOLD
    themes = np.full(len(centroids), NO_THEME)
    while (unassigned := themes == NO_THEME).any():
        seed_cluster = ((is_similar & unassigned).sum(axis=1) * unassigned).argmax()
        themes[is_similar[seed_cluster] & unassigned] = themes.max() + 1
    return themes


def _summarise_themes(themed: DataFrame) -> DataFrame:
    def get_top_values(value_expr: str, n: int, alias: str) -> DataFrame:
        counts = (
            themed.selectExpr("theme", f"{value_expr} AS value")
            .groupBy("theme", "value")
            .count()
        )
        top_n = top_n_per_group(
            counts, ["theme"], [desc("count"), "value"], n, place="place"
        )
        return top_n.groupBy("theme").agg(
            expr(f"sort_array(collect_list(struct(place, value))).value AS {alias}")
        )

    return (
        themed.groupBy("theme")
        .agg(
            expr("count(*) AS incident_count"),
            expr("count(DISTINCT company_name) AS company_count"),
            expr("avg(severity) AS mean_severity"),
        )
        .join(get_top_values("category", 1, "categories"), "theme")
        .join(get_top_values("company_name", 5, "top_companies"), "theme")
        .join(get_top_values("explode(words)", 8, "typical_words"), "theme", "left")
        .selectExpr(
            "theme",
            "categories[0] AS category",
            "coalesce(typical_words, array()) AS typical_words",
            "incident_count",
            "mean_severity",
            "company_count",
            "top_companies",
        )
    )
