"""Cluster companies into peer segments by their distribution of incident categories."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.functions.fields import CATEGORIES
from riskloom.learning.training import MAX_ITERATIONS, log_convergence
from riskloom.storage.scratch import materialize, write_table

Centroids = dict[int, list[float]]
# K-means has converged once every centroid moves less than this distance in an iteration.
CONVERGENCE_TOLERANCE = 1e-3


def segment_companies(
    incidents: DataFrame, report_dir: str, min_events: int = 5
) -> DataFrame:
    """Assign each company with enough incidents a ``segment`` and its squared ``distance`` to that segment's centroid.

    Runs k-means from six one-hot centroids, one per category, so segment IDs follow ``CATEGORIES`` and are stable
    across runs. Spark ML only supports random initialization, which often merges two categories and splits a third.
    Centroids and segment sizes are written to ``segment_centres``.
    """
    shares = [
        expr(f"count_if(category = '{name}') / count(*) AS {name}")
        for name in CATEGORIES
    ]
    features = incidents.groupBy("company_name").agg(
        expr("count(*) AS event_count"), *shares
    )
    features = materialize(features.filter(f"event_count >= {min_events}"), "mixes")

    centroids = {
        segment: [float(name == cat) for name in CATEGORIES]
        for segment, cat in enumerate(CATEGORIES)
    }
    for iteration in range(1, MAX_ITERATIONS + 1):
        assigned = _with_nearest_centroid(features, centroids)
        summary = assigned.groupBy("segment").agg(
            expr("count(*) AS companies"),
            *[expr(f"round(avg({name}), 12) AS {name}") for name in CATEGORIES],
        )
        previous, centroids = centroids, centroids | {
            segment: means for segment, _, *means in summary.collect()
        }
        converged = all(
            math.dist(previous[seg], centroids[seg]) < CONVERGENCE_TOLERANCE
            for seg in centroids
        )
        if converged or iteration == MAX_ITERATIONS:
            log_convergence("Segmentation", iteration, converged)
            break

    write_table(summary, f"{report_dir}/segment_centres")
    return assigned.selectExpr(
        "company_name",
        "event_count",
        "segment",
        f"{_squared_distances_expr(centroids)}[segment] AS distance",
    )


def _with_nearest_centroid(features: DataFrame, centroids: Centroids) -> DataFrame:
    with_distances = features.selectExpr(
        "*", f"{_squared_distances_expr(centroids)} AS distances"
    )
    return with_distances.selectExpr(
        "*", "int(array_position(distances, array_min(distances)) - 1) AS segment"
    )


def _squared_distances_expr(centroids: Centroids) -> str:
    """Build a SQL array expression of a row's squared Euclidean distance to each centroid."""
    distance_exprs = [
        " + ".join(
            f"pow({name} - {share}D, 2)"
            for name, share in zip(CATEGORIES, centroid, strict=True)
        )
        for centroid in centroids.values()
    ]
    return f"array({', '.join(distance_exprs)})"
