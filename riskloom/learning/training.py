"""Shared model utilities for feature construction, reproducible training and evaluation metrics."""

import logging
from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import ProbabilisticClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from riskloom.storage.scratch import write_table

logger = logging.getLogger(__name__)

# Only a safety limit for fits that fail to converge.
MAX_ITERATIONS = 1000
MIN_PARTITIONS = 2
ROWS_PER_PARTITION = 250_000


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble numeric SQL expressions into a Spark ML ``features`` vector column."""
    return array_to_vector(
        expr(f"array({', '.join(f'double({sql})' for sql in features)})")
    ).alias("features")


def with_hashed_features(
    df: DataFrame, input_col: str, output_col: str, num_features: int
) -> DataFrame:
    """Hash the terms in ``input_col`` into the binary feature vector ``output_col``. No terms are dropped."""
    return HashingTF(
        inputCol=input_col, outputCol=output_col, numFeatures=num_features, binary=True
    ).transform(df)


def repartition_deterministically(df: DataFrame, *keys: str) -> DataFrame:
    """Partition and sort materialized rows using only keys and row count, so seeded fits match on any cluster."""
    return df.repartition(
        MIN_PARTITIONS + df.count() // ROWS_PER_PARTITION, *keys
    ).sortWithinPartitions(*keys)


def log_convergence(model_name: str, iterations: int, converged: bool) -> None:
    """Log the outcome of an iterative fit, with a warning if it stopped before converging."""
    if converged:
        logger.info("%s settled after %d iterations", model_name, iterations)
    else:
        logger.warning(
            "%s had not settled when it was stopped after %d iterations",
            model_name,
            iterations,
        )


def fit_until_converged(estimator: Estimator, train_df: DataFrame) -> Model:
    """Fit a model. Iterative estimators run until convergence or ``MAX_ITERATIONS``, and the outcome is logged."""
    if not estimator.hasParam("maxIter"):
        return estimator.fit(train_df)
    model = estimator.fit(train_df, {estimator.getParam("maxIter"): MAX_ITERATIONS})
    iterations = (
        model.summary.numIter
        if isinstance(estimator, KMeans)
        else model.summary.totalIterations
    )
    log_convergence(type(estimator).__name__, iterations, iterations < MAX_ITERATIONS)
    return model


def with_probability(
    classifier: ProbabilisticClassifier, train_df: DataFrame, df: DataFrame
) -> DataFrame:
    """Train on a 0/1 ``label`` and add the positive-class ``probability`` to ``df``.

    If either class is missing from the training data, no model is fitted and every row gets the smoothed positive rate.
    """
    num_examples, num_positives = train_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if num_positives in (0, num_examples):
        return df.withColumn(
            "probability", lit((num_positives + 1) / (num_examples + 2))
        )
    scored = fit_until_converged(classifier, train_df).transform(df)
    return scored.select(
        *df.columns,
        F.round(vector_to_array(col("probability"))[1], 6).alias("probability"),
    )


def record_metrics(metrics: DataFrame, report_dir: str, model_name: str) -> None:
    """Write and log a single row of holdout metrics for a model."""
    stored = write_table(metrics, f"{report_dir}/{model_name}_quality")
    logger.info("%s on held-out data: %s", model_name, stored.first().asDict())


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return a single row with the count and accuracy of the holdout predictions."""
    holdout = predictions.filter("kind = 'holdout'")
    return holdout.selectExpr(
        "count(*) AS holdout_rows", "avg(int(predicted = actual)) AS accuracy"
    )
