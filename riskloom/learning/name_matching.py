"""Train a classifier on labeled pairs to predict whether two names refer to the same company."""

from datetime import date

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, when

from riskloom.functions.times import utc_timestamp_literal
from riskloom.learning.training import (
    accuracy,
    feature_vector,
    repartition_deterministically,
    record_metrics,
    with_probability,
)
from riskloom.storage.scratch import materialize

# Stop words that don't help identify a company.
NAME_STOP_WORDS = (
    "the",
    "and",
    "ltd",
    "pvt",
    "limited",
    "inc",
    "llc",
    "llp",
    "corp",
    "corporation",
    "co",
    "company",
)

_FEATURES = {
    "edits": "levenshtein(array_join(a, ''), array_join(b, ''))",
    "edits_in_any_order": "levenshtein(array_join(sort_array(a), ''), array_join(sort_array(b), ''))",
    "fewest_edits": "least(edits, edits_in_any_order)",
    "edits_beyond_length": "edits - abs(length(array_join(a, '')) - length(array_join(b, '')))",
    "first_word_edits": "levenshtein(get(a, 0), get(b, 0))",
    "last_word_edits": "levenshtein(try_element_at(a, -1), try_element_at(b, -1))",
    "shared_words": "size(array_intersect(a, b))",
    "fewer_words": "least(size(a), size(b))",
    "extra_words": "abs(size(a) - size(b))",
    "smaller_gap": "least(gap_a, gap_b)",
    "larger_gap": "greatest(gap_a, gap_b)",
}


def predict_name_matches(
    reviews: DataFrame, cutoff: date, report_dir: str
) -> DataFrame:
    """Predict each name pair's match ``probability`` using a random forest on edit-distance and token features.

    Trains on labeled pairs queued before the cutoff, then scores the later labeled pairs (``kind`` is ``holdout``)
    and all unlabeled pairs (``pending``). All features are case-insensitive and symmetric in the two names.
    """
    split = (
        when(isnull("actual"), "pending")
        .when(col("queued_at") < utc_timestamp_literal(cutoff), "training")
        .otherwise("holdout")
    )
    pairs = (
        reviews.dropna(subset=["name_a", "name_b"])
        .selectExpr("*", "IF(same_company IN (0, 1), same_company, NULL) AS actual")
        .select(
            "review_id",
            split.alias("kind"),
            "actual",
            _words("name_a").alias("a"),
            _words("name_b").alias("b"),
        )
        .selectExpr(
            "*",
            f"{_max_word_distance('a', 'b')} AS gap_a",
            f"{_max_word_distance('b', 'a')} AS gap_b",
        )
        .selectExpr(
            "review_id",
            "kind",
            "actual",
            *[f"coalesce({sql}, 0) AS {name}" for name, sql in _FEATURES.items()],
        )
    )
    pairs = materialize(pairs, "name-pairs").select(
        "review_id", "kind", "actual", feature_vector(list(_FEATURES))
    )
    train_df = repartition_deterministically(
        pairs.filter("kind = 'training'").withColumnRenamed("actual", "label"),
        "review_id",
    )
    estimator = RandomForestClassifier(
        numTrees=30, maxDepth=6, minInstancesPerNode=3, seed=1
    )
    predictions = with_probability(
        estimator, train_df, pairs.filter("kind != 'training'")
    ).selectExpr(
        "review_id",
        "kind",
        "actual",
        "probability",
        "int(probability >= 0.5) AS predicted",
    )
    record_metrics(accuracy(predictions), report_dir, "name_model")
    return predictions


def _words(name: str) -> Column:
    return expr(
        rf"filter(regexp_extract_all(lower({name}), r'[\p{{L}}\p{{N}}]+', 0), w -> w NOT IN {NAME_STOP_WORDS})"
    )


def _max_word_distance(left: str, right: str) -> str:
    """Build SQL for the max distance from a ``left`` word to ``right``. Abbreviated and concatenated words score 0."""
    word_dist = "IF(startswith(word, match), 0, levenshtein(word, match))"
    min_dist = f"IF(contains(array_join({right}, ''), word), 0, array_min(transform({right}, match -> {word_dist})))"
    return f"array_max(transform({left}, word -> {min_dist}))"
