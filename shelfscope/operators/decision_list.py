"""A decision-list classifier (Yarowsky, 1994) whose model is stored as a table.

Each feature yields one rule: its most frequent label and a confidence score. A row gets the label
of its highest-confidence rule. Training is two aggregations and prediction is one join, so it
scales to high-cardinality labels such as a catalog's brands, whereas MLlib's classifiers hold a
dense label-by-feature matrix on one machine. Only integers are summed, so results are reproducible.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    explode,
    isnotnull,
    min_by,
    negative,
    struct,
    when,
)

from shelfscope.functions.columns import with_hash_prefix
from shelfscope.operators.joins import Lookup

# Pseudocount of counterexamples per rule, so that a feature seen once does not get full confidence.
SMOOTHING = 2

# Added to every row. Its rule predicts the most frequent label when no better rule applies.
_DEFAULT_FEATURE = ""


def learn_rules(examples: DataFrame) -> Lookup:
    """Learn one rule per ``feature`` from rows with distinct ``features`` and a ``label``.

    Each rule has a ``prediction``, a ``confidence`` and a ``support`` (number of examples).
    """
    label_counts = _explode_features(examples).groupBy("feature", "label").count()
    sort_key = struct(negative("count"), "label")
    rules = label_counts.groupBy("feature").agg(
        min_by("label", sort_key).alias("prediction"),
        (F.max("count") / (F.sum("count") + SMOOTHING)).alias("confidence"),
        F.sum("count").alias("support"),
    )
    return Lookup(rules, "feature")


def apply_rules(df: DataFrame, rules: Lookup) -> DataFrame:
    """Replace the ``features`` of distinct rows with a ``prediction``, null if no rules exist."""
    matched_rules = rules.attach(_explode_features(df), "left")
    sort_key = struct(negative("confidence"), negative("support"), "prediction")
    best_prediction = min_by("prediction", when(isnotnull("support"), sort_key))
    group_cols = df.drop("features").columns
    predictions = matched_rules.groupBy(*with_hash_prefix(group_cols)).agg(
        best_prediction.alias("prediction")
    )
    return predictions.select(*group_cols, "prediction")


def _explode_features(df: DataFrame) -> DataFrame:
    return df.withColumn("feature", explode(array_append("features", _DEFAULT_FEATURE)))
