"""Imputation of the missing brands and colors that cause cleaning to drop a product.

Models are trained on labelled products added before ``train_before`` and predict for all others.
Labelled products outside the training set serve as a holdout set for evaluating the predictions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    col,
    concat_ws,
    expr,
    isnotnull,
    lit,
    lower,
    nullif,
    substring_index,
    trim,
    when,
)

from shelfscope.cluster import checkpoint
from shelfscope.functions.tokens import SEPARATOR, words
from shelfscope.operators.decision_list import apply_rules, learn_rules
from shelfscope.operators.folds import most_frequent_values
from shelfscope.plans.cleaning import deduplicate_by_id

OTHER_COLOR = "other"


def predict_brands(raw: DataFrame, train_before: str) -> DataFrame:
    """Return the actual ``brand`` and title-based ``predicted_brand`` for non-training products."""
    products = checkpoint(deduplicate_by_id(raw, "title").drop("colors"))
    predictions = _train_and_predict(
        products, expr("nullif(brand, '')"), words("title"), train_before
    )
    return predictions.selectExpr("id", "brand", "prediction AS predicted_brand")


def predict_main_colors(
    raw: DataFrame, train_before: str, num_top_colors: int = 20
) -> DataFrame:
    """Return the actual main ``color`` and the ``predicted_color`` for non-training products.

    The main color is the first one listed. Colors outside the ``num_top_colors`` most frequent are
    labelled "other". If the title names no color, the brand's most common color is predicted.
    """
    first_color = lower(trim(substring_index("colors", SEPARATOR, 1)))
    products = deduplicate_by_id(raw, "title").withColumn(
        "main", nullif(first_color, lit(""))
    )
    products = checkpoint(products.drop("colors"))
    main_color = col("main")
    top_colors = most_frequent_values(
        products.filter(_is_training_example(main_color, train_before)),
        "main",
        num_top_colors,
    )
    label = when(main_color.isin(top_colors), main_color).when(
        main_color.isNotNull(), OTHER_COLOR
    )
    features = array_append(words("title"), concat_ws("", lit("brand="), "brand"))
    predictions = _train_and_predict(products, label, features, train_before)
    return predictions.selectExpr(
        "id", "label AS color", "prediction AS predicted_color"
    )


def _is_training_example(label: Column, train_before: str) -> Column:
    is_before_cutoff = col("date_added") < lit(train_before).cast("timestamp_ntz")
    return label.isNotNull() & isnotnull("date_added") & is_before_cutoff


def _train_and_predict(
    products: DataFrame, label: Column, features: Column, train_before: str
) -> DataFrame:
    rows = products.withColumns({"label": label, "features": features})
    is_training = _is_training_example(col("label"), train_before)
    inference_df = rows.filter(~is_training).select("id", "brand", "label", "features")
    return apply_rules(inference_df, learn_rules(rows.filter(is_training)))
