"""Approximate aggregation and ML jobs. They have no reference SQL; tests check error bounds."""

from pyspark.sql import DataFrame, SparkSession

from shelfscope.plans import estimates, palettes, recovery
from shelfscope.plans.cleaning import read_items
from shelfscope.plans.requests import COLOR, filter_requests_by_route
from shelfscope.sources.tables import read_table

TRAIN_BEFORE = "2024-04-01"


def approx_distinct_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct product, brand and color counts in the raw rows by day, month and overall.

    Returns one row per ``period``. ``n_rows`` is exact; ``ids``, ``brands`` and ``color_tokens``
    are accurate to about 1%. Requires a single scan and no cleaning.
    """
    return estimates.approx_distinct_by_period(
        read_table(spark, data_dir, "catalog_rows")
    )


def approx_frequent_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which colors are requested often enough to be worth precomputing.

    Returns one row per ``color`` with at least 0.5% of color requests, with its approximate request
    count in ``estimate``.
    """
    color_requests = filter_requests_by_route(
        read_table(spark, data_dir, "lookup_requests"), COLOR, "color"
    )
    return estimates.approx_frequent_colors(color_requests)


def approx_feed_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate feed delay quantiles, which indicate how long a day's results keep changing.

    Returns one row per arrival ``day``, with the message count ``n`` and the delays ``p50``,
    ``p90`` and ``p99`` in seconds.
    """
    return estimates.approx_delay_quantiles(read_table(spark, data_dir, "catalog_feed"))


def predict_missing_brand(
    spark: SparkSession, data_dir: str, train_before: str = TRAIN_BEFORE
) -> DataFrame:
    """Predict brands from product titles to impute missing values.

    Returns one row per product outside the training set, with its original ``brand``, if any, and
    the ``predicted_brand``.
    """
    return recovery.predict_brands(
        read_table(spark, data_dir, "catalog_rows"), train_before
    )


def predict_missing_color(
    spark: SparkSession, data_dir: str, train_before: str = TRAIN_BEFORE
) -> DataFrame:
    """Predict main colors from product titles and brands to impute missing values.

    Returns one row per product outside the training set, with its original main ``color``, if any,
    and the ``predicted_color``.
    """
    return recovery.predict_main_colors(
        read_table(spark, data_dir, "catalog_rows"), train_before
    )


def brand_palette_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster brands into six segments with similar color palettes.

    Returns one row per brand with at least ten items, with its item count ``n``, its ``segment``
    and its squared ``distance`` from the segment's centroid.
    """
    return palettes.brand_palette_clusters(read_items(spark, data_dir))


def suggest_brand_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the five new colors that each brand is most likely to add.

    Returns one row per ``brand`` and ``pos``, with the ``color``, the brand's ``segment`` and a
    ``score``: the fraction of brands in that segment that offer the color.
    """
    return palettes.suggest_brand_colors(read_items(spark, data_dir))
