"""Approximate aggregations using sketches whose size does not grow with the input."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    posexplode_outer,
    substring_index,
    when,
    xxhash64,
)

from shelfscope.functions.times import date_of, day_key, seconds_between
from shelfscope.functions.tokens import split_tokens

# 2^14 HyperLogLog registers give a standard error below 1%.
_REGISTER_BITS = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# Keep one frequent-item sketch per hash bucket of colors to spread the merge across tasks.
_COLOR_SALT_BUCKETS = 8


def approx_distinct_by_period(raw: DataFrame) -> DataFrame:
    """Count rows and estimate distinct ids, brands and colors per ``period``: day, month or "all".

    A single scan builds daily sketches, which are then merged into the longer periods.
    """

    def build_sketch(value: Column) -> Column:
        # Hash first, because the sketch ignores empty strings.
        return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _REGISTER_BITS)

    tokens = raw.select(
        date_of("date_added").alias("date"),
        "id",
        "brand",
        posexplode_outer(split_tokens("colors")).alias("at", "color"),
    ).withColumn("opens_row", expr("coalesce(at, 0) = 0"))
    daily = tokens.groupBy("date").agg(
        count_if("opens_row").alias("n_rows"),
        build_sketch(expr("if(opens_row, id, NULL)")).alias("ids"),
        build_sketch(expr("if(opens_row, brand, NULL)")).alias("brands"),
        build_sketch(expr("nullif(color, '')")).alias("color_tokens"),
    )
    day = day_key("date")
    periods = array_compact(array(day, substring_index(day, "-", 2), lit("all")))
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("ids", "brands", "color_tokens")
    )
    by_period = daily.withColumn("period", explode(periods)).groupBy("period")
    return by_period.agg(F.sum("n_rows").alias("n_rows"), *estimates)


def approx_frequent_colors(
    colors: DataFrame, min_support: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return each ``color`` in at least ``min_support`` of the rows, with a count ``estimate``.

    The error is at most ``tolerance / 2``, as a fraction of all rows, so no color above
    ``min_support`` is missed and none below ``min_support - tolerance`` is reported.
    """
    threshold = min_support - tolerance / 2
    # The sketch's error is at most 3.5 divided by the number of items that it tracks.
    max_tracked = math.ceil(7 / tolerance)
    max_results = math.ceil(1 / (min_support - tolerance))
    buckets = (
        colors.filter("color <> ''")
        .groupBy(pmod(xxhash64("color"), _COLOR_SALT_BUCKETS))
        .agg(
            count("*").alias("n"),
            expr(f"approx_top_k(color, {max_results}, {max_tracked})").alias("top"),
        )
    )
    summary = buckets.agg(
        F.sum("n").alias("total"), flatten(collect_list("top")).alias("top")
    )
    estimates = summary.select("total", inline("top").alias("color", "estimate"))
    return estimates.filter(col("estimate") >= threshold * col("total")).drop("total")


def approx_delay_quantiles(feed: DataFrame) -> DataFrame:
    """Count dated messages (``n``) and estimate delay quantiles in seconds per arrival ``day``."""
    messages = feed.select("message_id", "received_at", "date_added").dropna()
    delay = seconds_between("date_added", "received_at").cast("double")
    daily = (
        messages.distinct()
        .groupBy(date_of("received_at").alias("date"))
        .agg(
            count("*").alias("n"),
            percentile_approx(delay, [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias("p"),
        )
    )
    return daily.withColumn("day", day_key("date")).selectExpr(
        "day", "n", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99"
    )
