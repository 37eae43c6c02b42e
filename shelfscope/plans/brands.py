"""Counts, rankings and trends of the items added by each brand.

Every plan pre-aggregates its input, so a dominant brand or a bulk-load day does not cause skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    expr,
    floor,
    lag,
    lit,
    lower,
    min_by,
    negative,
    sequence,
    struct,
    substring_index,
    trim,
    trunc,
    unix_date,
)

from shelfscope.cluster import checkpoint
from shelfscope.functions.times import date_of, day_key, epoch_seconds, seconds_between
from shelfscope.operators.folds import collect_pairs, explode_pairs, group_count
from shelfscope.operators.ranking import top_per_group
from shelfscope.operators.slices import SlicedWindow, group_sum, position

_EPSILON = 1e-12


def count_desc_order(label: str = "brand") -> list[Column]:
    """Return the sort order for count rankings: descending count, with ties broken by ``label``."""
    return [desc("n"), asc(label)]


def daily_brand_counts(items: DataFrame) -> DataFrame:
    """Count items per ``day`` and ``brand``, as ``n``."""
    return _counts_by_date(items).select(day_key("date").alias("day"), "brand", "n")


def brand_counts_per_day(items: DataFrame) -> DataFrame:
    """Return one row per ``day`` with its brand counts as ``pairs``, highest count first."""
    return collect_pairs(daily_brand_counts(items), "day", "brand")


def brand_counts_on(counts: DataFrame, day: str) -> DataFrame:
    """Explode one day of ``brand_counts_per_day`` into rows of ``pos``, ``brand`` and ``n``."""
    return explode_pairs(counts.filter(col("day") == lit(day))).drop("day")


def brand_counts_rollup(items: DataFrame) -> DataFrame:
    """Return each brand's count, ``share`` and ``pos`` per ``period``: a month, a year or "all"."""
    monthly = group_count(
        items, [trunc(date_of("date_added"), "month").alias("month"), "brand"]
    )
    first_day = day_key("month")
    periods = array(
        substring_index(first_day, "-", 2),
        substring_index(first_day, "-", 1),
        lit("all"),
    )
    counts = _sum_counts(
        monthly.withColumn("period", explode(periods)), "period", "brand"
    )
    window = SlicedWindow(checkpoint(counts), ["period"], count_desc_order())
    ranked = window.compute(pos=position(), total=group_sum("n"))
    return ranked.selectExpr("period", "brand", "n", "n / total AS share", "pos")


def top_brands_trailing(items: DataFrame, days: int = 7, k: int = 10) -> DataFrame:
    """Return each day's top ``k`` brands over the trailing ``days``, up to the last catalog date."""
    counts = checkpoint(_counts_by_date(items))
    last_date = counts.agg(F.max("date")).scalar()
    window_end = explode(sequence("date", date_add("date", days - 1)))
    exploded = counts.withColumn("until", window_end).filter(col("until") <= last_date)
    top = top_per_group(
        _sum_counts(exploded, "until", "brand"), ["until"], count_desc_order(), k
    )
    return top.select(day_key("until").alias("day"), "pos", "brand", "n")


def brand_counts_merged_spellings(items: DataFrame) -> DataFrame:
    """Return daily counts per ``brand_key``, which normalizes case and surrounding whitespace.

    ``brand`` is the key's most frequent spelling in the whole catalog, so it is stable across days.
    """
    brand_key = lower(trim("brand", lit(" \t")))
    counts = checkpoint(_counts_by_date(items)).withColumn("brand_key", brand_key)
    canonical_brands = (
        _sum_counts(counts, "brand_key", "brand")
        .groupBy("brand_key")
        .agg(min_by("brand", struct(negative("n"), "brand")).alias("brand"))
    )
    merged = counts.groupBy("date", "brand_key").agg(
        F.sum("n").alias("n"), count("*").alias("spellings")
    )
    return merged.join(canonical_brands, "brand_key").select(
        day_key("date").alias("day"), "brand_key", "brand", "n", "spellings"
    )


def find_addition_bursts(items: DataFrame, max_gap_seconds: int = 600) -> DataFrame:
    """Sessionize each brand's additions into bursts with gaps of at most ``max_gap_seconds``.

    Items are pre-aggregated into time buckets of that length. A bucket never spans two bursts,
    and the date range bounds the number of buckets per brand, regardless of its item count.
    """
    timestamp_counts = group_count(items, ["brand", "date_added"])
    bucket_id = floor(epoch_seconds("date_added") / max_gap_seconds)
    buckets = timestamp_counts.groupBy("brand", bucket_id).agg(
        F.min("date_added").alias("started_at"),
        F.max("date_added").alias("ended_at"),
        F.sum("n").alias("n"),
        count("*").alias("distinct_times"),
    )
    window = Window.partitionBy("brand").orderBy("started_at")
    gap = seconds_between(lag("ended_at").over(window), "started_at")
    sessionized = buckets.withColumn("after_gap", gap > max_gap_seconds).withColumn(
        "burst", count_if("after_gap").over(window)
    )
    bursts = sessionized.groupBy("brand", "burst").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n").alias("n"),
        F.sum("distinct_times").alias("distinct_times"),
    )
    return bursts.drop("burst")


def brand_addition_trends(items: DataFrame) -> DataFrame:
    """Fit a least-squares line to each brand's daily counts and forecast next week's total.

    Days are indexed from the catalog's first date. Days without additions count as zero and add
    nothing to the closed-form sums, so no cross join of brands and days is needed.
    """
    epoch_day = unix_date(date_of("date_added"))
    stats = checkpoint(
        items.groupBy("brand").agg(
            count("*").alias("n"),
            F.sum(epoch_day).alias("day_sum"),
            F.min(epoch_day).alias("first"),
            F.max(epoch_day).alias("last"),
        )
    )
    date_range = stats.selectExpr(
        "struct(min(first) AS start, max(last) - min(first) + 1L AS days)"
    )
    # The first parenthesized term is twice the covariance sum, in exact integer arithmetic.
    slope = "6D * (2 * (day_sum - n * start) - n * (days - 1)) / (double(days) * days - 1) / days"
    fitted = (
        stats.withColumn("calendar", date_range.scalar())
        .select("*", "calendar.*")
        .withColumn("slope", expr(f"if(days = 1, 0D, {slope})"))
        .withColumn("intercept", expr("n / days - slope * (days - 1) / 2"))
        .withColumn(
            "next_week", expr("greatest(7 * (intercept + slope * (days + 3)), 0D)")
        )
    )
    metric_exprs = (
        f"if(abs({name}) <= {_EPSILON}, 0D, {name}) AS {name}"
        for name in ("slope", "intercept", "next_week")
    )
    return fitted.selectExpr("brand", "n", *metric_exprs)


def _counts_by_date(items: DataFrame) -> DataFrame:
    return group_count(items, [date_of("date_added").alias("date"), "brand"])


def _sum_counts(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(F.sum("n").alias("n"))
