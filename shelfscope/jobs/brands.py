"""Jobs for daily brand counts in several formats and aggregates over longer periods."""

import json
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from shelfscope.cluster import new_run_dir, pickle_by_value
from shelfscope.functions import pairs
from shelfscope.jobs import shared_sql as sql
from shelfscope.operators import folds
from shelfscope.plans import brands
from shelfscope.plans.cleaning import read_items
from shelfscope.stores.results import CountTable

_BRAND_COUNTS = sql.brand_counts(sql.ITEMS)
_CALENDAR = """(
    SELECT unnest(generate_series(min(added), max(added), INTERVAL 1 DAY))::DATE AS date
    FROM (SELECT date_added::DATE AS added FROM items))"""


def brand_counts_per_day(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Persist each day's list of brands and their addition counts, highest count first.

    Return the stored lists exploded to one row per day and brand, with the rank in ``pos``.
    """
    table = CountTable(spark, folder or new_run_dir(spark, "count"))
    table.rebuild(read_items(spark, data_dir))
    return folds.explode_pairs(table.read())


BRAND_COUNTS_PER_DAY_SQL = f"SELECT * FROM {_BRAND_COUNTS}"


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items per day and brand."""
    return brands.daily_brand_counts(read_items(spark, data_dir))


GROUP_COUNT_SQL = f"SELECT day, brand, n FROM {_BRAND_COUNTS}"


def collect_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each day's brand counts into a sorted array."""
    return brands.brand_counts_per_day(read_items(spark, data_dir))


COLLECT_PAIRS_SQL = f"""
SELECT day, list(struct_pack(brand, n) ORDER BY pos) AS pairs FROM {_BRAND_COUNTS} GROUP BY day
"""


def pairs_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each day's brand counts to the JSON response format."""
    daily_counts = collect_pairs(spark, data_dir)
    return daily_counts.select("day", pairs.pairs_to_json("pairs").alias("brand_count"))


PAIRS_TO_JSON_SQL = (
    f"SELECT day, {sql.PAIRS_JSON} AS brand_count FROM {_BRAND_COUNTS} GROUP BY day"
)


def grouped_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize daily brand counts to JSON with pandas, as an example of a custom grouped map."""
    schema = "day string, brand_count string"
    return folds.grouped_map(
        group_count(spark, data_dir),
        ["day"],
        pickle_by_value(_day_counts_to_json),
        schema,
    )


def _day_counts_to_json(key: tuple, counts: pd.DataFrame) -> pd.DataFrame:
    brand_counts = zip(counts["brand"], counts["n"].tolist())
    sorted_counts = sorted(brand_counts, key=lambda pair: (-pair[1], pair[0]))
    text = json.dumps(sorted_counts, ensure_ascii=False, separators=(",", ":"))
    # Uppercase the hex digits in \u escapes to match Spark's JSON output.
    text = re.sub(r"(\\u)(....)|(\\\\)", lambda m: m[3] or m[1] + m[2].upper(), text)
    return pd.DataFrame({"day": [key[0]], "brand_count": [text]})


GROUPED_MAP_SQL = PAIRS_TO_JSON_SQL


def collect_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each day's brand counts into a delimited string like ``Acme:2|Birch:1``.

    Legacy serving stores use this format. It cannot represent brand names that contain a pipe;
    those brands are dropped and counted in ``rejected``.
    """
    return folds.collect_delimited(group_count(spark, data_dir), "day", "brand")


COLLECT_DELIMITED_SQL = f"""
SELECT day,
    coalesce(string_agg(brand || ':' || n, '|' ORDER BY pos) FILTER (NOT contains(brand, '|')), '')
        AS entries,
    count(*) FILTER (contains(brand, '|')) AS rejected
FROM {_BRAND_COUNTS} GROUP BY day
"""


def collect_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each day's brand counts into a map."""
    return folds.collect_map(
        group_count(spark, data_dir), "day", "brand", out="brand_counts"
    )


COLLECT_MAP_SQL = f"""
SELECT day, map_from_entries(list((brand, n))) AS brand_counts FROM {_BRAND_COUNTS} GROUP BY day
"""


def brand_counts_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank each brand's additions per month, per year and overall.

    ``period`` is e.g. ``2024-01``, ``2024`` or ``all``; ``share`` is the fraction of its total.
    """
    return brands.brand_counts_rollup(read_items(spark, data_dir))


BRAND_COUNTS_ROLLUP_SQL = f"""
WITH periods AS (
    SELECT brand,
        unnest([strftime(date_added, '%Y-%m'), strftime(date_added, '%Y'), 'all']) AS period
    FROM {sql.ITEMS})
SELECT period, brand, count(*) AS n, n / sum(n) OVER (PARTITION BY period) AS share,
    row_number() OVER (PARTITION BY period ORDER BY n DESC, brand) AS pos
FROM periods GROUP BY period, brand
"""


def top_brands_trailing_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten brands by additions over a trailing seven-day window.

    The window smooths out bulk loads that dominate individual days.
    """
    return brands.top_brands_trailing(read_items(spark, data_dir), days=7, k=10)


TOP_BRANDS_TRAILING_WEEK_SQL = f"""
WITH items AS {sql.ITEMS},
weeks AS (
    SELECT strftime(date, '%Y-%m-%d') AS day, brand, count(*) AS n
    FROM {_CALENDAR} JOIN items ON date_added::DATE BETWEEN date - 6 AND date GROUP BY ALL)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY n DESC, brand) AS pos, brand, n
FROM weeks QUALIFY pos <= 10
"""


def brand_counts_merged_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily additions per brand, normalizing case and surrounding whitespace.

    Otherwise ``Acme``, ``ACME`` and a padded ``Acme`` would count as three separate brands.
    """
    return brands.brand_counts_merged_spellings(read_items(spark, data_dir))


BRAND_COUNTS_MERGED_SPELLINGS_SQL = f"""
WITH keyed AS (
    SELECT {sql.DAY} AS day, lower(trim(brand, ' ' || chr(9))) AS brand_key, brand
    FROM {sql.ITEMS}),
usual AS (
    SELECT brand_key, brand FROM keyed GROUP BY brand_key, brand
    QUALIFY row_number() OVER (PARTITION BY brand_key ORDER BY count(*) DESC, brand) = 1)
SELECT day, brand_key, usual.brand, count(*) AS n, count(DISTINCT keyed.brand) AS spellings
FROM keyed JOIN usual USING (brand_key) GROUP BY ALL
"""


def addition_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each brand's additions into bursts to detect bulk loads.

    Return one row per burst. A burst ends after an inactivity gap of more than ten minutes.
    """
    return brands.find_addition_bursts(read_items(spark, data_dir))


ADDITION_BURSTS_SQL = f"""
WITH gaps AS (
    SELECT *, date_added - lag(date_added) OVER (PARTITION BY brand ORDER BY date_added) AS gap
    FROM {sql.ITEMS}),
numbered AS (
    SELECT *,
        count(*) FILTER (gap > INTERVAL 600 SECOND) OVER (PARTITION BY brand ORDER BY date_added)
            AS burst
    FROM gaps)
SELECT brand, min(date_added) AS started_at, max(date_added) AS ended_at, count(*) AS n,
    count(DISTINCT date_added) AS distinct_times
FROM numbered GROUP BY brand, burst
"""


def brand_addition_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each brand's daily additions and forecast the next week.

    ``slope`` is the change per day, ``intercept`` the fitted value on the catalog's first day, and
    ``next_week`` the forecast total for the seven days after the catalog's last day.
    """
    return brands.brand_addition_trends(read_items(spark, data_dir))


BRAND_ADDITION_TRENDS_SQL = f"""
WITH items AS {sql.ITEMS},
days AS (SELECT date, row_number() OVER (ORDER BY date) - 1 AS x FROM {_CALENDAR}),
centered AS (
    SELECT *, count(*) OVER () AS d, avg(x) OVER () AS mean, var_pop(x) OVER () AS spread
    FROM days),
fitted AS (
    SELECT brand, d, count(*) AS n, if(d = 1, 0, sum(x - mean) / (spread * d)) AS slope,
        n / d - slope * mean AS intercept
    FROM items JOIN centered ON date_added::DATE = date GROUP BY brand, d, mean, spread)
SELECT brand, n, slope, intercept, greatest(7 * intercept + slope * (7 * d + 21), 0) AS next_week
FROM fitted
"""
