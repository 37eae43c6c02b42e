"""Jobs for the latest items per color and for color statistics."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from shelfscope.cluster import new_run_dir
from shelfscope.functions.times import day_key
from shelfscope.jobs import shared_sql as sql
from shelfscope.operators.joins import Lookup
from shelfscope.plans import color_statistics, colors
from shelfscope.plans.cleaning import read_items
from shelfscope.sources import tables
from shelfscope.stores.results import ColorTable

_LISTED_COLORS = ("blue", "BLUE", "Navy Blue", "Red", "ÉCRU", "No Such Color", "", None)
_COLOR_FAMILIES = (
    ("Black", "neutral"),
    ("Grey", "neutral"),
    ("White", "neutral"),
    ("Blue", "cool"),
    ("Green", "cool"),
    ("Red", "warm"),
    ("Orange", "warm"),
)


def latest_by_color(
    spark: SparkSession, data_dir: str, color: str = "Blue"
) -> DataFrame:
    """Return the ten latest items in the given color.

    Intended for ad hoc queries. For many colors, use ``latest_per_color``, which costs little more.
    """
    return colors.latest_by_color(read_items(spark, data_dir), color)


def latest_per_color(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Persist the ten latest items per color.

    All colors are precomputed in one pass, so later queries only need a lookup. Return the stored
    lists exploded to one row per color and ``pos``.
    """
    table = ColorTable(spark, folder or new_run_dir(spark, "color"))
    table.rebuild(read_items(spark, data_dir))
    return colors.explode_results(table.read())


LATEST_PER_COLOR_SQL = f"""
SELECT * REPLACE ({sql.TOKENS} AS colors) FROM {sql.latest_ten_per_color(sql.entries(sql.ITEMS))}
"""
LATEST_BY_COLOR_SQL = (
    f"SELECT * EXCLUDE (color) FROM ({LATEST_PER_COLOR_SQL}) WHERE color = 'Blue'"
)


def latest_for_listed_colors(
    spark: SparkSession,
    data_dir: str,
    color_names: Iterable[str | None] = _LISTED_COLORS,
) -> DataFrame:
    """Return the ten latest distinct items for each requested color, ignoring case."""
    items = read_items(spark, data_dir)
    return colors.latest_for_colors(items, color_names, ignore_case=True, distinct=True)


LATEST_FOR_LISTED_COLORS_SQL = f"""
SELECT * REPLACE ({sql.TOKENS} AS colors)
FROM {sql.latest_ten_per_color(sql.entries(sql.ITEMS, "list_distinct(string_split(lower(colors), ','))"))}
WHERE color IN ('blue', 'navy blue', 'red', 'écru', 'no such color')
"""


def latest_per_color_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest items per color, using a substring match on the color list.

    ``Blue`` also matches ``Navy Blue`` and ``Blueberry``. An item appears at most once per color.
    """
    return colors.latest_per_color_substring(read_items(spark, data_dir))


LATEST_PER_COLOR_SUBSTRING_SQL = f"""
WITH mentions AS (
    SELECT * FROM (SELECT DISTINCT color FROM {sql.ITEM_COLORS})
    JOIN {sql.ITEMS} ON contains(colors, color))
SELECT * FROM {sql.latest_ten_per_color("mentions")}
"""


def latest_per_brand_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item count and the latest item for each brand and color."""
    return color_statistics.latest_per_brand_color(read_items(spark, data_dir))


LATEST_PER_BRAND_COLOR_SQL = f"""
SELECT brand, color, count(*) OVER (PARTITION BY brand, color) AS n, id, date_added
FROM {sql.ITEM_COLORS}
QUALIFY row_number() OVER (PARTITION BY brand, color ORDER BY date_added DESC, id) = 1
"""


def color_counts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank the colors of each day's additions."""
    return color_statistics.color_counts_per_day(read_items(spark, data_dir))


COLOR_COUNTS_PER_DAY_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, color) AS pos
FROM (
    SELECT {sql.DAY} AS day, color, count(*) AS n, count(DISTINCT brand) AS brands
    FROM {sql.ITEM_COLORS} GROUP BY ALL)
"""


def rows_source(
    spark: SparkSession,
    data_dir: str,
    families: Iterable[tuple[str, str]] = _COLOR_FAMILIES,
) -> DataFrame:
    """Count daily additions per color family, using the given (color, family) mapping."""
    mapping = tables.rows_source(spark, families, "color string, family string")
    joined = Lookup(mapping, "color").attach(
        colors.explode_colors(read_items(spark, data_dir))
    )
    by_family = joined.groupBy(day_key("date_added").alias("day"), "family")
    return by_family.agg(count_distinct("id").alias("n"))


ROWS_SOURCE_SQL = f"""
SELECT {sql.DAY} AS day, family, count(DISTINCT id) AS n
FROM {sql.ITEM_COLORS}
JOIN (VALUES {", ".join(map(str, _COLOR_FAMILIES))}) AS mapping (color, family) USING (color)
GROUP BY ALL
"""


def color_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for color pairs.

    Return one row per pair of colors that share an item. A ``lift`` of 1 indicates independence.
    """
    return color_statistics.color_pair_counts(read_items(spark, data_dir))


COLOR_PAIR_COUNTS_SQL = f"""
WITH offered AS (
    SELECT id, color, count(*) OVER (PARTITION BY color) AS alone FROM {sql.ITEM_COLORS})
SELECT a.color AS color_a, b.color AS color_b, count(*) AS n,
    count(*) * (SELECT count(*) FROM {sql.ITEMS}) / (a.alone * b.alone) AS lift
FROM offered a JOIN offered b ON a.id = b.id AND a.color < b.color
GROUP BY a.color, b.color, a.alone, b.alone
"""


def frequent_color_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four colors.

    The minimum support is five items or one in 500 items, whichever is greater.
    """
    return color_statistics.frequent_color_sets(read_items(spark, data_dir))


FREQUENT_COLOR_SETS_SQL = f"""
WITH RECURSIVE offered AS MATERIALIZED (SELECT id, color FROM {sql.ITEM_COLORS}),
bar AS MATERIALIZED (SELECT greatest(5, count(*) / 500) AS least_n FROM {sql.ITEMS}),
held AS (
    SELECT id, color AS color_set, color AS last_color, 1 AS set_size FROM offered
    UNION ALL
    SELECT id, color_set || ',' || color, color, set_size + 1
    FROM held JOIN offered USING (id) WHERE color > last_color AND set_size < 4
    QUALIFY count(*) OVER (PARTITION BY color_set, color) >= (SELECT least_n FROM bar))
SELECT color_set, set_size, count(*) AS n FROM held WHERE set_size > 1 GROUP BY ALL
"""
