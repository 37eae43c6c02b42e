"""Jobs that rank items by date added, overall and per day."""

from pyspark.sql import DataFrame, SparkSession

from shelfscope.cluster import new_run_dir
from shelfscope.functions import times
from shelfscope.jobs import shared_sql as sql
from shelfscope.operators import ranking
from shelfscope.plans import recent
from shelfscope.plans.cleaning import ITEM_COLUMNS, read_items
from shelfscope.stores.results import RecentTable


def recent_item_per_day(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store the latest item added on each day.

    Returns the stored rows, one per day with additions. Ties on ``date_added`` are broken by the
    smallest id; use ``top_with_ties`` to get all tied items.
    """
    table = RecentTable(spark, folder or new_run_dir(spark, "recent"))
    table.rebuild(read_items(spark, data_dir))
    return table.read().drop("date_added")


RECENT_ITEM_PER_DAY_SQL = f"SELECT * FROM {sql.recent(sql.ITEMS)}"


def recent_item_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest item as of each calendar day, forward-filling days without additions.

    ``age_days`` is the number of days since that item was added.
    """
    return recent.recent_item_as_of(
        recent.recent_item_per_day(read_items(spark, data_dir))
    )


RECENT_ITEM_AS_OF_SQL = f"""
WITH newest AS (SELECT day::DATE AS since, * FROM {sql.recent(sql.ITEMS)}),
calendar AS (
    SELECT unnest(generate_series(min(since), max(since), INTERVAL 1 DAY))::DATE AS date
    FROM newest)
SELECT strftime(date, '%Y-%m-%d') AS day, id, brand, colors, date - since AS age_days
FROM calendar ASOF JOIN newest ON date >= since
"""


def day_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the ``day`` key under which each item's results are stored."""
    return read_items(spark, data_dir).select(
        times.day_key("date_added").alias("day"), "*"
    )


DAY_KEY_SQL = f"SELECT {sql.DAY} AS day, * FROM {sql.ITEMS}"


def rank_in_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every item within its day, newest first; tied items share a rank."""
    items = day_key(spark, data_dir).select("id", "day", "date_added")
    return ranking.rank_in_group(items, ["day"], "date_added").withColumnRenamed(
        "rank", "day_rank"
    )


RANK_IN_GROUP_SQL = f"""
SELECT id, day, date_added, rank() OVER (PARTITION BY day ORDER BY date_added DESC) AS day_rank
FROM ({DAY_KEY_SQL})
"""


def top_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest items for each day, including ties."""
    items = day_key(spark, data_dir)
    return ranking.top_with_ties(items, ["day"], "date_added").select(
        "day", *ITEM_COLUMNS
    )


TOP_WITH_TIES_SQL = f"""
SELECT * FROM ({DAY_KEY_SQL}) QUALIFY date_added = max(date_added) OVER (PARTITION BY day)
"""


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned catalog sorted newest first, with each item's position."""
    return ranking.sort_rows(read_items(spark, data_dir), recent.newest_first())


SORT_ROWS_SQL = f"""
SELECT row_number() OVER (ORDER BY date_added DESC, id) AS pos, * FROM {sql.ITEMS} ORDER BY pos
"""


def top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` latest items in the catalog."""
    latest_items = ranking.top_k(read_items(spark, data_dir), recent.newest_first(), k)
    return latest_items.select("pos", *ITEM_COLUMNS)


TOP_K_SQL = f"{SORT_ROWS_SQL} LIMIT 10"
