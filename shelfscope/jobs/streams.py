"""Streaming jobs that process all available input and then stop.

When rerun with the same ``folder``, each job processes only files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfscope.cluster import new_run_dir
from shelfscope.jobs import shared_sql as sql
from shelfscope.operators.folds import explode_pairs
from shelfscope.plans.colors import explode_results
from shelfscope.sources.tables import read_table, stream_table
from shelfscope.stores.store import CatalogStore
from shelfscope.streaming.feed import (
    stream_feed_to_store,
    lateness_table,
    monitor_lateness,
)
from shelfscope.streaming.requests import answer_color_requests, answer_table


def _build_store_from_feed(
    spark: SparkSession, data_dir: str, folder: str | None, *result_names: str
) -> CatalogStore:
    store = CatalogStore(spark, folder or new_run_dir(spark, "store"), result_names)
    stream_feed_to_store(
        stream_table(spark, data_dir, "catalog_feed"), store
    ).awaitTermination()
    return store


def stream_clean_catalog(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally update the cleaned catalog from a raw feed with duplicate and late rows."""
    return _build_store_from_feed(spark, data_dir, folder).catalog.items()


STREAM_CLEAN_CATALOG_SQL = f"SELECT * FROM {sql.FEED_ITEMS}"


def stream_recent_item_per_day(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally update the latest item per day from the feed."""
    return (
        _build_store_from_feed(spark, data_dir, folder, "recent")
        .recent.read()
        .drop("date_added")
    )


STREAM_RECENT_ITEM_PER_DAY_SQL = f"SELECT * FROM {sql.recent(sql.FEED_ITEMS)}"


def stream_brand_counts_per_day(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally update daily brand counts from the feed, counting each product once."""
    return explode_pairs(
        _build_store_from_feed(spark, data_dir, folder, "count").counts.read()
    )


STREAM_BRAND_COUNTS_PER_DAY_SQL = f"SELECT * FROM {sql.brand_counts(sql.FEED_ITEMS)}"


def stream_latest_per_color(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally update the ten latest items per color from the feed."""
    return explode_results(
        _build_store_from_feed(spark, data_dir, folder, "color").colors.read()
    )


STREAM_LATEST_PER_COLOR_SQL = f"""
SELECT * REPLACE ({sql.TOKENS} AS colors) FROM {sql.latest_ten_per_color(sql.entries(sql.FEED_ITEMS))}
"""


def stream_color_requests(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Serve the stream of color requests from the loaded catalog, caching colors on demand.

    Returns one row per deduplicated request, with the ids of the color's ten latest items.
    """
    store = CatalogStore(spark, folder or new_run_dir(spark, "store"), results=())
    if not store.catalog.table.version:
        store.load(read_table(spark, data_dir, "catalog_rows"))
    response_table = answer_table(spark, f"{store.folder}/answers")
    requests = stream_table(spark, data_dir, "lookup_requests")
    answer_color_requests(requests, store, response_table).awaitTermination()
    return response_table.read()


STREAM_COLOR_REQUESTS_SQL = f"""
SELECT request_id, color, coalesce(ids, []) AS item_ids
FROM (SELECT DISTINCT request_id, argument AS color FROM lookup_requests WHERE route = 'color')
LEFT JOIN (
    SELECT color, list(id ORDER BY pos) AS ids
    FROM {sql.latest_ten_per_color(sql.entries(sql.ITEMS))} GROUP BY color) USING (color)
"""


def stream_feed_lateness(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Track hourly counts of all messages and of messages dated before their arrival day.

    These ``late`` messages change results that callers may already have seen.
    """
    table = lateness_table(spark, folder or new_run_dir(spark, "lateness"))
    monitor_lateness(
        stream_table(spark, data_dir, "catalog_feed"), table
    ).awaitTermination()
    return table.read()


STREAM_FEED_LATENESS_SQL = """
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS messages,
    count(*) - count(date_added) AS undated,
    count(*) FILTER (date_added::DATE < received_at::DATE) AS late,
    count(*) FILTER (date_added > received_at) AS ahead, min(date_added) AS oldest_added
FROM (SELECT DISTINCT * FROM catalog_feed) GROUP BY ALL
"""
