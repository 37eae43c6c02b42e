"""Jobs that apply the feed to stored tables and report the changes."""

from pyspark.sql import DataFrame, SparkSession

from shelfscope.cluster import new_run_dir
from shelfscope.jobs import shared_sql as sql
from shelfscope.operators.folds import explode_pairs
from shelfscope.plans import feed
from shelfscope.plans.cleaning import read_items
from shelfscope.plans.requests import COLOR, filter_requests_by_route
from shelfscope.sources.keyed_table import KeyedTable
from shelfscope.sources.layouts import KeyRangeLayout
from shelfscope.sources.tables import read_table
from shelfscope.stores.catalog import Catalog, UpsertCatalog, label_changes
from shelfscope.stores.store import CatalogStore


def _load_store(
    spark: SparkSession, data_dir: str, output_dir: str | None, *result_tables: str
) -> CatalogStore:
    store = CatalogStore(
        spark, output_dir or new_run_dir(spark, "store"), result_tables
    )
    store.load(read_table(spark, data_dir, "catalog_rows"))
    return store


def merge_feed_into_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the catalog, merge the feed with full-reload semantics, and label each change.

    Returns one row per product present before or after the merge, labeled inserted, updated,
    deleted or unchanged. A product is deleted when an incomplete row becomes its first row.
    """
    catalog = Catalog(spark, output_dir or new_run_dir(spark, "catalog"))
    catalog.load(read_table(spark, data_dir, "catalog_rows"))
    base_version = catalog.table.version
    before_df = catalog.items()
    catalog.merge(read_table(spark, data_dir, "catalog_feed"))
    return label_changes(before_df, catalog.changes_since(base_version))


MERGE_FEED_INTO_CATALOG_SQL = f"""
SELECT id, coalesce(later.brand, earlier.brand) AS brand,
    coalesce(later.colors, earlier.colors) AS colors,
    coalesce(later.date_added, earlier.date_added) AS date_added,
    CASE WHEN earlier.brand IS NULL THEN 'inserted' WHEN later.brand IS NULL THEN 'deleted'
         WHEN (earlier.brand, earlier.colors, earlier.date_added)
             = (later.brand, later.colors, later.date_added) THEN 'unchanged'
         ELSE 'updated' END AS change
FROM {sql.ITEMS} earlier FULL JOIN {sql.MERGED_ITEMS} later USING (id)
"""


def upsert_item_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the catalog, then upsert the latest complete feed message for each product.

    Use this instead of a merge when the feed contains corrections rather than additional raw
    rows. Nothing is deleted.
    """
    catalog = UpsertCatalog(spark, output_dir or new_run_dir(spark, "corrected"))
    catalog.load(read_items(spark, data_dir))
    catalog.correct(read_table(spark, data_dir, "catalog_feed"))
    return catalog.items()


UPSERT_ITEM_CORRECTIONS_SQL = f"""
SELECT id, brand, colors, date_added, message_id
FROM (FROM {sql.ITEMS} UNION ALL BY NAME FROM catalog_feed WHERE COLUMNS(*) IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY received_at DESC NULLS LAST, message_id DESC) = 1
"""


def refresh_recent_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize the latest item per day, merge the feed, and return the old and new items.

    Returns one row per day with items before or after the merge. A day left without items has
    only ``old_id`` set.
    """
    store = _load_store(spark, data_dir, output_dir, "recent")
    before_df = store.recent.read().selectExpr("day", "id AS old_id")
    store.merge(read_table(spark, data_dir, "catalog_feed"))
    return before_df.join(store.recent.read(), "day", "full").drop("date_added")


REFRESH_RECENT_ITEMS_SQL = f"""
SELECT day, earlier.id AS old_id, later.id, later.brand, later.colors
FROM {sql.recent(sql.ITEMS)} earlier FULL JOIN {sql.recent(sql.MERGED_ITEMS)} later USING (day)
"""


def refresh_brand_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize the brand counts, merge the feed, and return the counts that changed.

    Counts can decrease as well as increase, because a late-arriving row may move or delete a
    product.
    """
    store = _load_store(spark, data_dir, output_dir, "count")
    before_df = explode_pairs(store.counts.read()).selectExpr(
        "day", "brand", "n AS old_n"
    )
    store.merge(read_table(spark, data_dir, "catalog_feed"))
    after_df = explode_pairs(store.counts.read()).selectExpr(
        "day", "brand", "n AS new_n"
    )
    return (
        before_df.join(after_df, ["day", "brand"], "full")
        .fillna(0)
        .filter("old_n <> new_n")
    )


REFRESH_BRAND_COUNTS_SQL = f"""
SELECT day, brand, coalesce(earlier.n, 0) AS old_n, coalesce(later.n, 0) AS new_n
FROM {sql.brand_counts(sql.ITEMS)} earlier
FULL JOIN {sql.brand_counts(sql.MERGED_ITEMS)} later USING (day, brand)
WHERE old_n <> new_n
"""


def refresh_color_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cache results for the requested colors, then refresh the entries the feed invalidates.

    Returns one row per cached color, with its ids before and after the merge. Without the refresh,
    the cache would keep serving stale results.
    """
    store = _load_store(spark, data_dir, output_dir)
    requests_df = filter_requests_by_route(
        read_table(spark, data_dir, "lookup_requests"), COLOR, "color"
    )
    store.color_cache.fill(requests_df, store.catalog)
    before_df = store.color_cache.read().selectExpr("color", "items AS old_items")
    store.merge(read_table(spark, data_dir, "catalog_feed"))
    return before_df.join(store.color_cache.read(), "color").selectExpr(
        "color",
        "old_items <> items AS stale",
        "old_items.id AS old_ids",
        "items.id AS new_ids",
    )


def _color_results_sql(items: str) -> str:
    return f"""(
        SELECT color, list(id ORDER BY pos) AS ids,
            list((id, brand, colors, date_added) ORDER BY pos) AS result
        FROM {sql.latest_ten_per_color(sql.entries(items))} GROUP BY color)"""


REFRESH_COLOR_RESULTS_SQL = f"""
SELECT color, earlier.result IS DISTINCT FROM later.result AS stale,
    coalesce(earlier.ids, []) AS old_ids, coalesce(later.ids, []) AS new_ids
FROM {sql.REQUESTED_COLORS}
LEFT JOIN {_color_results_sql(sql.ITEMS)} earlier USING (color)
LEFT JOIN {_color_results_sql(sql.MERGED_ITEMS)} later USING (color)
"""


def rebuild_stores_on_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build all result tables, rebuild them from the feed alone, and compare the two versions.

    Returns one row per table and key, with its entry count and first entry before and after the
    rebuild. Keys missing from the new catalog are removed from the tables.
    """
    store = _load_store(spark, data_dir, output_dir, "recent", "count", "color")
    before_df = _summarize_store_keys(store).toDF(
        "store", "store_key", "old_size", "old_first"
    )
    store.load(read_table(spark, data_dir, "catalog_feed"))
    after_df = _summarize_store_keys(store).toDF(
        "store", "store_key", "new_size", "new_first"
    )
    return before_df.join(after_df, ["store", "store_key"], "full").select(
        "store", "store_key", "old_size", "new_size", "old_first", "new_first"
    )


def _summarize_store_keys(store: CatalogStore) -> DataFrame:
    """Return the entry count and first entry for each key in the three result tables."""
    return (
        store.recent.read()
        .selectExpr("'recent'", "day", "1L", "id")
        .union(
            store.counts.read().selectExpr(
                "'count'", "day", "size(pairs)", "pairs[0].brand"
            )
        )
        .union(
            store.colors.read().selectExpr(
                "'color'", "color", "size(items)", "items[0].id"
            )
        )
    )


def _store_key_summary_sql(items: str) -> str:
    return f"""(
        SELECT 'recent' AS store, day AS store_key, 1 AS size, id AS head FROM {sql.recent(items)}
        UNION ALL
        SELECT 'count', day, count(*), arg_min(brand, pos) FROM {sql.brand_counts(items)} GROUP BY 2
        UNION ALL
        SELECT 'color', color, count(*), arg_min(id, pos)
        FROM {sql.latest_ten_per_color(sql.entries(items))} GROUP BY 2)"""


REBUILD_STORES_ON_RESTART_SQL = f"""
SELECT store, store_key, earlier.size AS old_size, later.size AS new_size,
    earlier.head AS old_first, later.head AS new_first
FROM {_store_key_summary_sql(sql.ITEMS)} earlier
FULL JOIN {_store_key_summary_sql(sql.FEED_ITEMS)} later USING (store, store_key)
"""


def item_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store every product version in the feed with its validity interval (SCD Type 2).

    Versions are numbered from 1 per product, and the current version has a null ``valid_to``.
    """
    history_df = feed.build_item_history(read_table(spark, data_dir, "catalog_feed"))
    layout = KeyRangeLayout(("version",))
    table = KeyedTable(
        spark, output_dir or new_run_dir(spark, "history"), "id", layout=layout
    )
    table.replace(history_df)
    return table.read()


ITEM_HISTORY_SQL = """
WITH openers AS (
    SELECT * FROM (SELECT DISTINCT * FROM catalog_feed WHERE id IS NOT NULL)
    QUALIFY (brand, colors, date_added) IS DISTINCT FROM
        lag((brand, colors, date_added)) OVER (PARTITION BY id ORDER BY received_at, message_id))
SELECT id, row_number() OVER arrival AS version, brand, colors, date_added,
    received_at AS valid_from, lead(received_at) OVER arrival AS valid_to
FROM openers WINDOW arrival AS (PARTITION BY id ORDER BY received_at, message_id)
"""
