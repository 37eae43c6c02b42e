"""Jobs for keyed tables and for exporting and restoring key-value serving store entries."""

from pyspark.sql import DataFrame, SparkSession

from shelfscope.cluster import checkpoint, new_run_dir
from shelfscope.functions.times import day_key
from shelfscope.jobs import shared_sql as sql
from shelfscope.plans.brands import brand_counts_per_day
from shelfscope.plans.cleaning import read_items
from shelfscope.plans.colors import (
    collect_results,
    explode_colors,
    get_latest_entries,
    with_payload,
)
from shelfscope.plans.recent import recent_item_per_day
from shelfscope.sources import key_value
from shelfscope.sources.keyed_table import KeyedTable
from shelfscope.sources.layouts import KeyRangeLayout
from shelfscope.sources.tables import ITEM_SCHEMA, read_table
from shelfscope.stores.payloads import add_json_payloads
from shelfscope.stores.restoring import restore_results
from shelfscope.stores.store import CatalogStore


def _write_items_by_day(
    spark: SparkSession, data_dir: str, folder: str | None
) -> KeyedTable:
    folder = folder or new_run_dir(spark, "days")
    table = KeyedTable(
        spark, folder, "day", f"day string, {ITEM_SCHEMA}", KeyRangeLayout(("id",))
    )
    table.replace(read_items(spark, data_dir).withColumn("day", day_key("date_added")))
    return table


def keyed_table_write(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all items to a table keyed by day, overwriting any existing table."""
    return _write_items_by_day(spark, data_dir, folder).read()


KEYED_TABLE_WRITE_SQL = f"SELECT {sql.DAY} AS day, * FROM {sql.ITEMS}"


def keyed_table_lookup(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    day: str = "2024-01-15",
) -> DataFrame:
    """Write all items to a table keyed by day, then look up the items added on ``day``."""
    return _write_items_by_day(spark, data_dir, folder).lookup(day)


KEYED_TABLE_LOOKUP_SQL = f"{KEYED_TABLE_WRITE_SQL} WHERE day = '2024-01-15'"


def json_payload_store(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store each product's raw rows as one JSON array, then insert new products from the feed.

    Existing products are never updated. ``origin`` records each product's source table.
    """
    schema = "id string, origin string, payload string"
    table = KeyedTable(spark, folder or new_run_dir(spark, "payloads"), "id", schema)
    for origin in ("catalog_rows", "catalog_feed"):
        rows = read_table(spark, data_dir, origin).filter("id IS NOT NULL")
        rows = rows.withColumnRenamed("date_added", "dateAdded")
        add_json_payloads(
            table, rows, ["brand", "colors", "dateAdded"], ["dateAdded"], origin
        )
    return table.read()


JSON_PAYLOAD_STORE_SQL = f"""
WITH supplied AS (
    SELECT id, 'catalog_rows' AS origin, brand, colors, date_added FROM catalog_rows
    UNION
    SELECT id, 'catalog_feed', brand, colors, date_added
    FROM catalog_feed ANTI JOIN catalog_rows USING (id))
SELECT id, origin,
    '[' || string_agg(
        json_merge_patch(
            '{{}}', json_object('brand', brand, 'colors', colors, 'dateAdded', {sql.JSON_TIME})),
        ',' ORDER BY date_added, brand, colors) || ']' AS payload
FROM supplied WHERE id IS NOT NULL GROUP BY id, origin
"""


def export_key_value_entries(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export all results as serving store entries, overwriting any previous export.

    See ``sources.key_value`` for the key, field and payload formats.
    """
    items = checkpoint(read_items(spark, data_dir))
    # The serving store's color keys are lowercase, so matching must be case-insensitive.
    colors = with_payload(
        collect_results(get_latest_entries(explode_colors(items, ignore_case=True)))
    )
    entries = key_value.to_key_value_entries(
        recent_item_per_day(items), brand_counts_per_day(items), colors
    )
    return key_value.export_entries(entries, folder or new_run_dir(spark, "export"))


def _entries_sql(items: str) -> str:
    lowercase_entries = sql.entries("items", "string_split(lower(colors), ',')")
    return f"""(
        WITH items AS {items}
        SELECT 'recent:' || day AS store_key, unnest(['id', 'brand', 'colors']) AS field_name,
            unnest([id, brand, colors]) AS payload
        FROM {sql.recent("items")}
        UNION ALL
        SELECT 'count:' || day, 'brandCount', {sql.PAIRS_JSON}
        FROM {sql.brand_counts("items")} GROUP BY day
        UNION ALL
        SELECT 'color:' || color, '', {sql.DOCUMENT_ARRAY}
        FROM {sql.latest_ten_per_color(lowercase_entries)} GROUP BY color)"""


EXPORT_KEY_VALUE_ENTRIES_SQL = f"SELECT * FROM {_entries_sql(sql.ITEMS)}"


def export_changed_entries(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export only the entries that a serving store must set or delete to sync with the feed."""
    store = CatalogStore(
        spark, folder or new_run_dir(spark, "store"), (), ignore_case=True
    )
    store.load(read_table(spark, data_dir, "catalog_rows"))
    previous_entries = store.entries()
    store.merge(read_table(spark, data_dir, "catalog_feed"))
    changes = key_value.changed_entries(previous_entries, store.entries())
    return key_value.export_entries(changes, f"{store.folder}/changed_entries")


EXPORT_CHANGED_ENTRIES_SQL = f"""
SELECT store_key, field_name, later.payload, if(later.payload IS NULL, 'delete', 'set') AS action
FROM {_entries_sql(sql.ITEMS)} earlier
FULL JOIN {_entries_sql(sql.MERGED_ITEMS)} later USING (store_key, field_name)
WHERE earlier.payload IS DISTINCT FROM later.payload
"""


def read_recent_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the recent-item fields in key-value dumps into records."""
    return key_value.read_recent_entries(read_table(spark, data_dir, "store_entries"))


READ_RECENT_ENTRIES_SQL = """
SELECT snapshot_id, substr(store_key, 8) AS day,
    max(payload) FILTER (field_name = 'id') AS id,
    max(payload) FILTER (field_name = 'brand') AS brand,
    string_split(max(payload) FILTER (field_name = 'colors'), ',') AS colors
FROM store_entries WHERE starts_with(store_key, 'recent:') GROUP BY ALL
"""


def read_color_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the cached colors in key-value dumps into rows, flagging empty and invalid payloads."""
    return key_value.read_color_entries(read_table(spark, data_dir, "store_entries"))


READ_COLOR_ENTRIES_SQL = f"""
WITH cached AS (
    SELECT snapshot_id, substr(store_key, 7) AS color, {sql.valid_json("payload")} AS valid,
        CASE WHEN json_type(valid) IS DISTINCT FROM 'ARRAY' THEN 'invalid'
             WHEN json_array_length(valid) = 0 THEN 'empty'
             WHEN list_distinct(json_type(valid, '$[*]')) = ['OBJECT'] THEN 'item'
             ELSE 'invalid' END AS status,
        if(status = 'item', json_extract(valid, '$[*]'), [NULL]) AS items
    FROM store_entries WHERE starts_with(store_key, 'color:') AND field_name = ''),
listed AS (SELECT *, generate_subscripts(items, 1) AS place, unnest(items) AS item FROM cached)
SELECT snapshot_id, color, if(status = 'item', place, 0) AS pos, status, {sql.ITEM_MEMBERS}
FROM listed
"""

_COUNT_PAYLOADS = """(
    SELECT snapshot_id, substr(store_key, 7) AS day, payload
    FROM store_entries WHERE starts_with(store_key, 'count:') AND field_name = 'brandCount')"""


def pairs_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the JSON brand counts in key-value dumps into ordered (brand, count) pairs."""
    return key_value.read_json_counts(read_table(spark, data_dir, "store_entries"))


PAIRS_FROM_JSON_SQL = f"""
WITH parsed AS (
    SELECT *, json_extract({sql.valid_json("payload")}, '$[*]') AS pairs
    FROM {_COUNT_PAYLOADS} WHERE starts_with(payload, '[')),
listed AS (SELECT *, generate_subscripts(pairs, 1) AS pos, unnest(pairs) AS pair FROM parsed)
SELECT snapshot_id, day, pos, pair ->> 0 AS brand, try_cast(pair ->> 1 AS BIGINT) AS n
FROM listed
QUALIFY bool_and(
    json_type(pair, '$[*]') IN (['VARCHAR', 'BIGINT'], ['VARCHAR', 'UBIGINT']) AND n IS NOT NULL
) OVER (PARTITION BY snapshot_id, day)
"""


def pairs_from_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse pipe-delimited brand counts in key-value dumps into ordered (brand, count) pairs."""
    return key_value.read_delimited_counts(read_table(spark, data_dir, "store_entries"))


PAIRS_FROM_DELIMITED_SQL = f"""
WITH parsed AS (
    SELECT *, string_split(payload, '|') AS pieces
    FROM {_COUNT_PAYLOADS} WHERE payload <> '' AND NOT starts_with(payload, '[')),
listed AS (SELECT *, generate_subscripts(pieces, 1) AS pos, unnest(pieces) AS piece FROM parsed)
SELECT snapshot_id, day, pos, regexp_replace(piece, ':[0-9]{{1,18}}$', '') AS brand,
    try_cast(regexp_extract(piece, ':([0-9]{{1,18}})$', 1) AS BIGINT) AS n
FROM listed
"""


def damaged_store_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys in key-value dumps that cannot be fully restored, with the reason for each."""
    return key_value.find_corrupt_keys(read_table(spark, data_dir, "store_entries"))


DAMAGED_STORE_KEYS_SQL = f"""
WITH unreadable AS (
    SELECT snapshot_id, 'color:' || color FROM ({READ_COLOR_ENTRIES_SQL}) WHERE status = 'invalid'
    UNION
    SELECT snapshot_id, 'count:' || day FROM ({PAIRS_FROM_DELIMITED_SQL}) WHERE n IS NULL
    UNION
    SELECT snapshot_id, 'count:' || day
    FROM {_COUNT_PAYLOADS} ANTI JOIN ({PAIRS_FROM_JSON_SQL}) USING (snapshot_id, day)
    WHERE (starts_with(payload, '[') OR payload = '')
        AND json_array_length({sql.valid_json("payload")}) IS DISTINCT FROM 0),
keys AS (
    SELECT snapshot_id, store_key, list(field_name) AS fields,
        CASE regexp_extract(store_key, '^[a-z]+:') WHEN 'recent:' THEN ['id', 'brand', 'colors']
            WHEN 'count:' THEN ['brandCount'] WHEN 'color:' THEN [''] END AS expected
    FROM store_entries GROUP BY snapshot_id, store_key),
faults AS (
    SELECT snapshot_id, store_key,
        CASE WHEN expected IS NULL THEN 'unknown_key'
             WHEN NOT list_has_all(fields, expected) THEN 'missing_field'
             WHEN (snapshot_id, store_key) IN (FROM unreadable) THEN 'bad_payload' END AS fault
    FROM keys)
SELECT * FROM faults WHERE fault IS NOT NULL
"""


def restore_stores_from_dumps(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Restore the three result tables from key-value dumps, using each key's latest valid snapshot.

    Returns one row per restored item or pair, with its source snapshot.
    """
    dumps = read_table(spark, data_dir, "store_entries")
    return restore_results(dumps, folder or new_run_dir(spark, "store"))


RESTORE_STORES_FROM_DUMPS_SQL = f"""
WITH latest AS (
    SELECT store_key, max(snapshot_id) AS snapshot_id
    FROM store_entries ANTI JOIN ({DAMAGED_STORE_KEYS_SQL}) USING (snapshot_id, store_key)
    GROUP BY store_key),
listed AS (
    SELECT 'recent:' || day AS store_key, 1 AS pos, * FROM ({READ_RECENT_ENTRIES_SQL})
    UNION ALL BY NAME SELECT 'count:' || day AS store_key, * FROM ({PAIRS_FROM_JSON_SQL})
    UNION ALL BY NAME SELECT 'count:' || day AS store_key, * FROM ({PAIRS_FROM_DELIMITED_SQL})
    UNION ALL BY NAME SELECT 'color:' || color AS store_key, * FROM ({READ_COLOR_ENTRIES_SQL}))
SELECT store_key, snapshot_id, coalesce(pos, 0) AS pos, id, brand, colors, date_added, n
FROM latest LEFT JOIN listed USING (store_key, snapshot_id)
"""
