"""Restore a store's result tables from dumps of a key-value serving store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, desc, struct, transform

from shelfscope.cluster import run_concurrently
from shelfscope.functions.times import parse_time
from shelfscope.functions.tokens import SEPARATOR
from shelfscope.operators.ranking import dedupe_by_key
from shelfscope.sources import key_value
from shelfscope.sources.keyed_table import KeyedTable
from shelfscope.stores.serving import StoredResults


def restore_results(dumps: DataFrame, store_folder: str) -> DataFrame:
    """Overwrite the three result tables with each key's latest valid entry by ``snapshot_id``.

    ``StoredResults`` with ``ignore_case`` can then serve from the folder without a catalog.
    Corrupt entries are skipped, and empty results are kept. Returns the restored contents in the
    format of ``key_value.flatten_results``. The restore is idempotent.
    """
    spark = dumps.sparkSession
    results = StoredResults(spark, store_folder, ignore_case=True)
    recent, counts, colors = tables = [
        KeyedTable(spark, table.path, table.key, f"{table.schema}, snapshot_id bigint")
        for table in (results.recent, results.counts, results.colors)
    ]
    entries_by_table = {
        recent: key_value.read_valid_recent_entries(dumps),
        counts: key_value.read_valid_count_entries(dumps),
        colors: _with_items(key_value.read_valid_color_entries(dumps)),
    }

    def restore_table(table: KeyedTable) -> None:
        table.replace(
            dedupe_by_key(entries_by_table[table], [table.key], [desc("snapshot_id")])
        )

    run_concurrently(spark, restore_table, tables)
    # The payload preserves each list as dumped, even if its tokens contain commas or are null.
    items = key_value.explode_color_payloads(colors.read().drop("items"))
    return key_value.flatten_results(recent.read(), counts.read(), items, "snapshot_id")


def _with_items(entries: DataFrame) -> DataFrame:
    """Convert each color's parsed ``documents`` to the ``items`` column of a color table."""
    items = transform(
        "documents",
        lambda document: struct(
            document["id"].alias("id"),
            document["brand"].alias("brand"),
            array_join(document["colors"], SEPARATOR).alias("colors"),
            parse_time(document["dateAdded"], millis=True).alias("date_added"),
        ),
    )
    return entries.withColumn("items", items).drop("documents")
