"""Persistent storage for the cleaned catalog, with two strategies for late-arriving rows."""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct

from shelfscope.functions.columns import nulls_last_key
from shelfscope.functions.times import day_key
from shelfscope.operators.joins import Lookup
from shelfscope.operators.rows import drop_null_rows
from shelfscope.plans.cleaning import ITEM_COLUMNS, DEDUP_ORDER, deduplicate_by_id
from shelfscope.plans.feed import ARRIVAL_ORDER, latest_complete_messages
from shelfscope.sources.keyed_table import KeyedTable
from shelfscope.sources.layouts import HashBucketLayout
from shelfscope.sources.tables import ITEM_SCHEMA

_REPLACED_SCHEMA = (
    "replaced struct<date_added timestamp_ntz, brand string, colors string>"
)


class Changes(NamedTuple):
    """Items removed and added since an earlier catalog version. Updated items appear in both."""

    removed: DataFrame
    added: DataFrame


class Catalog:
    """A cleaned catalog whose incremental merges give the same result as a full reload.

    To guarantee this, the table retains the first row of each id even if cleaning drops it: a
    later, complete row must not reintroduce the id. Merged rows store their previous values in
    ``replaced``, so the table's increments also serve as a change log. A ``day`` column is stored
    because Spark cannot push filters on ``timestamp_ntz`` down to Parquet pages.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{ITEM_SCHEMA}, day string, {_REPLACED_SCHEMA}"
        self.table = KeyedTable(spark, path, "id", schema, HashBucketLayout(("day",)))

    def items(self) -> DataFrame:
        """Return the current cleaned catalog."""
        return _select_complete_items(self.table.read())

    def items_on(self, days: Collection[str]) -> DataFrame:
        """Return the items added on ``days``, using predicate pushdown to skip other data."""
        return _select_complete_items(self.table.read().filter(col("day").isin(days)))

    def load(self, raw_df: DataFrame) -> None:
        """Overwrite the catalog with the cleaned rows of ``raw_df``."""
        self.table.replace(_with_day(deduplicate_by_id(raw_df)))

    def merge(self, raw_df: DataFrame) -> None:
        """Merge new raw rows, writing only the ids that change. Replaying a batch is a no-op."""
        if not self.table.version:
            self.load(raw_df)
            return
        sort_key = nulls_last_key(*DEDUP_ORDER)
        joined = _join_stored_values(deduplicate_by_id(raw_df), self.table, sort_key)
        upserts = joined.filter(isnull("stored") | (sort_key < col("stored")))
        replaced = struct(*(f"stored.{name}" for name in DEDUP_ORDER))
        self.table.upsert(
            _with_day(upserts.select(*ITEM_COLUMNS, replaced.alias("replaced")))
        )

    def changes_since(self, version: int) -> Changes | None:
        """Return the changes merged after ``version``, or None if there was a reload since."""
        increments = self.table.increments_since(version)
        if increments is None:
            return None
        preimages = increments.first.select("id", "replaced.*")
        return Changes(
            removed=_select_complete_items(preimages),
            added=_select_complete_items(increments.last),
        )


def label_changes(previous_items: DataFrame, changes: Changes) -> DataFrame:
    """Label every previous or current item with its ``change`` type. Deletes keep their old values.

    The changed rows are classified first, so the full catalog is joined only once.
    """
    item_struct = struct(*ITEM_COLUMNS)
    old_items = changes.removed.select("id", item_struct.alias("old"))
    joined = changes.added.select("id", item_struct.alias("new")).join(
        old_items, "id", "full"
    )
    change_expr = (
        "if(old IS NULL, 'inserted', if(new IS NULL, 'deleted', 'updated')) AS change"
    )
    labelled = joined.selectExpr("coalesce(new, old) AS item", change_expr).select(
        "item.*", "change"
    )
    unchanged = previous_items.join(changes.removed, "id", "left_anti")
    return unchanged.withColumn("change", lit("unchanged")).unionByName(labelled)


class UpsertCatalog:
    """A cleaned catalog that upserts the latest complete feed message for each product.

    Each row stores the arrival order of its source message, so an older message never overwrites
    a newer one, regardless of batching or processing order.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{ITEM_SCHEMA}, received_at timestamp_ntz, message_id bigint"
        self.table = KeyedTable(spark, path, "id", schema, HashBucketLayout())

    def items(self) -> DataFrame:
        """Return the items with the ``message_id`` of their last update (null if never updated)."""
        return self.table.read().drop("received_at")

    def load(self, items: DataFrame) -> None:
        """Overwrite the catalog with already cleaned ``items``."""
        self.table.replace(items.select(*ITEM_COLUMNS))

    def correct(self, feed: DataFrame) -> None:
        """Upsert the messages that are newer than the stored rows."""
        arrival_key = struct(*ARRIVAL_ORDER)
        joined = _join_stored_values(
            latest_complete_messages(feed), self.table, arrival_key
        )
        # Items from a full load have null arrival fields, which sort before those of any message.
        upserts = joined.filter(isnull("stored") | (arrival_key > col("stored")))
        self.table.upsert(upserts.drop("stored"))


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", day_key("date_added"))


def _select_complete_items(df: DataFrame) -> DataFrame:
    return drop_null_rows(df.select(*ITEM_COLUMNS), DEDUP_ORDER)


def _join_stored_values(
    incoming_df: DataFrame, table: KeyedTable, value: Column
) -> DataFrame:
    """Add a ``stored`` column with ``value`` from the matching table row, or null for new ids.

    Incoming ids must be unique. Only their buckets are read, and no shuffle of those buckets is
    needed as long as the ids are small enough to broadcast.
    """
    id_lookup = Lookup(incoming_df, "id")
    stored = table.read(id_lookup).select("id", value.alias("stored"))
    return id_lookup.rows.join(stored, "id", "left")
