"""Streaming queries over the catalog feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfscope.plans.feed import hourly_lateness
from shelfscope.sources.keyed_table import KeyedTable
from shelfscope.stores.store import CatalogStore
from shelfscope.streaming.once import write_exactly_once
from shelfscope.streaming.running import start

_LATENESS_COUNT_COLUMNS = ("messages", "undated", "late", "ahead")


def stream_feed_to_store(
    feed: DataFrame, store: CatalogStore, interval: str | None = None
) -> StreamingQuery:
    """Update a store's catalog and result tables from a stream of raw rows.

    A late row can replace an item, which promotes the next-ranked item for its day or color.
    Streaming aggregations do not support retractions, so the state is kept in the store and each
    micro-batch is merged into it. The merge is idempotent, so replays after a restart are safe.
    """

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        store.merge(batch_df)
        store.drop_own_superseded()

    writer = feed.writeStream.foreachBatch(merge_batch)
    return start(feed.sparkSession, writer, f"{store.folder}/_feed_progress", interval)


def lateness_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table for ``monitor_lateness``, keyed by hour."""
    count_fields = ", ".join(f"{name} bigint" for name in _LATENESS_COUNT_COLUMNS)
    schema = f"hour_start timestamp_ntz, {count_fields}, oldest_added timestamp_ntz"
    return KeyedTable(spark, path, "hour_start", schema)


def monitor_lateness(
    feed: DataFrame, table: KeyedTable, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``hourly_lateness`` metrics in a ``lateness_table``, counting each message once."""

    def upsert_metrics(messages: DataFrame, stamp: int) -> None:
        batch_metrics = hourly_lateness(messages)
        stored = table.read().join(batch_metrics, "hour_start", "left_semi")
        sums = (F.sum(name).alias(name) for name in _LATENESS_COUNT_COLUMNS)
        grouped = batch_metrics.unionByName(stored).groupBy("hour_start")
        table.upsert(
            grouped.agg(*sums, F.min("oldest_added").alias("oldest_added")), stamp
        )

    return write_exactly_once(
        feed.select("message_id", "received_at", "date_added"),
        table,
        upsert_metrics,
        interval,
    )
