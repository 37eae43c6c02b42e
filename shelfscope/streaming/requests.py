"""Serve a stream of color requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce
from pyspark.sql.streaming import StreamingQuery

from shelfscope.operators.joins import Lookup
from shelfscope.plans.requests import COLOR, filter_requests_by_route
from shelfscope.sources.keyed_table import KeyedTable
from shelfscope.stores.store import CatalogStore
from shelfscope.streaming.once import write_exactly_once


def answer_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the response log that ``answer_color_requests`` appends to."""
    schema = "request_id bigint, color string, item_ids array<string>"
    return KeyedTable(spark, path, "request_id", schema)


def answer_color_requests(
    requests: DataFrame,
    store: CatalogStore,
    response_table: KeyedTable,
    interval: str | None = None,
) -> StreamingQuery:
    """Write exactly one response per request, with the ``item_ids`` of the color's latest items.

    Each color is computed and cached on first request. Its entries come from the store's color
    index, so a batch with new or mistyped colors does not scan the catalog.
    """

    def write_responses(batch_df: DataFrame, stamp: int) -> None:
        store.color_cache.fill(batch_df, store.catalog, stamp, store.color_index)
        store.drop_own_superseded()
        cached = store.color_cache.read().selectExpr("color", "items.id AS item_ids")
        matched = cached.join(batch_df.select("color").distinct(), "color", "left_semi")
        responses = Lookup(matched, "color").attach(batch_df.hint("rebalance"), "left")
        responses = responses.withColumn("item_ids", coalesce("item_ids", array()))
        response_table.append(responses, stamp)

    return write_exactly_once(
        filter_requests_by_route(requests, COLOR, "color"),
        response_table,
        write_responses,
        interval,
    )
