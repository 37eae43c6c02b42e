"""Queries over the change feed: catalog rows received after a load, in arrival order.

A message has a ``message_id``, a ``received_at`` timestamp and the four item columns, any of which
may be null. A redelivered message appears as an exact duplicate row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    hour,
    isnull,
    make_dt_interval,
    struct,
)

from shelfscope.functions.times import date_of
from shelfscope.operators.as_of import min_as_of
from shelfscope.operators.ranking import dedupe_by_key
from shelfscope.operators.rows import drop_null_rows
from shelfscope.operators.slices import SlicedWindow, lead, position, lag
from shelfscope.plans.cleaning import ITEM_COLUMNS
from shelfscope.plans.colors import explode_colors
from shelfscope.plans.recent import newest_first_key
from shelfscope.plans.requests import COLOR

ARRIVAL_ORDER = ("received_at", "message_id")


def latest_complete_messages(feed: DataFrame) -> DataFrame:
    """Return the last received message with no null item columns for each id."""
    arrival_desc = [desc(name) for name in ARRIVAL_ORDER]
    latest = dedupe_by_key(drop_null_rows(feed, ITEM_COLUMNS), ["id"], arrival_desc)
    return latest.select(*ITEM_COLUMNS, *ARRIVAL_ORDER)


def build_item_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 product history with ``version``, ``valid_from`` and ``valid_to``.

    A message starts a new version only if its values differ from the previous message's, so
    redelivered messages never create one.
    """
    values = struct("brand", "colors", "date_added").alias("values")
    messages = feed.filter("id IS NOT NULL").select("id", *ARRIVAL_ORDER, values)
    window = SlicedWindow(messages, ["id"], ARRIVAL_ORDER, may_drop_copies=True)
    changes = window.compute(before=lag("values")).filter("NOT values <=> before")
    versions = window.compute(changes, version=position(), valid_to=lead("received_at"))
    return versions.selectExpr(
        "id", "version", "values.*", "received_at AS valid_from", "valid_to"
    )


def latest_color_item_as_of_request(requests: DataFrame, feed: DataFrame) -> DataFrame:
    """For each color request, return the latest matching item received as of the request time."""
    color_events = explode_colors(drop_null_rows(feed, ITEM_COLUMNS)).select(
        "color", col("received_at").alias("time"), newest_first_key().alias("item")
    )
    color_requests = requests.filter(col("route") == COLOR).selectExpr(
        "request_id", "argument AS color", "requested_at AS time"
    )
    joined = min_as_of(color_requests, color_events, "color", "time", "item")
    return joined.select("request_id", "item.id", "item.date_added")


def hourly_lateness(messages: DataFrame) -> DataFrame:
    """Count distinct ``messages`` and compute lateness metrics per arrival hour.

    ``late`` messages are dated on an earlier day, whose results are already stored; ``ahead``
    messages are dated after their arrival. The input must already be deduplicated.
    """
    midnight = date_of("received_at").cast("timestamp_ntz")
    hour_start = midnight + make_dt_interval(hours=hour("received_at"))
    return messages.groupBy(hour_start.alias("hour_start")).agg(
        count("*").alias("messages"),
        count_if(isnull("date_added")).alias("undated"),
        count_if(col("date_added") < midnight).alias("late"),
        count_if(col("date_added") > col("received_at")).alias("ahead"),
        F.min("date_added").alias("oldest_added"),
    )
