"""Queries for the latest item added on each day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    date_sub,
    datediff,
    desc,
    explode,
    lead,
    lit,
    sequence,
    struct,
)

from shelfscope.functions.times import age, date_of, day_key
from shelfscope.functions.tokens import split_tokens
from shelfscope.operators.joins import Lookup


def newest_first() -> list[Column]:
    """Return the sort order for all latest-item queries: newest first, with ties broken by id."""
    return [desc("date_added"), asc("id")]


def newest_first_key(*extra_cols: str) -> Column:
    """Build a struct sort key whose ascending order matches ``newest_first``.

    The struct includes ``id``, ``date_added`` and ``extra_cols``.
    """
    return struct(age("date_added").alias("age"), "id", "date_added", *extra_cols)


def recent_item_per_day(items: DataFrame) -> DataFrame:
    """Return the latest item for each ``day``."""
    latest = items.groupBy(date_of("date_added").alias("date")).agg(
        F.min(newest_first_key("brand", "colors")).alias("item")
    )
    return latest.select(
        day_key("date").alias("day"),
        "item.id",
        "item.brand",
        "item.colors",
        "item.date_added",
    )


def recent_item_on(recent_items: DataFrame, day: str) -> DataFrame:
    """Look up a day in ``recent_item_per_day`` output. Unknown or malformed days return no rows."""
    return (
        _select_answer_columns(recent_items).filter(col("day") == lit(day)).drop("day")
    )


def recent_items_for(recent_items: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute ``recent_item_on`` for each row of ``requests`` by joining on ``day``."""
    joined = Lookup(_select_answer_columns(recent_items), "day").attach(requests)
    return joined.select(*requests.columns, "id", "brand", "colors")


def recent_item_as_of(recent_items: DataFrame) -> DataFrame:
    """Forward-fill ``recent_item_per_day`` over days with no new items, adding ``age_days``."""
    dated = recent_items.withColumn("since", date_of("date_added"))
    # An unpartitioned window is safe: the input has one row per day regardless of catalog size.
    end_date = coalesce(
        date_sub(lead("since").over(Window.orderBy("since")), 1), "since"
    )
    intervals = dated.withColumn("until", end_date)
    days = intervals.withColumn("date", explode(sequence("since", "until")))
    age_days = datediff("date", "since").cast("long")
    return days.select(
        day_key("date").alias("day"),
        "id",
        "brand",
        "colors",
        age_days.alias("age_days"),
    )


def _select_answer_columns(recent_items: DataFrame) -> DataFrame:
    return recent_items.select(
        "day", "id", "brand", split_tokens("colors").alias("colors")
    )
