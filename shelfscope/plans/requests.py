"""Response generation and usage analytics for the request log.

A request has a ``request_id``, a ``requested_at`` timestamp, a ``route`` that identifies the query
type, and an ``argument``: the day or color as typed. A request may be logged more than once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    lit,
    lower,
    min_by,
    posexplode,
    struct,
    when,
)

from shelfscope.functions.columns import lookup_key
from shelfscope.functions.json_text import to_json
from shelfscope.functions.pairs import pairs_to_json
from shelfscope.functions.times import date_of, day_key
from shelfscope.functions.tokens import split_tokens
from shelfscope.sources.key_value import COLOR_PREFIX

RECENT, COUNT, COLOR = ROUTES = ("recent", "count", "color")


def filter_requests_by_route(
    requests: DataFrame, route: str, argument_name: str
) -> DataFrame:
    """Select the ``request_id`` and renamed argument for one route, keeping duplicates."""
    return requests.filter(col("route") == route).select(
        "request_id", col("argument").alias(argument_name)
    )


def count_distinct_requests(requests: DataFrame) -> DataFrame:
    """Count distinct ``requests`` per known ``route`` and ``argument``, treating null as empty."""
    valid_requests = requests.filter(col("route").isin(*ROUTES)).fillna(
        {"argument": ""}
    )
    return valid_requests.groupBy("route", "argument").agg(
        count_distinct("request_id").alias("requests")
    )


def count_requests_by_key(requests: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Count distinct ``requests`` per ``store_key`` for the known routes."""
    valid_requests = requests.filter(col("route").isin(*ROUTES)).fillna(
        {"argument": ""}
    )
    store_key = concat_ws(":", "route", _key(ignore_case)).alias("store_key")
    return valid_requests.groupBy(store_key).agg(
        count_distinct("request_id").alias("requests")
    )


def build_responses(
    requests: DataFrame,
    recent_results: DataFrame,
    count_results: DataFrame,
    color_results: DataFrame,
    ignore_case: bool = False,
) -> DataFrame:
    """Add the JSON ``body`` for each ``route`` and ``argument`` from the three result tables.

    Unmatched requests get ``{}`` on the single-item route and ``[]`` on the others.
    Set ``ignore_case`` if ``color_results`` has lowercase keys.
    """

    def select_responses(
        table: DataFrame, route: str, key_col: str, body: Column
    ) -> DataFrame:
        return table.select(lit(route), key_col, body).toDF("route", "_key", "body")

    item_json = to_json(struct("id", "brand", split_tokens("colors").alias("colors")))
    responses = (
        select_responses(recent_results, RECENT, "day", item_json)
        .union(select_responses(count_results, COUNT, "day", pairs_to_json("pairs")))
        .union(select_responses(color_results, COLOR, "color", col("payload")))
    )
    empty_body = when(col("route") == RECENT, "{}").otherwise("[]")
    keyed = requests.withColumn("_key", _key(ignore_case))
    joined = keyed.join(responses, ["route", "_key"], "left")
    return joined.select(*requests.columns, coalesce("body", empty_body).alias("body"))


def _key(ignore_case: bool) -> Column:
    """Normalize a request's argument to match the join key of its route's result table."""
    should_lowercase = (col("route") == COLOR) & lit(ignore_case)
    return when(should_lowercase, lower("argument")).otherwise(col("argument"))


def request_outcomes_per_day(requests: DataFrame, items: DataFrame) -> DataFrame:
    """Return ``requests``, ``answered`` and ``first_asked`` counts per ``day`` and ``route``."""
    daily = (
        requests.filter(col("route").isin(*ROUTES))
        .groupBy(date_of("requested_at").alias("date"), "route", "argument")
        .agg(count_distinct("request_id").alias("n"))
    )
    # Each (route, argument) pair has one first request; only its date matters, not its id.
    first_date = F.min("date").over(Window.partitionBy("route", "argument"))
    queries = daily.withColumns(
        {"first_date": first_date, "is_color": col("route") == COLOR}
    )

    day_then_colors = array_prepend(split_tokens("colors"), day_key("date_added"))
    catalog_keys = (
        items.select(posexplode(day_then_colors).alias("at", "argument"))
        .filter("argument <> ''")
        .selectExpr("at > 0 AS is_color", "argument", "true AS has_answer")
        .distinct()
    )
    return (
        queries.join(catalog_keys, ["is_color", "argument"], "left")
        .groupBy(day_key("date").alias("day"), "route")
        .agg(
            F.sum("n").alias("requests"),
            expr("sum(if(has_answer, n, 0))").alias("answered"),
            expr("count_if(argument <> '' AND date = first_date)").alias("first_asked"),
        )
    )


def color_key_collisions(requests: DataFrame) -> DataFrame:
    """Find lowercase cache keys shared by multiple requested spellings.

    A cache that matches colors case-sensitively but stores results under lowercase keys serves the
    response for the ``first_spelling`` to all the ``other_requests``.
    """
    spellings = (
        requests.filter((col("route") == COLOR) & (col("argument") != ""))
        .select("request_id", "requested_at", "argument")
        .distinct()
        .groupBy("argument")
        .agg(
            count("*").alias("n"),
            F.min(struct("requested_at", "request_id")).alias("asked"),
        )
    )
    store_key = lookup_key(COLOR_PREFIX, "argument", lower=True)
    key_stats = spellings.groupBy(store_key.alias("store_key")).agg(
        count("*").alias("spellings"),
        F.sum("n").alias("requests"),
        min_by(struct("argument", "n"), "asked").alias("first"),
    )
    return key_stats.filter("spellings > 1").selectExpr(
        "store_key",
        "spellings",
        "requests",
        "first.argument AS first_spelling",
        "requests - first.n AS other_requests",
    )
