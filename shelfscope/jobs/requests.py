"""Jobs that serve logged requests from stored tables and report on request patterns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, lit, when

from shelfscope.cluster import checkpoint, new_run_dir
from shelfscope.functions import columns
from shelfscope.jobs import shared_sql as sql
from shelfscope.operators.folds import explode_pairs
from shelfscope.plans import color_statistics, feed, requests
from shelfscope.plans.cleaning import read_items
from shelfscope.plans.colors import explode_results
from shelfscope.plans.recent import recent_items_for
from shelfscope.plans.requests import (
    COLOR,
    COUNT,
    RECENT,
    ROUTES,
    filter_requests_by_route,
)
from shelfscope.sources.key_value import COLOR_PREFIX, COUNT_PREFIX, RECENT_PREFIX
from shelfscope.sources.tables import read_table
from shelfscope.stores.results import CountTable, RecentTable
from shelfscope.stores.serving import StoredResults
from shelfscope.stores.store import CatalogStore


def _read_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lookup_requests")


def recent_item_on(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Serve each request for a day's latest item from the stored table.

    Returns one row per matched request; requests for unknown or malformed days are dropped.
    """
    table = RecentTable(spark, folder or new_run_dir(spark, "recent"))
    table.rebuild(read_items(spark, data_dir))
    recent_item_requests = filter_requests_by_route(
        _read_request_log(spark, data_dir), RECENT, "day"
    ).distinct()
    return recent_items_for(table.read(), recent_item_requests)


RECENT_ITEM_ON_SQL = f"""
SELECT DISTINCT request_id, day, id, brand, {sql.TOKENS} AS colors
FROM lookup_requests JOIN {sql.recent(sql.ITEMS)} ON route = 'recent' AND argument = day
"""


def brand_counts_on(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Look up brand counts in the stored table for each distinct requested day.

    Returns one row per requested day and brand. ``requests`` is the request count for that day.
    """
    table = CountTable(spark, folder or new_run_dir(spark, "count"))
    table.rebuild(read_items(spark, data_dir))
    brand_count_requests = filter_requests_by_route(
        _read_request_log(spark, data_dir), COUNT, "day"
    )
    requested_days = brand_count_requests.groupBy("day").agg(
        count_distinct("request_id").alias("requests")
    )
    brand_counts = explode_pairs(table.read().join(requested_days, "day"))
    return brand_counts.select("day", "pos", "brand", "n", "requests")


BRAND_COUNTS_ON_SQL = f"""
SELECT day, pos, brand, n, requests
FROM {sql.brand_counts(sql.ITEMS)}
JOIN (
    SELECT argument AS day, count(DISTINCT request_id) AS requests
    FROM lookup_requests WHERE route = 'count' GROUP BY ALL) USING (day)
"""


def fill_color_results(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    second_run_from: str = "2024-07-15",
) -> DataFrame:
    """Populate the color cache in two runs, each computing only uncached colors.

    The log is split at ``second_run_from``. Returns the cache as one row per color and item, with
    the run that stored it; a color without items has one row with ``pos`` 0. Rerunning with the
    same ``folder`` reuses the existing catalog and leaves cached colors unchanged.
    """
    store = CatalogStore(spark, folder or new_run_dir(spark, "store"), results=())
    if not store.catalog.table.version:
        store.load(read_table(spark, data_dir, "catalog_rows"))
    in_first_run = col("requested_at") < lit(second_run_from).cast("timestamp_ntz")
    for run_id, run_filter in enumerate([in_first_run, ~in_first_run], start=1):
        color_requests = filter_requests_by_route(
            _read_request_log(spark, data_dir).filter(run_filter), COLOR, "color"
        )
        store.color_cache.fill(color_requests, store.catalog, run_id)
    return explode_results(store.color_cache.read(), "stored_by")


FILL_COLOR_RESULTS_SQL = f"""
WITH asked AS (
    SELECT argument AS color, if(min(requested_at) < '2024-07-15', 1, 2) AS stored_by
    FROM lookup_requests WHERE route = 'color' AND argument <> '' GROUP BY argument)
SELECT color, stored_by, coalesce(pos, 0) AS pos, id, brand, {sql.TOKENS} AS colors, date_added
FROM asked LEFT JOIN {sql.latest_ten_per_color(sql.entries(sql.ITEMS))} USING (color)
"""


def answer_requests(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build a store, then return the JSON response body for each distinct lookup in the log.

    Returns one row per route and argument, with its request count in ``requests``. Day lookups are
    served from precomputed tables, and color lookups from a read-through cache.
    """
    store = CatalogStore(spark, folder or new_run_dir(spark, "store"))
    store.load(read_table(spark, data_dir, "catalog_rows"))
    return store.answer(
        checkpoint(requests.count_distinct_requests(_read_request_log(spark, data_dir)))
    )


ANSWER_REQUESTS_SQL = f"""
WITH items AS {sql.ITEMS},
questions AS (
    SELECT route, coalesce(argument, '') AS argument, count(DISTINCT request_id) AS requests
    FROM lookup_requests WHERE route IN ('recent', 'count', 'color') GROUP BY 1, 2),
bodies (route, argument, body) AS (
    SELECT 'recent', day, json_object('id', id, 'brand', brand, 'colors', {sql.TOKENS})::TEXT
    FROM {sql.recent("items")}
    UNION ALL
    SELECT 'count', day, {sql.PAIRS_JSON} FROM {sql.brand_counts("items")} GROUP BY day
    UNION ALL
    SELECT 'color', color, {sql.DOCUMENT_ARRAY}
    FROM {sql.latest_ten_per_color(sql.entries("items"))} GROUP BY color)
SELECT route, argument, requests, coalesce(body, if(route = 'recent', '{{}}', '[]')) AS body
FROM questions LEFT JOIN bodies USING (route, argument)
"""


def answer_by_key_read(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Precompute all results, then serve requests by key lookup only, like a read-only server.

    Returns one typed row per requested key and stored entry, with the key's number of ``requests``.
    Color matching is case-insensitive, and a key without entries has one row with ``pos`` 0.
    """
    folder = folder or new_run_dir(spark, "store")
    store = CatalogStore(spark, folder, ROUTES, ignore_case=True)
    store.load(read_table(spark, data_dir, "catalog_rows"))
    return StoredResults(spark, folder, ignore_case=True).rows_for_requests(
        _read_request_log(spark, data_dir)
    )


ANSWER_BY_KEY_READ_SQL = f"""
WITH items AS {sql.ITEMS},
asked AS (
    SELECT concat(route, ':', if(route = 'color', lower(argument), argument)) AS store_key,
        count(DISTINCT request_id) AS requests
    FROM lookup_requests WHERE route IN ('recent', 'count', 'color') GROUP BY ALL),
stored AS (
    SELECT 'recent:' || day AS store_key, 1 AS pos, * FROM {sql.recent("items")}
    UNION ALL BY NAME SELECT 'count:' || day AS store_key, * FROM {sql.brand_counts("items")}
    UNION ALL BY NAME SELECT 'color:' || color AS store_key, *
    FROM {sql.latest_ten_per_color(sql.entries("items", "string_split(lower(colors), ',')"))})
SELECT store_key, requests, coalesce(pos, 0) AS pos, id, brand, {sql.TOKENS} AS colors, date_added,
    n
FROM asked LEFT JOIN stored USING (store_key)
"""


def lookup_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per serving store key to identify hot keys."""
    route = col("route")
    key = (
        when(route == RECENT, columns.lookup_key(RECENT_PREFIX, "argument"))
        .when(route == COUNT, columns.lookup_key(COUNT_PREFIX, "argument"))
        .when(route == COLOR, columns.lookup_key(COLOR_PREFIX, "argument", lower=True))
    )
    keyed_requests = (
        _read_request_log(spark, data_dir)
        .select("request_id", key.alias("store_key"))
        .dropna()
    )
    return keyed_requests.groupBy("store_key").agg(
        count_distinct("request_id").alias("requests")
    )


LOOKUP_KEY_SQL = """
SELECT route || ':' || if(route = 'color', lower(argument), argument) AS store_key,
    count(DISTINCT request_id) AS requests
FROM lookup_requests WHERE route IN ('recent', 'count', 'color') AND argument IS NOT NULL
GROUP BY ALL
"""


def request_outcomes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total requests, requests with results and first-time lookups per day and route.

    First-time lookups correspond to misses in a cache that never expires.
    """
    return requests.request_outcomes_per_day(
        _read_request_log(spark, data_dir), read_items(spark, data_dir)
    )


REQUEST_OUTCOMES_PER_DAY_SQL = f"""
WITH items AS {sql.ITEMS},
asked AS (
    SELECT *,
        row_number() OVER (PARTITION BY route, argument ORDER BY requested_at, request_id) AS nth,
        if(route = 'color', argument IN (SELECT color FROM {sql.entries("items")}),
            argument IN (SELECT {sql.DAY} FROM items)) AS has_answer
    FROM (SELECT DISTINCT * FROM lookup_requests WHERE route IN ('recent', 'count', 'color')))
SELECT strftime(requested_at, '%Y-%m-%d') AS day, route, count(*) AS requests,
    count(*) FILTER (has_answer) AS answered,
    count(*) FILTER (nth = 1 AND argument <> '') AS first_asked
FROM asked GROUP BY ALL
"""


def color_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lowercase cache keys shared by multiple requested spellings.

    These are the colors affected by a store's ``ignore_case`` setting.
    """
    return requests.color_key_collisions(_read_request_log(spark, data_dir))


COLOR_KEY_COLLISIONS_SQL = """
WITH asked AS (
    SELECT 'color:' || lower(argument) AS store_key, argument,
        first(argument) OVER (PARTITION BY store_key ORDER BY requested_at, request_id)
            AS first_spelling
    FROM (SELECT DISTINCT * FROM lookup_requests WHERE route = 'color' AND argument <> ''))
SELECT store_key, count(DISTINCT argument) AS spellings, count(*) AS requests, first_spelling,
    count(*) FILTER (argument <> first_spelling) AS other_requests
FROM asked GROUP BY store_key, first_spelling HAVING spellings > 1
"""


def color_match_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each requested color, count the matching items under each match mode.

    Shows the trade-off between recall and false positives for rules looser than exact token
    matching.
    """
    color_requests = filter_requests_by_route(
        _read_request_log(spark, data_dir), COLOR, "color"
    )
    return color_statistics.color_match_modes(
        read_items(spark, data_dir), color_requests
    )


COLOR_MATCH_MODES_SQL = f"""
WITH lists AS (SELECT colors, lower(colors) AS lowered, count(*) AS n FROM {sql.ITEMS} GROUP BY 1)
SELECT color,
    sum(if(list_contains({sql.TOKENS}, color), n, 0))::BIGINT AS n_token,
    sum(if(list_contains(string_split(lowered, ','), lower(color)), n, 0))::BIGINT AS n_ignore_case,
    sum(if(contains(colors, color), n, 0))::BIGINT AS n_substring,
    sum(if(regexp_matches(colors, regexp_escape(color) || '([^ ]|$)'), n, 0))::BIGINT AS n_pattern
FROM {sql.REQUESTED_COLORS}
LEFT JOIN lists ON contains(lowered, lower(color))
GROUP BY color
"""


def newest_color_item_at_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each color request, find the latest item received from the feed as of the request time.

    Returns one row per request, with nulls if no item matched. Later messages never change a row,
    so the result can be used to audit past responses.
    """
    messages = read_table(spark, data_dir, "catalog_feed")
    return feed.latest_color_item_as_of_request(
        _read_request_log(spark, data_dir), messages
    )


NEWEST_COLOR_ITEM_AT_REQUEST_SQL = f"""
SELECT request_id, id, date_added
FROM (FROM lookup_requests WHERE route = 'color')
LEFT JOIN {sql.entries("(FROM catalog_feed WHERE COLUMNS(*) IS NOT NULL)")}
    ON color = argument AND received_at <= requested_at
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY date_added DESC, id) = 1
"""
