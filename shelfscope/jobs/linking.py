"""Entity resolution jobs for duplicate product ids and spelling variants."""

from pyspark.sql import DataFrame, SparkSession

from shelfscope.jobs import shared_sql as sql
from shelfscope.plans import linking
from shelfscope.plans.cleaning import read_items
from shelfscope.plans.requests import COLOR, filter_requests_by_route
from shelfscope.sources.tables import read_table

# Label each node with the smallest reachable node. Requires symmetric links (a, b) with self-loops.
_CONNECTED_COMPONENTS_CTE = """
reach AS (
    SELECT a AS node, b FROM links
    UNION
    SELECT node, links.b FROM reach JOIN links ON links.a = reach.b),
components AS (SELECT node, min(b) AS component FROM reach GROUP BY node)"""


def duplicate_listing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products listed under multiple ids by linking listings that share a barcode.

    Deduplicating by id counts these products once per listing. Returns one row per id, with its
    group's smallest id and size.
    """
    return linking.duplicate_listing_groups(read_table(spark, data_dir, "catalog_rows"))


DUPLICATE_LISTING_GROUPS_SQL = f"""
WITH RECURSIVE listings AS (SELECT DISTINCT id, barcode FROM catalog_rows WHERE id IS NOT NULL),
links AS MATERIALIZED (
    SELECT id AS a, id AS b FROM listings
    UNION
    SELECT one.id, other.id FROM listings one JOIN listings other USING (barcode)
    WHERE NOT regexp_full_match(barcode, '0*')),
{_CONNECTED_COMPONENTS_CTE}
SELECT node AS id, component AS group_id, count(*) OVER (PARTITION BY component) AS group_size
FROM components
"""


def brand_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map brand name variants and typos to a canonical spelling.

    Returns one row per spelling. Join items to it to avoid splitting a brand's counts.
    """
    return linking.brand_alias_groups(read_table(spark, data_dir, "catalog_rows"))


BRAND_ALIAS_GROUPS_SQL = rf"""
WITH RECURSIVE brands AS (
    SELECT brand, count(*) AS n_rows, regexp_replace(lower(brand), '[ \t.'']', '', 'g') AS form
    FROM catalog_rows WHERE brand IS NOT NULL GROUP BY brand),
long_forms AS (SELECT DISTINCT form FROM brands WHERE length(form) >= 8),
shortened AS (
    SELECT form, place, left(form, place - 1) || substr(form, place + 1) AS rest
    FROM (SELECT form, unnest(generate_series(1, length(form))) AS place FROM long_forms)),
insertions AS (SELECT form, rest FROM shortened WHERE rest IN (FROM long_forms)),
links AS MATERIALIZED (
    SELECT form AS a, form AS b FROM brands
    UNION SELECT form, rest FROM insertions
    UNION SELECT rest, form FROM insertions
    UNION SELECT one.form, other.form FROM shortened one JOIN shortened other USING (place, rest)),
{_CONNECTED_COMPONENTS_CTE}
SELECT brand, n_rows,
    first(brand) OVER (PARTITION BY component ORDER BY n_rows DESC, brand) AS usual_brand,
    count(*) OVER (PARTITION BY component) AS group_size
FROM brands JOIN components ON node = form
"""


def color_request_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a spelling correction for each requested color that matches no items."""
    color_requests = filter_requests_by_route(
        read_table(spark, data_dir, "lookup_requests"), COLOR, "color"
    )
    return linking.suggest_color_corrections(
        color_requests, read_items(spark, data_dir)
    )


COLOR_REQUEST_CORRECTIONS_SQL = f"""
WITH known AS (
    SELECT color AS suggestion, count(*) AS items, lower(trim(color, ' ')) AS b
    FROM {sql.ITEM_COLORS} GROUP BY color),
unanswered AS (
    SELECT argument AS color, count(DISTINCT request_id) AS requests, lower(trim(color, ' ')) AS a
    FROM lookup_requests ANTI JOIN known ON suggestion = argument
    WHERE route = 'color' AND argument <> '' GROUP BY argument)
SELECT color, requests, suggestion, items,
    CASE WHEN a = b THEN 'spelling' WHEN a <> b THEN 'typo' END AS kind
FROM unanswered LEFT JOIN known ON CASE
    WHEN least(length(a), length(b)) < 4 OR abs(length(a) - length(b)) > 1 THEN a = b
    ELSE list_bool_or([
        left(a, i) = left(b, i) AND (
            substr(a, i + 2) IN (substr(b, i + 1), substr(b, i + 2))
            OR substr(a, i + 1) = substr(b, i + 2))
        FOR i IN range(length(a) + 1)]) END
QUALIFY row_number() OVER (PARTITION BY color ORDER BY kind, items DESC, suggestion) = 1
"""
