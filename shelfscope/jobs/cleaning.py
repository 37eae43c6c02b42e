"""Jobs for catalog cleaning, its individual steps, and data quality reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from shelfscope.cluster import new_run_dir
from shelfscope.jobs import shared_sql as sql
from shelfscope.operators import ranking, rows
from shelfscope.plans import quality
from shelfscope.plans.cleaning import ITEM_COLUMNS, DEDUP_ORDER, read_items
from shelfscope.sources.keyed_table import KeyedTable
from shelfscope.sources.layouts import Layout
from shelfscope.sources.tables import ITEM_SCHEMA, read_table


def clean_catalog(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Persist one complete row per product, overwriting any existing catalog.

    Merchant data contains duplicate products and missing fields. Persisting the cleaned result
    avoids repeating the deduplication shuffle in every downstream query.
    """
    folder = folder or new_run_dir(spark, "items")
    table = KeyedTable(spark, folder, "id", ITEM_SCHEMA, Layout())
    table.replace(read_items(spark, data_dir))
    return table.read()


CLEAN_CATALOG_SQL = f"SELECT * FROM {sql.ITEMS}"


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the four raw catalog columns that downstream queries need."""
    return rows.project_columns(
        read_table(spark, data_dir, "catalog_rows"), ITEM_COLUMNS
    )


PROJECT_COLUMNS_SQL = "SELECT id, brand, colors, date_added FROM catalog_rows"


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw rows with a null in any of the four item columns, without deduplicating."""
    return rows.drop_null_rows(project_columns(spark, data_dir))


DROP_INCOMPLETE_SQL = (
    f"SELECT * FROM ({PROJECT_COLUMNS_SQL}) WHERE COLUMNS(*) IS NOT NULL"
)


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw rows by product id, keeping the row with the latest ``date_seen``.

    All ten columns come from the same row. Incomplete rows are not filtered out, and rows with a
    null id are treated as one product.
    """
    tie_breakers = [
        *DEDUP_ORDER,
        "title",
        "barcode",
        "merchant",
        "price",
        "description",
    ]
    order = [desc_nulls_last("date_seen"), *map(asc_nulls_last, tie_breakers)]
    return ranking.dedupe_by_key(
        read_table(spark, data_dir, "catalog_rows"), ["id"], order
    )


DEDUPE_BY_KEY_SQL = """
SELECT * FROM catalog_rows
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY date_seen DESC, date_added, brand, colors, title, barcode, merchant, price, description
) = 1
"""


def catalog_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the four item columns before cleaning.

    Return one row per column, with exact counts. A spike in null, empty or whitespace-padded values
    reveals a broken export before it is loaded.
    """
    return quality.catalog_profile(read_table(spark, data_dir, "catalog_rows"))


CATALOG_PROFILE_SQL = " UNION ALL ".join(
    [
        *(rf"""
            SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
                count(DISTINCT {name}) AS n_distinct, count(*) FILTER ({name} = '') AS n_empty,
                count(*) FILTER (regexp_matches({name}, '^[ \t]|[ \t]$')) AS n_padded,
                max(length({name})) AS max_length
            FROM catalog_rows""" for name in ("id", "brand", "colors")),
        """
        SELECT 'date_added', count(*), count(*) - count(date_added), count(DISTINCT date_added),
            NULL, NULL, NULL
        FROM catalog_rows""",
    ]
)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows by cleaning outcome.

    Return one row per outcome: kept, duplicate, null_id, null_brand, null_colors or null_date.
    ``recoverable`` counts dropped products that would be kept if complete rows were preferred.
    """
    return quality.cleaning_audit(read_table(spark, data_dir, "catalog_rows"))


CLEANING_AUDIT_SQL = """
WITH fates AS (
    SELECT
        CASE WHEN id IS NULL THEN 'null_id'
             WHEN row_number() OVER (PARTITION BY id ORDER BY date_added, brand, colors) > 1
                 THEN 'duplicate'
             WHEN brand IS NULL THEN 'null_brand'
             WHEN colors IS NULL THEN 'null_colors'
             WHEN date_added IS NULL THEN 'null_date'
             ELSE 'kept' END AS outcome,
        bool_or(brand IS NOT NULL AND colors IS NOT NULL AND date_added IS NOT NULL)
            OVER (PARTITION BY id) AS has_complete_row
    FROM catalog_rows)
SELECT outcome, count(*) AS n_rows,
    count(*) FILTER (has_complete_row AND outcome IN ('null_brand', 'null_colors', 'null_date'))
        AS recoverable
FROM fates GROUP BY outcome
"""


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose duplicate raw rows have conflicting values.

    These are the only products for which the deduplication order affects results.
    """
    return quality.conflicting_duplicates(read_table(spark, data_dir, "catalog_rows"))


CONFLICTING_DUPLICATES_SQL = """
SELECT id, count(*) AS n_rows, count(DISTINCT (brand, colors, date_added)) AS versions,
    count(DISTINCT brand) AS brands, count(DISTINCT colors) AS color_lists,
    min(date_added) AS first_added, max(date_added) AS last_added
FROM catalog_rows WHERE id IS NOT NULL GROUP BY id HAVING versions > 1
"""
