"""Deduplication and null filtering that turn raw catalog rows into items."""

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators.ranking import min_per_key
from shelfscope.operators.rows import drop_null_rows
from shelfscope.sources.tables import read_table

ITEM_COLUMNS = ("id", "brand", "colors", "date_added")

# Deduplication keeps the first row per id in this sort order.
DEDUP_ORDER = ("date_added", "brand", "colors")


def deduplicate_by_id(raw: DataFrame, *extra_cols: str) -> DataFrame:
    """Keep each id's first row, complete or not. ``extra_cols`` are retained and break ties."""
    deduplicated = min_per_key(
        raw.filter("id IS NOT NULL"), ["id"], [*DEDUP_ORDER, *extra_cols]
    )
    return deduplicated.select(*ITEM_COLUMNS, *extra_cols)


def clean_catalog(raw: DataFrame) -> DataFrame:
    """Return one complete row per product.

    Deduplication runs before null filtering, so an id whose first row contains a null is dropped
    even if it also has a complete row. ``quality.cleaning_audit`` counts these cases.
    """
    return drop_null_rows(deduplicate_by_id(raw), DEDUP_ORDER)


def read_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw catalog from ``data_dir`` and return its cleaned items."""
    return clean_catalog(read_table(spark, data_dir, "catalog_rows"))
