"""Bootstrap jobs that build a queryable store from a folder of CSV files."""

from pyspark.sql import DataFrame, SparkSession

from shelfscope.functions.pairs import pairs_to_json
from shelfscope.sources.csv_export import read_export
from shelfscope.stores.store import CatalogStore


def load_csv_by_header(
    spark: SparkSession, export_folder: str, store_folder: str
) -> DataFrame:
    """Overwrite a store's catalog from CSV files with any column layout, and return its items.

    Each file must start with a header containing the four item columns; otherwise the load fails
    before the store is modified. Existing result tables are rebuilt.
    """
    store = CatalogStore(spark, store_folder, results=())
    store.load(read_export(spark, export_folder, require_header=True))
    return store.catalog.items()


def build_stores_from_csv(
    spark: SparkSession, export_folder: str, store_folder: str
) -> DataFrame:
    """Load and clean an export, then overwrite the latest item and brand counts for every day.

    Returns the ``daily_summary`` of the resulting store. The job is idempotent.
    """
    store = CatalogStore(spark, store_folder)
    store.load(read_export(spark, export_folder))
    return daily_summary(store)


def daily_summary(store: CatalogStore) -> DataFrame:
    """Return each stored day's latest item, with its brand counts as JSON in ``brand_count``."""
    joined = store.recent.read().join(store.counts.read(), "day")
    return joined.select(
        "day", "id", "brand", "colors", pairs_to_json("pairs").alias("brand_count")
    )
