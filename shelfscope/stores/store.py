"""Manage a catalog and its result tables under one root folder."""

import math
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower

from shelfscope.cluster import run_concurrently
from shelfscope.plans.requests import COLOR, COUNT, RECENT, build_responses
from shelfscope.sources.key_value import to_key_value_entries
from shelfscope.sources.tables import rows_source
from shelfscope.stores.catalog import Catalog
from shelfscope.stores.results import ColorCache, ColorIndex, ColorTable, ResultTable
from shelfscope.stores.serving import StoredResults


class CatalogStore:
    """A catalog and its derived result tables, stored in subfolders of ``folder``.

    ``results`` selects the tables to precompute: any of "recent", "count" and "color". Other
    result tables already in the folder are also kept up to date. If the full color table does not
    exist, each color is computed and cached on first request. With ``ignore_case``, colors are
    matched case-insensitively and stored in separate tables.

    Every method is safe to retry after an interruption. Only one process at a time may use this
    class on a folder; others can read concurrently through ``StoredResults``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        results: Collection[str] = (RECENT, COUNT),
        ignore_case: bool = False,
    ):
        self.spark = spark
        self.folder = folder
        self.ignore_case = ignore_case
        self.catalog = Catalog(spark, f"{folder}/catalog")
        self._stored = StoredResults(spark, folder, ignore_case)
        self.recent = self._stored.recent
        self.counts = self._stored.counts
        self.colors = self._stored.colors
        self.color_cache = _create_color_cache(self.colors)
        self.color_index = ColorIndex(spark, f"{self.colors.path}_index", ignore_case)
        alternate_color_table = StoredResults(spark, folder, not ignore_case).colors
        self._by_route = {RECENT: self.recent, COUNT: self.counts, COLOR: self.colors}
        self._wanted = [self._by_route[route] for route in results]
        self._tables = [
            *self._by_route.values(),
            self.color_cache,
            alternate_color_table,
            _create_color_cache(alternate_color_table),
        ]

    def load(self, raw_df: DataFrame) -> None:
        """Overwrite the catalog and all results, discarding all data from the previous catalog."""
        self.catalog.load(raw_df)
        self.refresh()

    def merge(self, raw_df: DataFrame) -> None:
        """Merge new raw rows into the catalog and incrementally update the affected results."""
        self.catalog.merge(raw_df)
        self.refresh()

    def refresh(self) -> None:
        """Bring all result tables up to date with the catalog."""
        self._refresh(
            [table for table in self._tables if table in self._wanted or table.version]
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Add a JSON response ``body`` to each ``route`` and ``argument``, caching new colors."""
        self._refresh([self.recent, self.counts])
        colors = requests.filter(col("route") == COLOR).selectExpr("argument AS color")
        tables = [
            table.read() for table in (self.recent, self.counts, self._holding(colors))
        ]
        return build_responses(requests, *tables, ignore_case=self.ignore_case)

    def ask(self, route: str, argument: str) -> str:
        """Return the JSON body for a single request. A stored result needs only a key lookup."""
        if route != COLOR or self.colors.version:
            self._by_route[route].refresh(self.catalog)
            return self._stored.ask(route, argument)
        color = lower(lit(argument)) if self.ignore_case else argument
        is_current = self.color_cache.stamp == self.catalog.table.version
        if not (is_current and (cached := self.color_cache.lookup(color).first())):
            requested = rows_source(self.spark, [(argument,)], "color string")
            cached = self._holding(requested).lookup(color).first()
        return cached.payload if cached else "[]"

    def entries(self) -> DataFrame:
        """Return the three result tables as entries for a key-value serving store."""
        self._refresh([self.recent, self.counts, self.colors])
        return to_key_value_entries(
            self.recent.read(), self.counts.read(), self.colors.read()
        )

    def superseded(self) -> list[str]:
        """List the table versions that readers and result tables no longer need."""
        versions_per_table = (
            table.superseded() for table in [*self._tables, self.color_index]
        )
        return sum(versions_per_table, self.catalog.table.superseded(self._consumed()))

    def drop_own_superseded(self) -> None:
        """Delete the ``superseded`` versions written by this instance to reclaim space."""
        self.catalog.table.drop_own_superseded(self._consumed())
        for table in [*self._tables, self.color_index]:
            table.drop_own_superseded()

    def _consumed(self) -> float:
        """Return the latest catalog version that every result table has applied."""
        return min(
            (table.stamp for table in self._tables if table.version), default=math.inf
        )

    def _holding(self, colors: DataFrame) -> ColorTable:
        """Return an up-to-date table covering all ``colors``, filling the cache if needed."""
        if self.colors.version:
            self.colors.refresh(self.catalog)
            return self.colors
        self.color_cache.fill(colors, self.catalog)
        return self.color_cache

    def _refresh(self, tables: list[ResultTable]) -> None:
        run_concurrently(self.spark, lambda table: table.refresh(self.catalog), tables)


def _create_color_cache(color_table: ColorTable) -> ColorCache:
    return ColorCache(
        color_table.spark,
        f"{color_table.path}_cache",
        ignore_case=color_table.ignore_case,
    )
