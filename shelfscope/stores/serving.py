"""Serve requests using only the stored result tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, lower

from shelfscope.plans.colors import explode_results
from shelfscope.plans.requests import (
    COLOR,
    ROUTES,
    build_responses,
    count_requests_by_key,
)
from shelfscope.sources.key_value import flatten_results
from shelfscope.sources.tables import rows_source
from shelfscope.stores.results import ColorTable, CountTable, RecentTable


class StoredResults:
    """Read-only access to the three result tables under a store's ``folder``.

    Queries never read the catalog or write anything, including checkpoints, so any number of
    readers can run concurrently with one writer. With ``ignore_case``, colors are matched
    case-insensitively against a separate table. Querying a table that was never written raises
    ``FileNotFoundError``.
    """

    def __init__(self, spark: SparkSession, folder: str, ignore_case: bool = False):
        self.spark = spark
        self.folder = folder
        self.ignore_case = ignore_case
        self.recent = RecentTable(spark, f"{folder}/recent")
        self.counts = CountTable(spark, f"{folder}/count")
        table_name = "color_any_case" if ignore_case else "color"
        self.colors = ColorTable(
            spark, f"{folder}/{table_name}", ignore_case=ignore_case
        )

    def ask(self, route: str, argument: str) -> str:
        """Return the JSON response body for a single request, using a key lookup."""
        request = rows_source(
            self.spark, [(route, argument)], "route string, argument string"
        )
        results = self._fetch(route, argument)
        return build_responses(request, *results, ignore_case=self.ignore_case).first()[
            "body"
        ]

    def rows_for(self, route: str, argument: str) -> DataFrame:
        """Return the result of a single request in the format of ``key_value.flatten_results``."""
        return self._listed(*self._fetch(route, argument))

    def rows_for_requests(self, requests: DataFrame) -> DataFrame:
        """Return the flattened results and ``requests`` count for each ``store_key`` in a log.

        A key with no entries produces one row, with ``pos`` 0.
        """
        stored = self._listed(*(self._table(route).read() for route in ROUTES))
        joined = count_requests_by_key(requests, self.ignore_case).join(
            stored, "store_key", "left"
        )
        return joined.fillna({"pos": 0})

    def _table(self, route: str) -> RecentTable | CountTable | ColorTable:
        table = (self.recent, self.counts, self.colors)[ROUTES.index(route)]
        if not table.version:
            raise FileNotFoundError(f"no results have been stored in {table.path}")
        return table

    def _fetch(self, route: str, argument: str) -> list[DataFrame]:
        """Return one DataFrame per route: the matching rows for ``route``, empty for the others."""
        key = lower(lit(argument)) if route == COLOR and self.ignore_case else argument
        route_table = self._table(route)
        return [
            (
                table.lookup(key)
                if table is route_table
                else rows_source(self.spark, [], table.schema)
            )
            for table in (self.recent, self.counts, self.colors)
        ]

    @staticmethod
    def _listed(recent: DataFrame, counts: DataFrame, colors: DataFrame) -> DataFrame:
        return flatten_results(recent, counts, explode_results(colors))
