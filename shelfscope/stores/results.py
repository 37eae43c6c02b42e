"""Materialized results for the three query types, keyed by day or by color.

A result table's ``stamp`` records the catalog version it reflects. A refresh applies the catalog
changes since that version and commits the new stamp in the same write, so each change is applied
exactly once even if the refresh is repeated or resumed after an interruption.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    isnull,
    lit,
    size,
    struct,
    try_element_at,
)

from shelfscope.cluster import checkpoint
from shelfscope.functions.times import day_key
from shelfscope.operators.folds import collect_pairs, explode_pairs
from shelfscope.operators.joins import Lookup
from shelfscope.plans.brands import brand_counts_per_day
from shelfscope.plans.cleaning import ITEM_COLUMNS
from shelfscope.plans.colors import (
    ITEMS_PER_COLOR,
    collect_results,
    explode_colors,
    color_keys,
    get_latest_entries,
    with_payload,
)
from shelfscope.plans.recent import recent_item_per_day
from shelfscope.sources.keyed_table import DELETED, KeyedTable
from shelfscope.sources.layouts import KeyRangeLayout, Layout
from shelfscope.sources.tables import ITEM_SCHEMA
from shelfscope.stores.catalog import Catalog, Changes

DEFAULT_RESERVE_SIZE = 10

_RANKING_EXPR = "struct(items, runners_up, is_cut)"


class ResultTable(KeyedTable, ABC):
    """A keyed table derived from the catalog's items."""

    @abstractmethod
    def compute(self, items: DataFrame) -> DataFrame:
        """Compute the full table from ``items``."""

    @abstractmethod
    def patch(self, changes: Changes, catalog: Catalog) -> DataFrame:
        """Return the rows to upsert for ``changes``, which are already applied to ``catalog``."""

    def rebuild(self, items: DataFrame, stamp: int = 0) -> None:
        """Overwrite the table with the results computed from ``items``."""
        self.replace(self.compute(items), stamp)

    def refresh(self, catalog: Catalog) -> None:
        """Update the table incrementally if the catalog's changes are available, or rebuild it."""
        version = catalog.table.version
        if self.stamp == version:
            return
        changes = catalog.changes_since(self.stamp)
        if changes is None:
            self.rebuild(catalog.items(), version)
        else:
            self.upsert(self.patch(changes, catalog), version)


class RecentTable(ResultTable):
    """The latest item for each day. With one row per day, the table stays small."""

    SCHEMA = f"day string, {ITEM_SCHEMA}"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "day", self.SCHEMA, Layout())

    def compute(self, items: DataFrame) -> DataFrame:
        return recent_item_per_day(items)

    def patch(self, changes: Changes, catalog: Catalog) -> DataFrame:
        """Re-rank stored and added items. Read the catalog only for days whose item was removed."""
        stored = self.read()
        # Safe to collect: at most one row per calendar day.
        invalidated = (
            stored.join(changes.removed, "id", "left_semi").select("day").collect()
        )
        stale_days = [row.day for row in invalidated]
        candidates = (
            stored.filter(~col("day").isin(stale_days))
            .drop("day")
            .unionByName(changes.added)
        )
        if stale_days:
            candidates = candidates.unionByName(catalog.items_on(stale_days))
        previous = stored.select("day", struct(*ITEM_COLUMNS).alias("before"))
        joined = recent_item_per_day(candidates).join(previous, "day", "full")
        changed = joined.filter(~struct(*ITEM_COLUMNS).eqNullSafe(col("before")))
        return changed.drop("before").withColumn(DELETED, isnull("id"))


class CountTable(ResultTable):
    """An ordered list of (brand, count) pairs for each day."""

    SCHEMA = "day string, pairs array<struct<brand string, n bigint>>"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "day", self.SCHEMA)

    def compute(self, items: DataFrame) -> DataFrame:
        return brand_counts_per_day(items)

    def patch(self, changes: Changes, catalog: Catalog) -> DataFrame:
        """Apply count deltas to the affected days without reading the catalog."""
        day = day_key("date_added").alias("day")
        deltas = changes.added.select(day, "brand", lit(1).alias("n")).union(
            changes.removed.select(day, "brand", lit(-1))
        )
        affected = self.read().join(deltas.select("day").distinct(), "day", "left_semi")
        counts = explode_pairs(affected).drop("pos").unionByName(deltas)
        totals = counts.groupBy("day", "brand").agg(F.sum("n").alias("n"))
        daily_counts = collect_pairs(totals, "day", "brand")
        daily_counts = daily_counts.withColumn(
            "pairs", expr("filter(pairs, pair -> pair.n > 0)")
        )
        return daily_counts.withColumn(DELETED, size("pairs") == 0)


class ColorTable(ResultTable):
    """The latest items for every catalog color, as structs in ``items`` and JSON in ``payload``.

    Up to ``reserve`` extra entries are stored in ``runners_up`` to backfill removed items.
    ``is_cut`` marks a truncated ranking: the catalog may have more entries for that color.

    A table supports one matching configuration; use a separate table for other settings.
    """

    SCHEMA = (
        f"color string, items array<struct<{ITEM_SCHEMA}>>, payload string,"
        f" runners_up array<struct<{ITEM_SCHEMA}>>, is_cut boolean"
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        k: int = ITEMS_PER_COLOR,
        ignore_case: bool = False,
        distinct: bool = False,
        reserve: int = DEFAULT_RESERVE_SIZE,
    ):
        super().__init__(spark, path, "color", self.SCHEMA)
        self.k = k
        self.ignore_case = ignore_case
        self.distinct = distinct
        self.reserve = reserve

    def compute(self, items: DataFrame) -> DataFrame:
        return with_payload(self._results(self._entries(items)))

    def patch(self, changes: Changes, catalog: Catalog) -> DataFrame:
        stored = self._affected(changes)
        previous = stored.selectExpr("color", f"{_RANKING_EXPR} AS before")
        updated = self._revised(stored, changes, catalog)
        changed = updated.join(previous, "color", "full").filter(
            f"NOT {_RANKING_EXPR} <=> before"
        )
        return with_payload(changed.drop("before")).withColumn(DELETED, isnull("items"))

    def _affected(self, changes: Changes) -> DataFrame:
        """Read the stored rows for the colors of removed or added items."""
        colors = self._entries(changes.removed.unionByName(changes.added)).select(
            "color"
        )
        return self.read(Lookup(colors.distinct(), "color"))

    def _revised(
        self, stored: DataFrame, changes: Changes, catalog: Catalog
    ) -> DataFrame:
        """Recompute the rankings after ``changes`` from the stored entries and the added items.

        In a truncated ranking, an added entry that sorts after the ``last`` stored entry has an
        unknown rank and is excluded. The catalog is read only for truncated rankings left with
        fewer than ``k`` items.
        """
        stored_entries = expr("concat(items, coalesce(runners_up, array()))")
        remaining = stored.select("color", inline(stored_entries)).join(
            changes.removed, "id", "left_anti"
        )
        ranked = self._ranked(remaining.unionByName(self._entries(changes.added)))
        truncated = stored.filter(f"coalesce(is_cut, size(items) = {self.k})")
        cutoffs = truncated.select(
            "color", try_element_at(stored_entries, lit(-1)).alias("last")
        )
        cutoff_filter = """filter(coalesce(items, array()), item -> last IS NULL
            OR item.date_added > last.date_added
            OR item.date_added = last.date_added AND item.id <= last.id)"""
        bounded = ranked.join(cutoffs, "color", "full").selectExpr(
            "color", f"{cutoff_filter} AS items", "last IS NOT NULL OR is_cut AS is_cut"
        )
        updated = checkpoint(self._with_runners_up(bounded))
        needs_backfill = col("is_cut") & (size("items") < self.k)
        backfill_colors = updated.filter(needs_backfill).select("color")
        if backfill_colors.isEmpty():
            return updated
        backfilled = self._results(
            self._entries(catalog.items()), Lookup(backfill_colors, "color")
        )
        return updated.filter(~needs_backfill).unionByName(backfilled)

    def _entries(self, items: DataFrame) -> DataFrame:
        return explode_colors(items, self.ignore_case, self.distinct)

    def _results(self, entries: DataFrame, colors: Lookup | None = None) -> DataFrame:
        return self._with_runners_up(self._ranked(entries, colors))

    def _ranked(self, entries: DataFrame, colors: Lookup | None = None) -> DataFrame:
        """Collect the latest ``k + reserve`` entries for each color into ``items``."""
        max_entries = self.k + self.reserve
        ranked = collect_results(get_latest_entries(entries, max_entries, colors))
        return ranked.withColumn("is_cut", size("items") == max_entries)

    def _with_runners_up(self, ranked: DataFrame) -> DataFrame:
        return ranked.select(
            "color",
            F.slice("items", 1, self.k).alias("items"),
            F.slice("items", self.k + 1, self.reserve).alias("runners_up"),
            "is_cut",
        )


class ColorIndex(KeyedTable):
    """All color entries in the catalog, clustered by color for fast selective reads.

    The index is written once per catalog load. Later changes are merged on read.
    """

    def __init__(self, spark: SparkSession, path: str, ignore_case: bool = False):
        super().__init__(
            spark,
            path,
            "color",
            f"color string, {ITEM_SCHEMA}",
            KeyRangeLayout(("id",)),
        )
        self.ignore_case = ignore_case

    def entries(self, colors: Lookup, catalog: Catalog) -> DataFrame:
        """Return the current catalog's ``explode_colors`` rows for ``colors``."""
        version = catalog.table.version
        changes = catalog.changes_since(self.stamp)
        if changes is None:
            self.replace(explode_colors(catalog.items(), self.ignore_case), version)
        if self.stamp == version:
            return self.read(colors)
        added = colors.keep(explode_colors(changes.added, self.ignore_case))
        return added.unionByName(
            self.read(colors).join(changes.removed, "id", "left_anti")
        )


class ColorCache(ColorTable):
    """An on-demand cache of the latest items for requested colors.

    Empty results are cached too, so repeated requests need no recomputation. ``stored_by``
    identifies the run that first cached a color. Rebuilds and refreshes do not change the set of
    cached colors.
    """

    SCHEMA = f"{ColorTable.SCHEMA}, stored_by int"

    def fill(
        self,
        colors: DataFrame,
        catalog: Catalog,
        run: int | None = None,
        index: ColorIndex | None = None,
    ) -> None:
        """Compute and cache each missing ``color``. The catalog is not read if none is missing.

        For frequent fills, pass an ``index`` with this cache's settings to avoid repeated scans.
        """
        if self.version:
            self.refresh(catalog)
        requested = color_keys(colors, self.ignore_case)
        missing = Lookup(requested.join(self.read(), "color", "left_anti"), "color")
        if missing.count:
            entries = (
                index.entries(missing, catalog)
                if index
                else self._entries(catalog.items())
            )
            stored_by = lit(self.version + 1 if run is None else run)
            new_rows = self._results_for(missing, entries).withColumn(
                "stored_by", stored_by
            )
            self.append(new_rows, catalog.table.version)

    def compute(self, items: DataFrame) -> DataFrame:
        cached_colors = Lookup(self.read().select("color", "stored_by"), "color")
        return self._results_for(cached_colors, self._entries(items))

    def patch(self, changes: Changes, catalog: Catalog) -> DataFrame:
        stored = self._affected(changes)
        previous = stored.selectExpr("color", "stored_by", f"{_RANKING_EXPR} AS before")
        joined = _join_items_or_empty(previous, self._revised(stored, changes, catalog))
        return with_payload(
            joined.filter(f"NOT {_RANKING_EXPR} <=> before").drop("before")
        )

    def _results_for(self, colors: Lookup, entries: DataFrame) -> DataFrame:
        return with_payload(
            _join_items_or_empty(colors.rows, self._results(entries, colors))
        )


def _join_items_or_empty(colors: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``colors`` to ``results``, defaulting to empty arrays for unmatched colors."""
    array_columns = {name: coalesce(name, array()) for name in ("items", "runners_up")}
    return (
        colors.join(results, "color", "left")
        .withColumns(array_columns)
        .fillna({"is_cut": False})
    )
