"""Skew-aware window functions over ordered groups of any size.

Spark evaluates a window partition in one task, so a group that holds a third of a table becomes a
straggler. Such groups are range-partitioned on their sort keys into consecutive, evenly sized
*slices*. Each function is evaluated locally within a slice, then combined with one carry-over
value from the group's other slices. All other groups use a regular window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from shelfscope.cluster import checkpoint
from shelfscope.functions.columns import ColumnOrName
from shelfscope.operators.joins import join_null_safe
from shelfscope.operators.skew import build_hot_key_condition

SLICE_ID = "_slice"
ROW_INDEX = "_row"

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_MASK = 2**33 - 1


def sort_into_slices(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort ``df`` and add each row's ``SLICE_ID`` and ``ROW_INDEX`` in that slice, both 0-based.

    Slice boundaries are sampled, so the checkpoint is needed to keep them stable across reads.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    row_index = monotonically_increasing_id().bitwiseAND(_ROW_MASK)
    return checkpoint(
        sorted_df.withColumns({SLICE_ID: spark_partition_id(), ROW_INDEX: row_index})
    )


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into within-slice and cross-slice steps."""

    inside: Callable[[WindowSpec], Column]
    summary: Column
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _cumulative_frame(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def _running_aggregate(
    aggregate: Callable, value: ColumnOrName, combine: Callable
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        inside=lambda window: aggregate(value).over(_cumulative_frame(window, 0)),
        summary=aggregate(value),
        across=lambda summary, window: aggregate(summary).over(
            _cumulative_frame(window, -1)
        ),
        combine=combine,
    )


def group_sum(value: ColumnOrName) -> SlicedWindowFunction:
    """Compute the sum of ``value`` over the whole group."""
    return SlicedWindowFunction(
        inside=lambda window: F.sum(value).over(
            _cumulative_frame(window, Window.unboundedFollowing)
        ),
        summary=F.sum(value),
        across=lambda summary, window: F.sum(summary).over(
            _cumulative_frame(window, Window.unboundedFollowing)
        ),
        combine=lambda local, carry: coalesce(carry, local),
    )


def running_min(value: ColumnOrName) -> SlicedWindowFunction:
    """Compute the group's running minimum of ``value`` through the current row, ignoring nulls."""
    return _running_aggregate(F.min, value, least)


def running_sum(value: ColumnOrName) -> SlicedWindowFunction:
    """Compute the group's running sum of a non-null ``value`` through the current row."""
    return _running_aggregate(
        F.sum, value, lambda local, carry: local + zeroifnull(carry)
    )


def position() -> SlicedWindowFunction:
    """Compute the 1-based row number within the group."""
    return running_sum(lit(1))


def lag(value: ColumnOrName) -> SlicedWindowFunction:
    """Get the previous row's ``value``, which must be non-null. A group's first row gets null."""
    return SlicedWindowFunction(
        inside=lambda window: F.lag(value).over(window),
        summary=max_by(value, ROW_INDEX),
        across=lambda summary, window: F.lag(summary).over(window),
        combine=coalesce,
    )


def lead(value: ColumnOrName) -> SlicedWindowFunction:
    """Get the next row's ``value``, which must be non-null. A group's last row gets null."""
    return SlicedWindowFunction(
        inside=lambda window: F.lead(value).over(window),
        summary=min_by(value, ROW_INDEX),
        across=lambda summary, window: F.lead(summary).over(window),
        combine=coalesce,
    )


class SlicedWindow:
    """A window partitioned by ``keys`` and sorted by ``order_by`` that splits hot groups into slices.

    ``df`` is read more than once, so it should be a scan or a checkpoint. ``rows`` is ``df`` with
    the helper columns ``SLICE_ID`` and ``ROW_INDEX``, which are null in groups that are not sliced.

    Rows with equal sort keys cannot be split across slices. If exact duplicates do not affect the
    result, set ``may_drop_copies`` to deduplicate hot groups first.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[ColumnOrName],
        may_drop_copies: bool = False,
    ):
        self.keys = list(keys)
        self.order = list(order_by)
        self.rows = df.selectExpr(
            "*", f"int(NULL) AS {SLICE_ID}", f"bigint(NULL) AS {ROW_INDEX}"
        )
        is_hot = build_hot_key_condition(df, keys)
        self._is_cut = is_hot is not None
        if self._is_cut:
            hot_df = (
                df.filter(is_hot).distinct() if may_drop_copies else df.filter(is_hot)
            )
            self.rows = self.rows.filter(~is_hot).unionByName(
                sort_into_slices(hot_df, [*keys, *order_by])
            )

    def compute(
        self, df: DataFrame | None = None, **window_funcs: SlicedWindowFunction
    ) -> DataFrame:
        """Add one column per window function to ``self.rows``, or to a ``df`` derived from it."""
        df = self.rows if df is None else df
        window = Window.partitionBy(*self.keys, SLICE_ID).orderBy(*self.order)
        result = df.withColumns(
            {name: fn.inside(window) for name, fn in window_funcs.items()}
        )
        if not self._is_cut:
            return result
        carry_df = broadcast(self._carried(df, window_funcs))
        joined = join_null_safe(result, carry_df, [*self.keys, SLICE_ID], "left")
        combined_cols = {
            name: fn.combine(col(name), col("_carried")[name])
            for name, fn in window_funcs.items()
        }
        return joined.withColumns(combined_cols).drop("_carried")

    def _carried(
        self, df: DataFrame, window_funcs: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        """Compute the carry-over values for each slice of a hot group from its other slices.

        Each (group, slice) pair starts at a new hot key or a new slice, so there are at most twice
        as many pairs as partitions.
        """
        grouped = df.filter(isnotnull(SLICE_ID)).groupBy(*self.keys, SLICE_ID)
        summaries = grouped.agg(
            *(fn.summary.alias(name) for name, fn in window_funcs.items())
        )
        window = Window.partitionBy(*self.keys).orderBy(SLICE_ID)
        values = [
            fn.across(col(name), window).alias(name)
            for name, fn in window_funcs.items()
        ]
        return summaries.select(*self.keys, SLICE_ID, struct(*values).alias("_carried"))
