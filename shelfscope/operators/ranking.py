"""Sorting, ranking, deduplication and top-k selection, globally or per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    count_if,
    dense_rank,
    desc_nulls_last,
    lead,
    struct,
    when,
    xxhash64,
)

from shelfscope.cluster import checkpoint
from shelfscope.functions.columns import ColumnOrName, with_hash_prefix, nulls_last_key
from shelfscope.operators.joins import Lookup
from shelfscope.operators.slices import (
    ROW_INDEX,
    SLICE_ID,
    SlicedWindow,
    sort_into_slices,
    position,
)

Order = Sequence[ColumnOrName]


def min_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each key's minimum tuple of ``columns``, ordering nulls last.

    Partial aggregation means that each task shuffles at most one row per key.
    """
    min_df = df.groupBy(*with_hash_prefix(keys)).agg(
        F.min(nulls_last_key(*columns)).alias("_least")
    )
    return min_df.select(*keys, *(f"_least.{name}" for name in columns))


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``. Null keys compare equal."""
    window = Window.partitionBy(*with_hash_prefix(keys)).orderBy(*order_by)
    return _filter_by_row_number(df, F.row_number().over(window), 1).drop("_place")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int, distinct: bool = False
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order_by``, numbered as ``pos``.

    With ``distinct``, duplicate rows count once; ``order_by`` must then break all other ties.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        numbered = number_in_group(df.distinct() if distinct else df, keys, order_by)
        return numbered.filter(col("pos") <= k)
    rank = dense_rank() if distinct else F.row_number()
    top_rows = _filter_by_row_number(
        df, rank.over(Window.partitionBy(*keys).orderBy(*order_by)), k
    )
    numbered = top_rows.withColumn("pos", col("_place").cast("long")).drop("_place")
    return numbered.distinct() if distinct else numbered


def _filter_by_row_number(df: DataFrame, row_number: Column, k: int) -> DataFrame:
    """Filter directly on a row number so that Spark also applies the limit before the shuffle."""
    return df.withColumn("_place", row_number).filter(col("_place") <= k)


def top_k(df: DataFrame, order_by: Order, k: int = 10) -> DataFrame:
    """Return the top ``k`` rows by ``order_by``, numbered as ``pos``. Each task emits up to ``k``."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).withColumn("pos", row_number.cast("long"))


def number_in_group(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Add ``pos``, the row number within each group sorted by ``order_by``."""
    return (
        SlicedWindow(checkpoint(df), keys, order_by)
        .compute(pos=position())
        .drop(SLICE_ID, ROW_INDEX)
    )


def sort_rows(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort globally by ``order_by`` and add consecutive row numbers as ``pos``.

    Each task numbers its own range partition. Per-partition offsets are then broadcast, which
    preserves the row order without a second sort.
    """
    sliced = sort_into_slices(df, order_by)
    preceding_count = F.sum("count").over(Window.orderBy(SLICE_ID)) - col("count")
    offsets = (
        sliced.groupBy(SLICE_ID)
        .count()
        .select(SLICE_ID, preceding_count.alias("_offset"))
    )
    row_number = col("_offset") + col(ROW_INDEX) + 1
    return sliced.join(broadcast(offsets), SLICE_ID).select(
        row_number.alias("pos"), *df.columns
    )


def rank_in_group(
    df: DataFrame, keys: Sequence[str], by: str, descending: bool = True
) -> DataFrame:
    """Add each row's ``rank`` in its group. Ties share a rank and leave a gap after it.

    The table is range-partitioned into balanced slices, which may split groups and ties, and each
    slice is ranked locally. Only a slice's last group and last tied value can continue into the
    next slice, so one summary row per slice is enough to correct the local ranks.
    """
    sort_order = _sort_order(by, descending)
    group_key = struct(*keys)
    tie_key = struct(*keys, by)
    sliced = sort_into_slices(df, [*keys, sort_order, xxhash64(*df.columns)])
    last_indexes = sliced.groupBy(SLICE_ID).agg(F.max(ROW_INDEX).alias(ROW_INDEX))
    boundaries = sliced.join(broadcast(last_indexes), [SLICE_ID, ROW_INDEX])
    boundaries = boundaries.select(
        SLICE_ID, group_key.alias("_group"), tie_key.alias("_tie")
    )
    last_groups = sliced.join(broadcast(boundaries), SLICE_ID).filter(
        group_key == col("_group")
    )
    last_groups = last_groups.groupBy(SLICE_ID, "_group", "_tie").agg(
        count("*").alias("_grouped"), count_if(tie_key == col("_tie")).alias("_tied")
    )
    offsets = last_groups.select(
        lead(SLICE_ID).over(Window.orderBy(SLICE_ID)).alias(SLICE_ID),
        "_group",
        "_tie",
        F.sum("_grouped")
        .over(Window.partitionBy("_group").orderBy(SLICE_ID))
        .alias("_grouped"),
        F.sum("_tied")
        .over(Window.partitionBy("_tie").orderBy(SLICE_ID))
        .alias("_tied"),
    )
    local_rank = F.rank().over(Window.partitionBy(SLICE_ID, *keys).orderBy(sort_order))
    ranked = sliced.withColumn("_inside", local_rank).join(
        broadcast(offsets), SLICE_ID, "left"
    )
    group_offset = when(group_key == col("_group"), col("_grouped")).otherwise(0)
    tie_offset = when(tie_key == col("_tie"), col("_tied")).otherwise(0)
    return ranked.select(
        *df.columns, (col("_inside") + group_offset - tie_offset).alias("rank")
    )


def top_with_ties(
    df: DataFrame, keys: Sequence[str], by: str, k: int = 1, descending: bool = True
) -> DataFrame:
    """Return the rows whose ``rank_in_group`` is at most ``k``, including all ties.

    Each group's top values are ranked using their row counts, then joined back to the rows.
    """
    value_counts = df.groupBy(*keys, by).agg(count("*").alias("_tied"))
    top_values = top_per_group(value_counts, keys, [_sort_order(by, descending)], k)
    running_count = F.sum("_tied").over(Window.partitionBy(*keys).orderBy("pos"))
    tie_key = struct(*keys, by).alias("_tie")
    ranks = top_values.select(tie_key, (running_count - col("_tied") + 1).alias("rank"))
    return (
        Lookup(ranks.filter(col("rank") <= k), "_tie")
        .attach(df.select("*", tie_key))
        .drop("_tie")
    )


def _sort_order(column: str, descending: bool) -> Column:
    return desc_nulls_last(column) if descending else asc_nulls_last(column)
