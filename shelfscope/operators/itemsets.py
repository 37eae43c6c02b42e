"""Co-occurrence counts and frequent itemset mining over baskets.

A basket is a row with ``members``, a sorted array of distinct items, and ``n``, its frequency.
Itemsets are extended one item at a time, and each tracks its suffix of candidate extensions.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    posexplode,
    sha2,
    sort_array,
    to_json,
    xxhash64,
)

from shelfscope.cluster import checkpoint
from shelfscope.operators.joins import Lookup
from shelfscope.operators.skew import get_shuffle_partitions


def count_members(baskets: DataFrame) -> DataFrame:
    """Count the baskets that contain each ``member``, as ``n``."""
    members = baskets.select(explode("members").alias("member"), "n")
    return _sum_by(members, "member")


def count_pairs(baskets: DataFrame) -> DataFrame:
    """Count the baskets that contain each co-occurring pair ``first < second``, as ``n``."""
    pairs = _merge_by_suffix(_extend_itemsets(_start(baskets))).select(
        col("members")[0].alias("first"), explode("rest").alias("second"), "n"
    )
    return _sum_by(pairs, "first", "second")


def find_frequent_itemsets(
    baskets: DataFrame, min_count: int, max_size: int
) -> DataFrame:
    """Find all itemsets of up to ``max_size`` ``members`` with support count ``n >= min_count``.

    Only frequent itemsets are extended, since an infrequent one cannot have a frequent superset
    (the Apriori property; Agrawal and Srikant, 1994). MLlib's FP-growth has no size limit and would
    enumerate every subset of a long, frequent basket.
    """
    frequent_items = Lookup(
        count_members(baskets).filter(col("n") >= min_count), "member"
    )
    levels = [frequent_items.rows.select(array("member").alias("members"), "n")]
    candidates = _extend_itemsets(_start(_prune_baskets(baskets, frequent_items)))
    for size in range(2, max_size + 1):
        candidates = _extend_itemsets(checkpoint(_merge_by_suffix(candidates)))
        frequent = _sum_by(candidates, "members").filter(col("n") >= min_count)
        if size < max_size:
            frequent_lookup = Lookup(frequent, "members")
            frequent = frequent_lookup.rows
            candidates = frequent_lookup.keep(candidates)
        levels.append(frequent)
    return reduce(DataFrame.unionByName, levels)


def _prune_baskets(baskets: DataFrame, frequent_items: Lookup) -> DataFrame:
    """Remove members that are not in ``frequent_items`` from each basket."""
    basket_id = sha2(to_json("members"), 256).alias("basket")
    items = _sum_by(baskets, "members").select(
        basket_id, explode("members").alias("member"), "n"
    )
    grouped = frequent_items.keep(items).groupBy("basket", "n")
    return grouped.agg(sort_array(collect_list("member")).alias("members")).drop(
        "basket"
    )


def _merge_by_suffix(itemsets: DataFrame) -> DataFrame:
    """Merge identical itemsets that have the same non-empty suffix, then repartition.

    Each row is about to be exploded, so even a small input must be spread across tasks.
    """
    merged = _sum_by(itemsets.filter("size(rest) > 0"), "members", "rest")
    return merged.repartition(
        get_shuffle_partitions(itemsets), xxhash64("members", "rest")
    )


def _start(baskets: DataFrame) -> DataFrame:
    """Initialize an empty itemset per basket, with all of the basket's members as its suffix."""
    return baskets.selectExpr("slice(members, 1, 0) AS members", "members AS rest", "n")


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend every itemset by each member of its suffix, producing one row per extension."""
    return itemsets.select("*", posexplode("rest").alias("at", "member")).selectExpr(
        "concat(members, array(member)) AS members",
        "slice(rest, at + 2, size(rest)) AS rest",
        "n",
    )


def _sum_by(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("n").alias("n"))
