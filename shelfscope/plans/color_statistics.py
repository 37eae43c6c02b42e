"""Color statistics: distribution by day and brand, and co-occurrence.

Many items share a color list, so plans that parse the lists pre-aggregate by distinct list first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lower,
    size,
    sort_array,
)

from shelfscope.cluster import checkpoint
from shelfscope.functions.columns import compact_key
from shelfscope.functions.times import date_of, day_key
from shelfscope.functions.tokens import SEPARATOR, token_set
from shelfscope.operators.folds import group_count
from shelfscope.operators.itemsets import (
    find_frequent_itemsets,
    count_members,
    count_pairs,
)
from shelfscope.operators.joins import Lookup
from shelfscope.operators.ranking import number_in_group
from shelfscope.operators.substrings import find_occurrences
from shelfscope.plans.brands import count_desc_order
from shelfscope.plans.colors import explode_colors, color_keys
from shelfscope.plans.recent import newest_first_key


def color_counts_per_day(items: DataFrame) -> DataFrame:
    """Count items (``n``) and distinct ``brands`` per ``day`` and ``color``, ranked as ``pos``."""
    entries = explode_colors(items, distinct=True)
    counts = entries.groupBy(date_of("date_added").alias("date"), "color").agg(
        count("*").alias("n"), count_distinct("brand").alias("brands")
    )
    ranked = number_in_group(counts, ["date"], count_desc_order("color"))
    return ranked.select(day_key("date").alias("day"), "color", "n", "brands", "pos")


def latest_per_brand_color(items: DataFrame) -> DataFrame:
    """Return the item count ``n`` and the latest item for each ``brand`` and ``color``."""
    combinations = (
        explode_colors(items, distinct=True)
        .groupBy("brand", "color")
        .agg(count("*").alias("n"), F.min(newest_first_key()).alias("newest"))
    )
    return combinations.select("brand", "color", "n", "newest.id", "newest.date_added")


def color_pair_counts(items: DataFrame) -> DataFrame:
    """Return the item count ``n`` and the ``lift`` for each pair of co-occurring colors."""
    baskets = _build_baskets(items)
    color_counts = Lookup(count_members(baskets), "member")
    pairs = count_pairs(baskets).toDF("color_a", "color_b", "together")
    for side in ("a", "b"):
        pairs = color_counts.attach(pairs.withColumn("member", col(f"color_{side}")))
        pairs = pairs.withColumnRenamed("n", f"n_{side}")
    lift = "double(together) * total / (double(n_a) * n_b)"
    return pairs.withColumn("total", baskets.agg(F.sum("n")).scalar()).selectExpr(
        "color_a", "color_b", "together AS n", f"{lift} AS lift"
    )


def frequent_color_sets(
    items: DataFrame, min_items: int = 5, support_divisor: int = 500, max_size: int = 4
) -> DataFrame:
    """Find frequent itemsets of two to ``max_size`` colors.

    A set must occur in at least ``min_items`` items and in ``1 / support_divisor`` of all items.
    """
    baskets = _build_baskets(items)
    total = baskets.agg(F.sum("n")).first()[0] or 0
    min_count = max(min_items, (total + support_divisor - 1) // support_divisor)
    itemsets = find_frequent_itemsets(baskets, min_count, max_size).filter(
        "size(members) > 1"
    )
    return itemsets.select(
        array_join("members", SEPARATOR).alias("color_set"),
        size("members").alias("set_size"),
        "n",
    )


def color_match_modes(items: DataFrame, colors: DataFrame) -> DataFrame:
    """Count the items that match each requested ``color`` under each match mode.

    ``n_token`` matches a whole token, ``n_ignore_case`` a whole token case-insensitively,
    ``n_substring`` any substring of the unsplit list, and ``n_pattern`` a substring that is not
    followed by a space.
    """
    color_lists = checkpoint(group_count(items, ["colors"]))
    requested = Lookup(color_keys(colors), "color")

    def count_tokens(text: Column, output_col: str) -> DataFrame:
        tokens = color_lists.select(explode(token_set(text)).alias("token"), "n")
        return tokens.groupBy("token").agg(F.sum("n").alias(output_col))

    substring_counts = (
        find_occurrences(
            color_lists.withColumn("list", compact_key("colors")), "colors", requested
        )
        .groupBy("color", "list", "n")
        .agg(bool_and("before_space").alias("only_before_space"))
        .groupBy("color")
        .agg(
            F.sum("n").alias("n_substring"),
            expr("sum(n) FILTER (WHERE NOT only_before_space)").alias("n_pattern"),
        )
    )
    exact_counts = count_tokens(col("colors"), "n_token").withColumnRenamed(
        "token", "color"
    )
    counts = (
        requested.rows.join(exact_counts, "color", "left")
        .join(substring_counts, "color", "left")
        .withColumn("token", lower("color"))
        .join(count_tokens(lower("colors"), "n_ignore_case"), "token", "left")
    )
    return counts.select(
        "color", "n_token", "n_ignore_case", "n_substring", "n_pattern"
    ).fillna(0)


def _build_baskets(items: DataFrame) -> DataFrame:
    """Return each distinct color list as a sorted set of ``members``, with its item count ``n``."""
    members = sort_array(token_set("colors")).alias("members")
    return checkpoint(group_count(items, ["colors"]).select(members, "n"))
