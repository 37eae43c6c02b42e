"""Compare sliced windows and rankings with native Spark windows on skewed data."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    lag,
    lead,
    rank,
    row_number,
    when,
)

from shelfscope.operators import ranking, slices
from shelfscope.operators.as_of import min_as_of
from tests.support import assert_same_rows, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")

ROW_COUNT = 3000


@pytest.fixture(scope="module")
def skewed(table):
    rng = random.Random(1)
    keys = ["hot"] * 40 + [None] * 20 + [f"k{n}" for n in range(20)]
    scores = [7] * 30 + [None] * 3 + list(range(30))
    rows = [
        (n, rng.choice(keys), rng.choice(scores), rng.randrange(9))
        for n in range(ROW_COUNT)
    ]
    return table(rows, "serial int, key string, score int, weight bigint")


def max_slice_size(df):
    return max(
        size
        for *_, size in collect_sorted_tuples(
            df.groupBy("key", slices.SLICE_ID).count()
        )
    )


def test_skewed_group_is_split_into_balanced_slices(skewed):
    sliced_df = slices.SlicedWindow(skewed, ["key"], ["score", "serial"]).rows
    assert max_slice_size(sliced_df) < ROW_COUNT / 5


def test_duplicate_rows_do_not_skew_slices(skewed):
    duplicates_df = skewed.selectExpr("0", "'hot'", "7", "0L")
    window = slices.SlicedWindow(
        skewed.union(duplicates_df), ["key"], ["serial"], may_drop_copies=True
    )
    assert max_slice_size(window.rows.filter("key = 'hot'")) < ROW_COUNT / 5


@pytest.mark.parametrize("keys", [["key"], ["key", "score"], ["key", "weight"]])
@pytest.mark.parametrize("selection", ["true", "score IN (0, 29)"])
def test_sliced_window_matches_native_window(skewed, keys, selection):
    order_by = [desc("score"), "serial"]
    window = slices.SlicedWindow(skewed, keys, order_by)
    sparse_col = when(col("weight") == 0, col("serial"))
    actual_df = window.compute(
        window.rows.filter(selection),
        place=slices.position(),
        so_far=slices.running_sum("weight"),
        total=slices.group_sum("weight"),
        least=slices.running_min(sparse_col),
        before=slices.lag("serial"),
        after=slices.lead("serial"),
    )
    native_window = Window.partitionBy(*keys).orderBy(*order_by)
    expected_df = skewed.filter(selection).withColumns(
        {
            "place": row_number().over(native_window),
            "so_far": F.sum("weight").over(native_window),
            "total": F.sum("weight").over(Window.partitionBy(*keys)),
            "least": F.min(sparse_col).over(native_window),
            "before": lag("serial").over(native_window),
            "after": lead("serial").over(native_window),
        }
    )
    assert_same_rows(expected_df, actual_df)


@pytest.mark.parametrize("descending", [True, False])
def test_ranks_and_ties(skewed, descending):
    sort_col = desc_nulls_last("score") if descending else asc_nulls_last("score")
    ranked_df = skewed.withColumn(
        "rank", rank().over(Window.partitionBy("key").orderBy(sort_col))
    )
    assert_same_rows(
        ranking.rank_in_group(skewed, ["key"], "score", descending), ranked_df
    )
    for k in (1, 30):
        top_k_df = ranking.top_with_ties(skewed, ["key"], "score", k, descending)
        assert_same_rows(top_k_df, ranked_df.filter(col("rank") <= k))


@pytest.mark.parametrize("k", [0, 3, 1200])
def test_top_per_group_for_small_and_large_k(skewed, k):
    numbered_df = skewed.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY serial) AS pos"
    )
    top_k_df = ranking.top_per_group(skewed, ["key"], ["serial"], k)
    assert_same_rows(top_k_df, numbered_df.filter(col("pos") <= k))
    duplicated_df = skewed.union(skewed)
    assert_same_rows(
        ranking.top_per_group(duplicated_df, ["key"], ["serial"], k, distinct=True),
        top_k_df,
    )


def test_sort_rows_returns_rows_in_position_order(skewed):
    order_by = [desc("score"), "serial"]
    rows = ranking.sort_rows(skewed, order_by).collect()
    assert [row.pos for row in rows] == list(range(1, ROW_COUNT + 1))
    assert [row.serial for row in rows] == [
        row.serial for row in skewed.orderBy(*order_by).collect()
    ]


def test_min_per_key_matches_dedupe_by_key(skewed):
    deduped_df = ranking.dedupe_by_key(
        skewed, ["key"], [asc_nulls_last("score"), "serial"]
    )
    assert_same_rows(
        ranking.min_per_key(skewed, ["key"], ["score", "serial"]), deduped_df
    )


def test_as_of_lookup_matches_brute_force(table):
    rng = random.Random(2)
    keys = ["hot"] * 8 + ["a", "b", None]
    events = [
        (rng.choice(keys), rng.randrange(5, 60), rng.randrange(9999))
        for _ in range(400)
    ]
    probes = [
        (n, rng.choice([*keys, "unknown"]), rng.randrange(65)) for n in range(400)
    ]

    def get_expected_min(key, time):
        return min(
            (v for k, t, v in events if key and k == key and t <= time), default=None
        )

    actual_df = min_as_of(
        table(probes, "probe int, key string, time int"),
        table(events, "key string, time int, value int"),
        "key",
        "time",
        "value",
    )
    assert collect_sorted_tuples(actual_df) == [
        (n, key, time, get_expected_min(key, time)) for n, key, time in probes
    ]
