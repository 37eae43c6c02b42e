"""Tests for hot key detection and the correctness of skew-aware joins and aggregations."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from shelfscope.operators import joins
from shelfscope.operators.skew import build_hot_key_condition, with_group_totals
from tests.support import assert_same_rows, plan_of, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def rows(table):
    keys = ["hot"] * 200 + [None] * 50 + [f"k{n % 20}" for n in range(60)]
    return table(enumerate(keys), "serial int, key string").repartition(8, "serial")


def get_max_partition_size(df):
    return max(
        size
        for _, size in collect_sorted_tuples(df.groupBy(spark_partition_id()).count())
    )


def test_detects_hot_keys_above_skew_threshold(rows):
    hot_df = rows.filter(build_hot_key_condition(rows, ["key"]))
    assert collect_sorted_tuples(hot_df.select("key").distinct()) == [(None,), ("hot",)]
    assert build_hot_key_condition(rows, ["key", "serial"]) is None
    assert build_hot_key_condition(rows.limit(0), ["key"]) is None


def test_group_totals_keep_hot_key_distributed_across_partitions(rows):
    non_null_df = rows.dropna()
    totals_df = with_group_totals(non_null_df, "key", first=F.min("serial"))
    assert_same_rows(
        totals_df,
        non_null_df.selectExpr("*", "min(serial) OVER (PARTITION BY key) AS first"),
    )
    assert get_max_partition_size(totals_df.filter("first >= 0")) < 100


@pytest.mark.parametrize("limit", [10_000, 1_000, 0])
def test_lookup_join_is_correct_and_balanced_across_broadcast_thresholds(
    monkeypatch, table, rows, limit
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    notes_df = table(
        [("hot", "x" * 2000), ("k1", None), ("unused", "")], "key string, note string"
    )
    lookup = joins.Lookup(notes_df, "key")
    for joined_df, how in [
        (lookup.attach(rows), "inner"),
        (lookup.attach(rows, "left"), "left"),
        (lookup.keep(rows), "left_semi"),
        (lookup.exclude(rows), "left_anti"),
    ]:
        assert_same_rows(joined_df, rows.join(notes_df, "key", how))
        assert get_max_partition_size(joined_df) < 100
    assert lookup.count == 3


@pytest.mark.parametrize(
    ("limit", "expected"),
    [(10_000, [True, True]), (1_000, [True, False]), (50, [False, False])],
)
def test_keys_and_rows_are_broadcast_only_within_size_threshold(
    monkeypatch, table, rows, limit, expected
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    lookup = joins.Lookup(
        table([(1, ["x" * 2000])], "serial int, notes array<string>"), "serial"
    )
    plans = [plan_of(lookup.keep(rows)), plan_of(lookup.attach(rows))]
    assert ["BroadcastHashJoin" in plan for plan in plans] == expected
