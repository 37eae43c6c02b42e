from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from shelfscope.llm.jobs import balanced_shards
from shelfscope.llm.sharding import (
    assign_shards,
    compute_shard_capacities,
    build_hash_ring,
)
from tests.support import plan_of, recorded_steps, collect_sorted_tuples

KEY_COUNT = 6007


@pytest.fixture(scope="module")
def keys(spark):
    return spark.range(KEY_COUNT).select(
        col("id").alias("doc_id"), xxhash64("id").alias("position")
    )


def assert_contiguous_slots(rows):
    loads = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot) for shard in sorted(loads) for slot in range(loads[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots
    return loads


@pytest.mark.parametrize("slack", [0, 0.1])
def test_loads_and_hops_match_sequential_ring_probing(keys, slack):
    rows = assign_shards(keys, 7, slack=slack, virtual_nodes=4).collect()
    positions, vnode_shards = build_hash_ring(7, 4)
    start_vnodes = [
        bisect_left(positions, row.position) % len(vnode_shards) for row in rows
    ]
    remaining_capacity = compute_shard_capacities(KEY_COUNT, 7, slack)
    pending = sorted(start_vnodes)
    expected = Counter()
    for hops in range(len(vnode_shards)):
        current_batch, pending = pending, []
        for start_vnode in current_batch:
            shard = vnode_shards[(start_vnode + hops) % len(vnode_shards)]
            if remaining_capacity[shard]:
                remaining_capacity[shard] -= 1
                expected[start_vnode, hops, shard] += 1
            else:
                pending.append(start_vnode)
    assert (
        Counter(
            (start_vnode, row.hops, row.shard)
            for start_vnode, row in zip(start_vnodes, rows)
        )
        == expected
    )
    loads = assert_contiguous_slots(rows).values()
    assert max(loads) <= (1 + slack) * KEY_COUNT / 7 + 1
    assert slack or max(loads) - min(loads) == 1


def test_adding_shard_reassigns_few_keys(keys):
    before, after = (
        dict(collect_sorted_tuples(assign_shards(keys, n)["doc_id", "shard"]))
        for n in (24, 25)
    )
    assert sum(before[key] != after[key] for key in before) < 0.1 * KEY_COUNT


def test_assignment_is_independent_of_input_partitioning(keys, as_if_large):
    assert collect_sorted_tuples(assign_shards(keys, 5)) == collect_sorted_tuples(
        assign_shards(keys.repartition(3), 5)
    )


def test_hot_key_overflows_shards_and_is_ranked_across_tasks(spark, as_if_large):
    skewed_df = spark.range(3000).selectExpr("if(id < 2000, 7, id) AS doc_id", "id")
    with recorded_steps() as steps:
        sharded_df = assign_shards(skewed_df, 6, ties=["id"], lane_rows=40)
    assert set(assert_contiguous_slots(sharded_df.collect()).values()) == {500}
    (partition_sizes_df,) = (step.rows for step in steps)
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 2 * 40
    assert "Python" not in plan_of(
        sharded_df
    ) and "windowspecdefinition(arc" in plan_of(sharded_df)


def test_duplicate_id_assignment_is_independent_of_row_order(
    spark, documents, tmp_path
):
    rows = [(7 if n % 3 else None, f"text {n}") for n in range(60)]
    assignments = []
    for name, ordered_rows in {"forward": rows, "backward": rows[::-1]}.items():
        documents(ordered_rows).coalesce(1).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
        assignments.append(
            collect_sorted_tuples(balanced_shards(spark, f"{tmp_path}/{name}"))
        )
    assert assignments[0] == assignments[1]


def test_assigns_all_edge_case_rows_and_preserves_columns(odd_documents):
    sharded_df = assign_shards(odd_documents, 4, ties=["text"])
    assert sorted(assert_contiguous_slots(sharded_df.collect()).values()) == [
        2,
        2,
        2,
        3,
    ]
    added_columns = ("shard", "slot", "hops")
    assert collect_sorted_tuples(
        sharded_df.drop(*added_columns)
    ) == collect_sorted_tuples(odd_documents.drop(*added_columns))
    assert assign_shards(odd_documents.limit(0), 4).collect() == []
