from shelfscope.llm.frames import prepare_join_side, bloom_prefilter, deduplicate_by_key
from shelfscope.operators import joins
from tests.support import plan_of, collect_sorted_tuples


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(300_000)
    keys_df = spark.range(0, 300_000, 10)
    filtered_df = bloom_prefilter(df, keys_df, "id")
    match_count, total_count = filtered_df.selectExpr(
        "count_if(id % 10 = 0)", "count(*)"
    ).first()
    assert match_count == 30_000 and total_count < 30_100
    assert "BroadcastHashJoin" in plan_of(filtered_df)


def test_join_side_is_broadcast_only_within_size_limit(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    plans = [
        plan_of(spark.range(99).join(prepare_join_side(spark.range(n)), "id"))
        for n in (10, 11)
    ]
    assert ["BroadcastHashJoin" in plan for plan in plans] == [True, False]


def test_deduplicate_by_key_shuffles_only_when_keys_are_duplicated(documents):
    rows = [(None, "a"), (1, "b"), (2, None)]
    assert "Exchange" not in plan_of(
        deduplicate_by_key(documents(rows), "doc_id", "text")
    )
    duplicated_df = documents([*rows, (2, "d"), (2, "c"), (2, "c")])
    assert collect_sorted_tuples(
        deduplicate_by_key(duplicated_df, "doc_id", "text")
    ) == [(1, "b"), (2, "c")]
