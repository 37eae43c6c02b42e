from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit, lower

from shelfscope.operators.joins import Lookup
from shelfscope.sources.keyed_table import DELETED, KeyedTable
from shelfscope.sources.layouts import HashBucketLayout, KeyRangeLayout
from shelfscope.stores.payloads import add_json_payloads
from tests.support import plan_of, recorded_steps, collect_sorted_tuples

SCHEMA = "key string, value int"


@pytest.fixture
def stored(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), "key", SCHEMA, max_increments=3)


@pytest.fixture
def rows(table):
    return lambda *pairs: table(pairs, SCHEMA)


def test_missing_table_reads_as_empty(stored):
    assert (stored.version, stored.stamp, stored.folders()) == (0, 0, [])
    assert stored.read().columns == ["key", "value"]
    assert stored.lookup("a").isEmpty()


def test_existing_table_can_be_opened_without_schema(spark, stored, rows):
    schemaless_table = KeyedTable(spark, stored.path, "key")
    with pytest.raises(FileNotFoundError):
        schemaless_table.read()
    stored.replace(rows(("a", 1)))
    assert collect_sorted_tuples(schemaless_table.lookup("a")) == [("a", 1)]


def test_replace_drops_old_keys_and_preserves_reader_snapshot(stored, rows):
    stored.replace(rows(("a", 1), ("b", 2)), stamp=5)
    snapshot_df = stored.read()
    stored.replace(snapshot_df.filter("key = 'b'"), stamp=6)
    assert collect_sorted_tuples(stored.read()) == [("b", 2)]
    assert collect_sorted_tuples(snapshot_df) == [("a", 1), ("b", 2)]
    assert (stored.version, stored.stamp) == (2, 6)


def test_lookup_treats_key_as_literal_and_uses_predicate_pushdown(stored, rows):
    stored.replace(rows(("2024-01-15", 1), ("2024-01-15", 2), ("", 3)))
    assert collect_sorted_tuples(stored.lookup("2024-01-15")) == [
        ("2024-01-15", 1),
        ("2024-01-15", 2),
    ]
    assert collect_sorted_tuples(stored.lookup("")) == [("", 3)]
    assert stored.lookup("' OR ''='").isEmpty()
    stored.upsert(rows(("x", 4)))
    scans = [
        line for line in plan_of(stored.lookup("x")).splitlines() if "FileScan" in line
    ]
    assert all("EqualTo(key,x)" in scan for scan in scans if "value" in scan)
    assert collect_sorted_tuples(stored.lookup(lower(lit("X")))) == [("x", 4)]


def test_upsert_replaces_or_deletes_all_rows_for_a_key(stored, table, rows):
    stored.replace(rows(("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)))
    changes = [("a", 6, False), ("b", None, True), ("d", 7, None), (None, 8, False)]
    stored.upsert(table(changes, f"{SCHEMA}, {DELETED} boolean"))
    stored.upsert(rows(("d", 9)))
    assert collect_sorted_tuples(stored.read()) == [
        (None, 8),
        ("a", 6),
        ("c", 4),
        ("d", 9),
    ]
    stored.append(stored.unstored(rows(("a", 0), ("b", 10), (None, 0))))
    assert collect_sorted_tuples(stored.read()) == [
        (None, 8),
        ("a", 6),
        ("b", 10),
        ("c", 4),
        ("d", 9),
    ]


def test_failed_write_leaves_table_unchanged(stored, rows):
    stored.replace(rows(("a", 1)), stamp=1)
    with pytest.raises(SparkRuntimeException):
        stored.replace(
            stored.read().selectExpr("key", "int(raise_error(key)) AS value"), stamp=2
        )
    # Simulate a killed process, which leaves data files without a _SUCCESS marker.
    no_marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    rows(("z", 0)).write.options(**no_marker_options).parquet(
        f"{stored.path}/00000009-full-3"
    )
    assert (collect_sorted_tuples(stored.read()), stored.stamp) == ([("a", 1)], 1)
    stored.upsert(rows(("b", 2)), stamp=2)
    assert (collect_sorted_tuples(stored.read()), stored.version) == (
        [("a", 1), ("b", 2)],
        10,
    )


def test_exceeding_max_increments_triggers_compaction(stored, rows):
    stored.replace(rows(("a", 0)))
    for i in range(1, 4):
        stored.upsert(rows(("a", i)), stamp=i)
    assert [
        collect_sorted_tuples(df.select("value")) for df in stored.increments_since(2)
    ] == [[(2,)], [(3,)]]
    stored.append(rows(("b", 4)), stamp=4)
    assert (len(stored.folders()), stored.stamp) == (1, 4)
    assert collect_sorted_tuples(stored.read()) == [("a", 3), ("b", 4)]
    assert stored.version == 5
    assert collect_sorted_tuples(
        stored.increments_since(2).last.select("key", "value")
    ) == [("a", 3), ("b", 4)]


def test_small_increments_are_compacted_without_rewriting_base(
    spark, stored, table, rows
):
    stored.replace(
        spark.range(5000).selectExpr("string(id) AS key", "hash(id) AS value")
    )
    base_dir = stored.folders()[0]
    stored.upsert(table([("0", None, True)], f"{SCHEMA}, {DELETED} boolean"))
    for i in range(4):
        stored.upsert(rows(("1", i)))
    assert stored.folders()[0] == base_dir and len(stored.folders()) == 3
    assert collect_sorted_tuples(stored.read().filter("key IN ('0', '1')")) == [
        ("1", 3)
    ]
    assert collect_sorted_tuples(stored.increments_since(1).first["key", "value"]) == [
        ("0", None),
        ("1", 0),
    ]


def test_increments_are_retained_until_consumed(stored, rows):
    stored.max_increments = 0
    stored.replace(rows(("a", 0)))
    for i in range(1, 4):
        stored.upsert(rows(("a", i)))
    stored.drop_own_superseded(consumed=1)
    assert collect_sorted_tuples(stored.increments_since(1).first.select("value")) == [
        (1,)
    ]
    stored.drop_own_superseded(consumed=stored.version)
    assert stored.increments_since(1) is None
    assert (collect_sorted_tuples(stored.read()), stored.version) == ([("a", 3)], 6)


def test_empty_increment_is_written_only_when_stamp_changes(stored, rows):
    stored.replace(rows(("a", 0)), stamp=1)
    stored.upsert(rows(), stamp=1)
    assert stored.version == 1
    stored.upsert(rows(), stamp=2)
    assert (stored.version, stored.stamp) == (2, 2)


def test_range_partitioning_splits_hot_key_across_files(spark, tmp_path, as_if_large):
    range_table = KeyedTable(
        spark, str(tmp_path), "key", SCHEMA, KeyRangeLayout(("value",))
    )
    skewed_key_expr = "if(id % 3 = 0, '500', string(100 + id % 899)) AS key"
    range_table.replace(
        spark.range(6000).selectExpr(skewed_key_expr, "int(id) AS value")
    )
    keys_per_file = [
        pq.read_table(path)["key"].to_pylist() for path in tmp_path.rglob("*.parquet")
    ]
    key_ranges = sorted((min(keys), max(keys)) for keys in keys_per_file)
    assert len(key_ranges) >= 8 and all(
        left[1] <= right[0] for left, right in pairwise(key_ranges)
    )
    assert sum("500" in keys for keys in keys_per_file) >= 3


def test_lookup_finds_keys_after_bucket_count_changes(spark, tmp_path, rows):
    bucketed_table = KeyedTable(spark, str(tmp_path), "key", SCHEMA, HashBucketLayout())
    bucketed_table.replace(rows(*((str(n), n) for n in range(100))))
    spark.conf.set("spark.sql.shuffle.partitions", 3)
    try:
        bucketed_table.upsert(rows(*((str(n), -n) for n in range(50))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    matched_df = bucketed_table.read(
        Lookup(rows(("7", 0), ("70", 0), ("700", 0)), "key")
    )
    assert collect_sorted_tuples(matched_df) == [("7", -7), ("70", 70)]


def test_cleanup_removes_only_own_snapshots_older_than_previous(spark, stored, rows):
    KeyedTable(spark, stored.path, "key", SCHEMA).replace(rows(("earlier run", 0)))
    Path(stored.path, "notes.txt").write_text("not the table's")
    for i in range(3):
        stored.replace(rows(("a", i)))
    stored.drop_own_superseded()
    remaining = sorted(path.name for path in Path(stored.path).iterdir())
    assert remaining == [
        "00000001-full-0",
        "00000003-full-0",
        "00000004-full-0",
        "notes.txt",
    ]
    assert collect_sorted_tuples(stored.read()) == [("a", 2)]


def test_add_json_payloads_does_not_overwrite_existing_keys(spark, tmp_path, rows):
    store = KeyedTable(
        spark, str(tmp_path), "key", "key string, origin string, payload string"
    )
    add_json_payloads(
        store, rows(("a", None), ("a", 2), ("a", 1), ("a", 2)), ["value"], [], "one"
    )
    with recorded_steps() as steps:
        for _ in range(2):
            add_json_payloads(store, rows(("a", 3), ("b", 4)), ["value"], [], "two")
    plan = plan_of(steps[0].rows).rpartition("Initial Plan")[2]
    assert plan.rindex("collect_set") < plan.index("LeftAnti") and store.version == 2
    assert collect_sorted_tuples(store.read()) == [
        ("a", "one", '[{"value":1},{"value":2},{}]'),
        ("b", "two", '[{"value":4}]'),
    ]
