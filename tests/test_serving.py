"""Tests for querying stored results and for serving store export and restore."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from shelfscope.plans.requests import ROUTES
from shelfscope.sources.key_value import export_entries
from shelfscope.sources.tables import SCHEMAS
from shelfscope.stores.catalog import Catalog
from shelfscope.stores.restoring import restore_results
from shelfscope.stores.serving import StoredResults
from shelfscope.stores.store import CatalogStore
from tests.support import at, plan_of, recorded_steps, collect_sorted_tuples

NOON = at("2024-01-15 12:00:00")
CACHE_ENTRY_SCHEMA = "store_key string, field_name string, payload string"


@pytest.fixture(scope="module")
def store(spark, table, tmp_path_factory):
    store = CatalogStore(
        spark, str(tmp_path_factory.mktemp("store")), ROUTES, ignore_case=True
    )
    store.load(table([("a", "Acme", "Blue,BLUE", NOON), ("b", "Birch", "Tan", NOON)]))
    return store


@pytest.fixture
def read_only(store, monkeypatch):
    """Fail the test if it reads the catalog, or writes or checkpoints anything."""
    monkeypatch.delattr(Catalog, "items")
    with recorded_steps() as steps:
        yield
    assert steps == []


def test_queries_only_read_stored_results(store, read_only):
    assert json.loads(store.ask("recent", "2024-01-15"))["id"] == "a"
    assert store.ask("count", "2024-01-15") == '[["Acme",1],["Birch",1]]'
    assert [item["id"] for item in json.loads(store.ask("color", "bLUE"))] == ["a", "a"]
    assert [store.ask(route, "never") for route in ROUTES] == ["{}", "[]", "[]"]


def test_point_lookup_reads_one_table_with_key_pushdown(spark, store, read_only):
    actual_df = StoredResults(spark, store.folder, ignore_case=True).rows_for(
        "color", "TAN"
    )
    assert collect_sorted_tuples(actual_df) == [
        ("color:tan", 1, "b", "Birch", ("Tan",), NOON, None)
    ]
    assert all(store.colors.path in path for path in actual_df.inputFiles())
    assert "EqualTo(color,tan)" in plan_of(actual_df)


def test_batch_lookup_groups_requests_by_key(spark, table, store, read_only):
    requests = [
        (1, "color", "Tan"),
        (1, "color", "Tan"),
        (2, "color", "TAN"),
        (3, "count", None),
    ]
    requests += [(4, "recent", "2024-01-15"), (5, "health", "x")]
    requests_df = table(
        [(request_id, NOON, *rest) for request_id, *rest in requests],
        SCHEMAS["lookup_requests"],
    )
    assert collect_sorted_tuples(
        StoredResults(spark, store.folder, ignore_case=True).rows_for_requests(
            requests_df
        )
    ) == [
        ("color:tan", 2, 1, "b", "Birch", ("Tan",), NOON, None),
        ("count:", 1, 0, None, None, None, None, None),
        ("recent:2024-01-15", 1, 1, "a", "Acme", ("Blue", "BLUE"), None, None),
    ]


def test_missing_result_table_raises(spark, store):
    with pytest.raises(FileNotFoundError):
        StoredResults(spark, store.folder).ask("color", "Tan")


def test_export_overwrites_previous_output_only_on_success(spark, table, tmp_path):
    output_dir = str(tmp_path)
    new_entries = [("color:tan", "", "[]")]
    export_entries(
        table(
            [(f"count:{n}", "brandCount", "[]") for n in range(9)], CACHE_ENTRY_SCHEMA
        ),
        output_dir,
    )
    exported_df = export_entries(table(new_entries, CACHE_ENTRY_SCHEMA), output_dir)
    with pytest.raises(SparkRuntimeException):
        export_entries(
            exported_df.selectExpr("string(raise_error(store_key)) AS store_key"),
            output_dir,
        )
    assert (
        collect_sorted_tuples(exported_df)
        == collect_sorted_tuples(spark.read.parquet(output_dir))
        == new_entries
    )
    assert pq.read_table(output_dir).num_rows == 1 and (tmp_path / "_SUCCESS").exists()


def test_export_rejects_directory_with_unrelated_files(table, tmp_path):
    entries_df = table([("color:tan", "", "[]")], CACHE_ENTRY_SCHEMA)
    entries_df.write.parquet(str(tmp_path / "other"))
    with pytest.raises(FileExistsError):
        export_entries(entries_df, str(tmp_path / "other"))


def test_restores_each_key_from_latest_valid_dump(spark, table, tmp_path):
    payload = '[{"id":"a","colors":["Red,Tan"],"dateAdded":"2024-01-15T12:00:00.000Z"}]'
    # The corruption in these dumps is synthetic.
    dumps = [
        *((1, "recent:d", name, f"{name},1") for name in ("id", "brand", "colors")),
        (2, "recent:d", "id", "alone"),
        (1, "count:d", "brandCount", '[["Old",1]]'),
        (2, "count:d", "brandCount", "a:b:1|Acme:2"),
        (3, "count:d", "brandCount", "Acme:2|cut"),
        (1, "count:e", "brandCount", "[]"),
        (2, "count:e", "brandCount", ""),
        (1, "color:red", "", payload),
        (2, "color:red", "", payload[:-1]),
        (1, "color:tan", "", payload),
        (2, "color:tan", "", "[]"),
        (2, "color:lost", "", "[7]"),
    ]
    assert collect_sorted_tuples(
        restore_results(table(dumps, SCHEMAS["store_entries"]), str(tmp_path))
    ) == [
        ("color:red", 1, 1, "a", None, ("Red,Tan",), NOON, None),
        ("color:tan", 2, 0, None, None, None, None, None),
        ("count:d", 2, 1, None, "a:b", None, None, 1),
        ("count:d", 2, 2, None, "Acme", None, None, 2),
        ("count:e", 1, 0, None, None, None, None, None),
        ("recent:d", 1, 1, "id,1", "brand,1", ("colors", "1"), None, None),
    ]
    assert (
        StoredResults(spark, str(tmp_path), ignore_case=True).ask("color", "RED")
        == payload
    )
