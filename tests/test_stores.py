"""Incrementally updated tables must match a full recomputation."""

import random
import re

import pytest

from shelfscope.jobs.requests import fill_color_results
from shelfscope.plans.cleaning import clean_catalog
from shelfscope.sources.csv_export import HEADER
from shelfscope.sources.keyed_table import KeyedTable
from shelfscope.sources.tables import SCHEMAS
from shelfscope.stores.catalog import Catalog, UpsertCatalog, label_changes
from shelfscope.stores.results import ColorCache, ColorTable, CountTable
from shelfscope.stores.startup import build_stores_from_csv, load_csv_by_header
from shelfscope.stores.store import CatalogStore
from tests.odd_tables import generate_feed_rows, generate_raw_rows
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    at,
    get_file_mtimes,
    plan_of,
    recorded_steps,
    crash_on_next_call,
    collect_sorted_tuples,
)

ALL_RESULTS = ("recent", "count", "color")
DAY_1, DAY_2, DAY_3 = map(at, ["2024-01-01", "2024-01-02", "2024-01-03"])


@pytest.fixture
def store(spark, tmp_path):
    return CatalogStore(spark, str(tmp_path), ALL_RESULTS)


@pytest.fixture
def colors(table):
    return lambda *names: table([(name,) for name in names], "color string")


def assert_store_up_to_date(store, raw_df):
    items_df = clean_catalog(raw_df)
    assert_same_rows(store.catalog.items(), items_df)
    for result_table in (store.recent, store.counts):
        assert_same_rows(result_table.read(), result_table.compute(items_df))
    for result_table in (store.colors, store.color_cache):
        assert_colors_up_to_date(result_table, items_df)


def assert_colors_up_to_date(result_table, items_df):
    """Assert results match a recomputation; `runners_up` may be a prefix if `is_cut` is set."""
    result_cols = [
        name
        for name in result_table.read().columns
        if name not in ("runners_up", "is_cut")
    ]
    actual = collect_sorted_tuples(
        result_table.read().select(*result_cols, "runners_up", "is_cut")
    )
    expected = collect_sorted_tuples(
        result_table.compute(items_df).select(*result_cols, "runners_up")
    )
    assert [row[:-2] for row in actual] == [row[:-1] for row in expected]
    for (*_, runners_up, is_cut), (*_, expected_runners_up) in zip(actual, expected):
        assert runners_up == (
            expected_runners_up[: len(runners_up)] if is_cut else expected_runners_up
        )


def get_cached_ids(cache):
    return collect_sorted_tuples(cache.read().select("color", "stored_by", "items.id"))


@pytest.mark.parametrize("large", [False, True])
def test_merges_and_replays_match_full_reload(request, store, table, colors, large):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(9)
    first, second, third = (
        generate_raw_rows(rng, count, ids=300) for count in (300, 120, 120)
    )
    store.load(table(first))
    store.color_cache.fill(colors("Blue", "Tan", "Teal"), store.catalog)
    for batch in (second, third, second):
        store.merge(table(batch))
    assert_store_up_to_date(store, table(first + second + third))
    result_tables = (store.recent, store.counts, store.colors, store.color_cache)
    for stored_table in (store.catalog.table, *result_tables):
        assert stored_table.version == 3


def test_small_merge_reads_and_writes_only_affected_buckets(spark, tmp_path, table):
    catalog = Catalog(spark, str(tmp_path))
    catalog.load(table([(f"p{n}", "Acme", "Red", DAY_2) for n in range(200)]))
    with recorded_steps() as steps:
        catalog.merge(table([("p7", "Birch", "Red", DAY_1)]))
    input_files = {path for step in steps for path in step.rows.inputFiles()}
    assert (len(input_files), len(catalog.items().inputFiles())) == (1, 8 + 1)
    assert collect_sorted_tuples(
        catalog.items().filter("brand = 'Birch'").select("id")
    ) == [("p7",)]


def test_large_merge_and_change_report_each_shuffle_catalog_once(
    spark, tmp_path, table, as_if_large
):
    catalog = Catalog(spark, str(tmp_path))
    catalog.load(table([(f"p{n}", "Acme", "Red", DAY_2) for n in range(200)]))
    previous_df = catalog.items()
    with recorded_steps() as steps:
        catalog.merge(
            table([(f"p{n}", "Birch", "Red", DAY_1) for n in range(100, 300)])
        )
    (comparison_df,) = [step.rows for step in steps if step.rows.inputFiles()]
    for df in (comparison_df, label_changes(previous_df, catalog.changes_since(1))):
        # Every Exchange reads from a scan, so no row is shuffled twice.
        assert not re.search(r"Exchange(?:(?!Scan)[\s\S])*Exchange", plan_of(df))


def test_many_merges_are_labelled_and_applied_without_rebuild(spark, tmp_path, table):
    store = CatalogStore(spark, str(tmp_path), results=("count",))
    rows = [(f"p{n}", f"brand {n % 3}", "Red", DAY_2) for n in range(41)]
    store.load(table(rows[:1]))
    previous_df = store.catalog.items()
    initial_counts_dir = store.counts.folders()[0]
    for merge_count, row in enumerate(rows[1:], start=1):
        store.catalog.merge(table([row]))
        store.drop_own_superseded()
        if merge_count % 20 == 0:
            store.refresh()
    assert (
        len(store.catalog.table.folders()) < 10
        and store.counts.folders()[0] == initial_counts_dir
    )
    assert_same_rows(store.counts.read(), store.counts.compute(table(rows)))
    labelled_df = label_changes(previous_df, store.catalog.changes_since(1))
    assert collect_sorted_tuples(labelled_df.groupBy("change").count()) == [
        ("inserted", 40),
        ("unchanged", 1),
    ]


def test_refresh_applies_multiple_pending_merges(store, table):
    rng = random.Random(10)
    batches = [generate_raw_rows(rng, 80, ids=60) for _ in range(4)]
    store.load(table(batches[0]))
    for batch in batches[1:]:
        store.catalog.merge(table(batch))
    store.refresh()
    assert_store_up_to_date(store, table(sum(batches, [])))


def test_results_stay_up_to_date_after_catalog_compaction(store, table, colors):
    rng = random.Random(11)
    first = generate_raw_rows(rng, 80, ids=60)
    second = generate_raw_rows(rng, 80, ids=60)
    store.catalog.table.max_increments = 0
    store.load(table(first))
    store.color_cache.fill(colors("Blue"), store.catalog)
    store.merge(table(second))
    assert_store_up_to_date(store, table(first + second))


def test_retry_completes_interrupted_merge(spark, store, table, monkeypatch):
    rng = random.Random(12)
    first = generate_raw_rows(rng, 80, ids=60)
    second = generate_raw_rows(rng, 80, ids=60)
    store.load(table(first))
    crash_on_next_call(monkeypatch, CountTable, "upsert")
    with pytest.raises(SimulatedCrash):
        store.merge(table(second))
    restarted_store = CatalogStore(spark, store.folder, results=())
    restarted_store.merge(table(second))
    assert_store_up_to_date(restarted_store, table(first + second))


def test_reload_leaves_no_stale_data_after_crash(store, table, colors, monkeypatch):
    store.load(table([("old", "Acme", "Red,Blue", DAY_1)]))
    store.color_cache.fill(colors("Red", "Tan"), store.catalog)
    replacement_df = table([("new", "Birch", "Tan", DAY_2)])
    crash_on_next_call(monkeypatch, CountTable, "replace")
    with pytest.raises(SimulatedCrash):
        store.load(replacement_df)
    store.load(replacement_df)
    assert_store_up_to_date(store, replacement_df)
    assert get_cached_ids(store.color_cache) == [("Red", 1, ()), ("Tan", 1, ("new",))]


def test_merge_promotes_next_ranked_item_and_deletes_empty_keys(spark, store, table):
    color_table = ColorTable(spark, f"{store.folder}/best", k=1)
    rows = [
        ("a", "Acme", "Red", DAY_2),
        ("b", "Birch", "Red", DAY_2),
        ("c", "Acme", "Tan", DAY_3),
    ]
    store.load(table(rows))
    color_table.refresh(store.catalog)
    store.merge(table([("a", None, "Red", DAY_1), ("c", "Acme", "Blue", DAY_1)]))
    color_table.refresh(store.catalog)
    latest_df = store.recent.read().select("day", "id")
    assert collect_sorted_tuples(latest_df) == [
        ("2024-01-01", "c"),
        ("2024-01-02", "b"),
    ]
    assert collect_sorted_tuples(store.counts.read()) == [
        ("2024-01-01", (("Acme", 1),)),
        ("2024-01-02", (("Birch", 1),)),
    ]
    top_items_df = color_table.read().select("color", "items.id")
    assert collect_sorted_tuples(top_items_df) == [("Blue", ("c",)), ("Red", ("b",))]


def test_color_refresh_scans_catalog_only_when_runners_up_are_exhausted(
    spark, store, table
):
    color_table = ColorTable(spark, f"{store.folder}/newest", k=2, reserve=2)
    store.catalog.load(table([(f"p{n}", "Acme", "Red", DAY_2) for n in range(9)]))
    color_table.refresh(store.catalog)
    snapshot_dir = store.catalog.table.folders()[0]
    outcomes = []
    for n in range(4):
        store.catalog.merge(table([(f"p{n}", None, "Red", DAY_1)]))
        with recorded_steps() as steps:
            color_table.refresh(store.catalog)
        snapshot_scanned = any(
            snapshot_dir in path for step in steps for path in step.rows.inputFiles()
        )
        outcomes.append(
            (color_table.read().select("items.id").first()[0], snapshot_scanned)
        )
    assert outcomes == [
        (["p1", "p2"], False),
        (["p2", "p3"], False),
        (["p3", "p4"], True),
        (["p4", "p5"], False),
    ]


def test_runners_up_stay_sorted_after_inserts_and_deletes(spark, store, table):
    rng = random.Random(14)
    color_table = ColorTable(spark, f"{store.folder}/newest", k=2, reserve=3)
    for count in (100, 40, 15, 15, 40):
        store.catalog.merge(table(generate_raw_rows(rng, count, ids=120)))
        color_table.refresh(store.catalog)
        assert_colors_up_to_date(color_table, store.catalog.items())


def test_merge_matches_existing_rows_in_unbucketed_catalog(spark, tmp_path, table):
    KeyedTable(spark, str(tmp_path), "id").replace(table([("a", "Acme", "Red", DAY_1)]))
    catalog = Catalog(spark, str(tmp_path))
    catalog.merge(table([("a", "Birch", "Red", DAY_2), ("b", "Birch", "Red", DAY_2)]))
    assert collect_sorted_tuples(catalog.items().select("id", "brand")) == [
        ("a", "Acme"),
        ("b", "Birch"),
    ]


def test_changes_are_labelled_and_later_rows_do_not_restore_dropped_ids(
    spark, tmp_path, table
):
    catalog = Catalog(spark, str(tmp_path))
    valid_rows = [
        (id_, "Acme", "Red", DAY_2) for id_ in ("deleted", "unchanged", "updated")
    ]
    catalog.load(
        table(
            [*valid_rows, ("dropped", None, "Red", DAY_2), ("revived", None, "", DAY_2)]
        )
    )
    later_rows = [
        (id_, "Birch", "Red", DAY_3) for id_ in ("unchanged", "dropped", "inserted")
    ]
    earlier_rows = [(id_, "Birch", "Red", DAY_1) for id_ in ("updated", "revived")]
    previous_df = catalog.items()
    catalog.merge(
        table([*later_rows, *earlier_rows, ("deleted", "Birch", None, DAY_1)])
    )
    labelled_df = label_changes(previous_df, catalog.changes_since(1))
    assert collect_sorted_tuples(labelled_df.select("id", "brand", "change")) == [
        ("deleted", "Acme", "deleted"),
        ("inserted", "Birch", "inserted"),
        ("revived", "Birch", "inserted"),
        ("unchanged", "Acme", "unchanged"),
        ("updated", "Birch", "updated"),
    ]


def test_corrections_are_independent_of_batch_order(spark, tmp_path, table):
    rng = random.Random(13)
    items_df = clean_catalog(table(generate_raw_rows(rng, 60, 40)))
    messages = sorted(generate_feed_rows(rng, 150, 50))
    result_dfs = []
    for name, batches in {
        "whole": [messages],
        "split": [messages[80:], messages[:80]] * 2,
    }.items():
        catalog = UpsertCatalog(spark, str(tmp_path / name))
        catalog.load(items_df)
        for batch in batches:
            catalog.correct(table(batch, SCHEMAS["catalog_feed"]))
        result_dfs.append(catalog.items())
    assert_same_rows(*result_dfs)


def test_cache_computes_each_color_once_and_stores_empty_results(store, table, colors):
    store.catalog.load(
        table([("a", "Acme", "Blue,Blue", DAY_1), ("b", "Acme", "blue", DAY_2)])
    )
    cache = store.color_cache
    cache.fill(colors("blue", "Teal", "Teal", "", None), store.catalog)
    cache.fill(colors("Blue", "Teal"), store.catalog)
    cache.fill(colors("Blue", "blue", "Teal"), store.catalog)
    assert get_cached_ids(cache) == [
        ("Blue", 2, ("a", "a")),
        ("Teal", 1, ()),
        ("blue", 1, ("b",)),
    ]
    assert cache.version == 2


def test_repeated_cache_fill_does_not_modify_files(spark, odd_tables, tmp_path):
    initial_rows = collect_sorted_tuples(
        fill_color_results(spark, odd_tables, str(tmp_path))
    )
    mtimes = get_file_mtimes(tmp_path)
    assert (
        collect_sorted_tuples(fill_color_results(spark, odd_tables, str(tmp_path)))
        == initial_rows
    )
    assert get_file_mtimes(tmp_path) == mtimes


def test_cache_miss_uses_index_with_predicate_pushdown_after_merge(
    store, table, colors
):
    store.catalog.load(
        table([("a", "Acme", "Blue,Tan", DAY_2), ("b", "Acme", "Tan", DAY_2)])
    )
    cache = store.color_cache
    snapshot_dir = store.catalog.table.folders()[0]
    cache.fill(colors("Blue"), store.catalog, 1, store.color_index)
    store.catalog.merge(
        table([("b", "Acme", "Red", DAY_1), ("c", "Acme", "Tan", DAY_3)])
    )
    with recorded_steps() as steps:
        cache.fill(colors("Tan", "Tna"), store.catalog, 2, store.color_index)
    assert get_cached_ids(cache) == [
        ("Blue", 1, ("a",)),
        ("Tan", 2, ("c", "a")),
        ("Tna", 2, ()),
    ]
    assert not any(
        snapshot_dir in path for step in steps for path in step.rows.inputFiles()
    )
    assert any(
        "PushedFilters: [In(color, [Tan,Tna])" in plan_of(step.rows) for step in steps
    )


def test_cache_ignore_case_applies_to_keys_and_matching(spark, store, table, colors):
    store.catalog.load(
        table([("a", "Acme", "Blue,BLUE", DAY_1), ("b", "Acme", "blue", DAY_2)])
    )
    cache = ColorCache(
        spark, f"{store.folder}/any_case", ignore_case=True, distinct=True
    )
    cache.fill(colors("bLUE", "Blue"), store.catalog)
    store.catalog.merge(table([("c", "Acme", "BLUE,Red", DAY_3)]))
    cache.fill(colors("RED"), store.catalog, run=7)
    assert get_cached_ids(cache) == [("blue", 1, ("c", "b", "a")), ("red", 7, ("c",))]


def test_startup_job_overwrites_data_from_previous_export(spark, tmp_path):
    (tmp_path / "old.csv").write_text(f"{HEADER}\nx,Gone,,Red,2023-01-01T00:00:00Z,\n")
    (tmp_path / "new.csv").write_text(
        f"{HEADER}\nb,Acme,,Red,2024-01-15T09:30:00Z,1\na,Acme,,Tan,2024-01-15T09:30:00Z,\n"
    )
    for filename in ("old.csv", "new.csv", "new.csv"):
        summary_df = build_stores_from_csv(
            spark, str(tmp_path / filename), str(tmp_path / "store")
        )
    assert collect_sorted_tuples(summary_df) == [
        ("2024-01-15", "a", "Acme", "Tan", '[["Acme",2]]')
    ]


@pytest.mark.parametrize("load", [build_stores_from_csv, load_csv_by_header])
def test_missing_required_column_raises_and_leaves_store_unchanged(
    spark, tmp_path, load
):
    export_dir = tmp_path / "export"
    store_dir = tmp_path / "store"
    export_dir.mkdir()
    (export_dir / "good.csv").write_text(
        "id,brand,colors,dateAdded\na,Acme,Red,2024-01-15T09:30:00Z\n"
    )
    assert collect_sorted_tuples(
        load(spark, str(export_dir), str(store_dir)).select("id", "brand")
    ) == [("a", "Acme")]
    mtimes = get_file_mtimes(store_dir)
    (export_dir / "other.csv").write_text("id,maker,colors,dateAdded\n")
    with pytest.raises(ValueError, match="other.csv"):
        load(spark, str(export_dir), str(store_dir))
    assert get_file_mtimes(store_dir) == mtimes
