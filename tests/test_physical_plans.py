"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest

from shelfscope.jobs import cleaning, colors, files, key_value, requests
from shelfscope.jobs.recent import rank_in_group, top_with_ties
from shelfscope.plans import brands, recent
from shelfscope.plans.cleaning import read_items
from shelfscope.plans.colors import latest_per_color
from shelfscope.stores.store import CatalogStore
from tests.support import (
    at,
    plan_of,
    recorded_steps,
    get_dataset_dir,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def data_dir():
    return get_dataset_dir("sf0.001")


@pytest.fixture(scope="module")
def items(spark, data_dir):
    return read_items(spark, data_dir)


def test_cleaning_prunes_columns_and_aggregates_before_single_shuffle(items):
    plan = plan_of(items)
    assert (
        "struct<id:string,brand:string,colors:string,date_added:timestamp_ntz>" in plan
    )
    assert "PushedFilters: [IsNotNull(id)]" in plan
    assert re.findall("Exchange|partial_min", plan) == ["Exchange", "partial_min"]


def test_daily_results_use_partial_aggregation_before_each_shuffle(items):
    for transform, num_shuffles in [
        (recent.recent_item_per_day, 2),
        (brands.brand_counts_per_day, 3),
    ]:
        operators = re.findall("Exchange|partial_", plan_of(transform(items)))
        assert operators == ["Exchange", "partial_"] * num_shuffles


def test_window_group_limit_is_applied_before_shuffle(spark, data_dir, items):
    for result_df in (latest_per_color(items), cleaning.dedupe_by_key(spark, data_dir)):
        assert re.search(
            r"Exchange .*\n.*WindowGroupLimit .*Partial", plan_of(result_df)
        )


def test_single_color_query_avoids_global_sort(spark, data_dir):
    plan = plan_of(colors.latest_by_color(spark, data_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "job",
    [files.rows_from_json, key_value.read_color_entries, key_value.pairs_from_json],
)
def test_parsing_avoids_shuffle(spark, data_dir, job):
    assert "Exchange" not in plan_of(job(spark, data_dir))


def test_large_inputs_checkpoint_only_required_rows(
    spark, data_dir, items, as_if_large
):
    def get_checkpoint_row_counts(job):
        with recorded_steps() as steps:
            job(spark, data_dir)
        return [step.rows.count() for step in steps]

    assert get_checkpoint_row_counts(rank_in_group) == [items.count()]
    assert get_checkpoint_row_counts(top_with_ties) == [
        recent.recent_item_per_day(items).count()
    ]
    assert max(get_checkpoint_row_counts(requests.color_match_modes)) < items.count()


def test_insert_only_changes_patch_results_without_catalog_scan(spark, table, tmp_path):
    store = CatalogStore(spark, str(tmp_path), ("recent", "count", "color"))
    store.load(table([("a", "Acme", "Red", at("2024-01-01"))]))
    store.catalog.merge(table([("b", "Acme", "Red", at("2024-01-01 12:00"))]))
    initial_load_dir = store.catalog.table.folders()[0]
    for view in (store.recent, store.counts, store.colors):
        patch_df = view.patch(store.catalog.changes_since(1), store.catalog)
        assert patch_df.count() == 1
        assert not any(initial_load_dir in path for path in patch_df.inputFiles())


def test_invalidated_day_is_recomputed_with_predicate_pushdown(spark, table, tmp_path):
    store = CatalogStore(spark, str(tmp_path), ("recent",))
    # This timestamp falls in New York's daylight saving time gap.
    store.load(table([(id_, "Acme", "Red", at("2024-03-10 02:30")) for id_ in "ab"]))
    store.catalog.merge(table([("a", "Acme", "Red", at("2024-03-09 23:59:59.999999"))]))
    patch_df = store.recent.patch(store.catalog.changes_since(1), store.catalog)
    assert collect_sorted_tuples(patch_df["day", "id"]) == [
        ("2024-03-09", "a"),
        ("2024-03-10", "b"),
    ]
    plan = spark._jvm.PythonSQLUtils.explainString(
        patch_df._jdf.queryExecution(), "formatted"
    )
    assert "EqualTo(day,2024-03-10)" in plan
