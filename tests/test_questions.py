"""Tests for the recent, count and color queries on a catalog small enough to verify by hand."""

import pytest

from shelfscope.functions.tokens import not_followed_by_space
from shelfscope.operators.tokens import filter_regex, filter_substring
from shelfscope.plans import brands, colors, recent
from shelfscope.plans.cleaning import clean_catalog
from shelfscope.sources.csv_export import read_multiline_export
from shelfscope.stores.store import CatalogStore
from tests.support import assert_same_rows, at, collect_sorted_tuples

CATALOG_CSV = """\
id,brand,colors,dateAdded
a1,Acme,"Black,Blue",2016-05-31T10:00:00Z
a1,Acme,Red,2016-06-01T09:00:00Z
a2,,Blue,2016-05-31T08:00:00Z
a2,Acme,Blue,2016-05-31T09:00:00Z
a3,Birch,"BLACK,TAUPE",2016-05-31T23:59:59Z
a4,Birch,COGNAC,2016-05-31T23:59:59Z
a5,ACME,blue,2016-05-31T11:00:00Z
a6,Acme,"Blue,Blue",2016-06-01T00:00:00Z
a7,"Oak & ""Co"", Ltd.","Red, Blue",2016-06-01T01:00:00Z
a8,Acme,Navy Blue,2016-06-01T02:00:00Z
a9,Birch,"Blue Suede,",2016-06-01T03:00:00Z
b1,Birch,,2016-06-02T00:00:00Z
b2,Birch,Blue,
,Birch,Blue,2016-06-02T01:00:00Z
"""


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("export") / "catalog.csv"
    path.write_text(CATALOG_CSV)
    return read_multiline_export(spark, str(path))


@pytest.fixture(scope="module")
def items(raw):
    return clean_catalog(raw)


def ids(df, order_by="id"):
    return " ".join(row.id for row in df.orderBy(order_by).collect())


def test_cleaning_deduplicates_before_dropping_incomplete_rows(items):
    assert ids(items) == "a1 a3 a4 a5 a6 a7 a8 a9"
    assert collect_sorted_tuples(items)[0] == (
        "a1",
        "Acme",
        "Black,Blue",
        at("2016-05-31 10:00:00"),
    )


def test_cleaning_removes_duplicates_and_is_idempotent(raw, items):
    assert_same_rows(clean_catalog(raw.union(raw).repartition(5)), items)
    assert_same_rows(clean_catalog(items), items)


def test_recent_item_breaks_ties_by_smallest_id(items):
    daily_df = recent.recent_item_per_day(items)
    actual_df = recent.recent_item_on(daily_df, "2016-05-31")
    assert collect_sorted_tuples(actual_df) == [("a3", "Birch", ("BLACK", "TAUPE"))]


def test_brand_counts_are_case_sensitive_and_ordered_by_count_then_name(items):
    actual_df = brands.brand_counts_on(brands.brand_counts_per_day(items), "2016-05-31")
    assert collect_sorted_tuples(actual_df) == [
        (1, "Birch", 2),
        (2, "ACME", 1),
        (3, "Acme", 1),
    ]


@pytest.mark.parametrize("day", ["2016-06-02", "2016-5-31", " 2016-05-31", "", None])
def test_unknown_and_malformed_days_return_no_rows(items, day):
    assert recent.recent_item_on(recent.recent_item_per_day(items), day).isEmpty()
    assert brands.brand_counts_on(brands.brand_counts_per_day(items), day).isEmpty()


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, "a6 a6 a1"),
        ({"k": 1}, "a6"),
        ({"distinct": True}, "a6 a1"),
        ({"ignore_case": True}, "a6 a6 a5 a1"),
        ({"ignore_case": True, "distinct": True}, "a6 a5 a1"),
    ],
)
def test_single_multi_and_all_color_queries_are_consistent(items, options, expected):
    assert ids(colors.latest_by_color(items, "Blue", **options), "pos") == expected
    assert (
        ids(colors.latest_for_colors(items, ["Blue", None], **options), "pos")
        == expected
    )
    key = "blue" if options.get("ignore_case") else "Blue"
    all_colors_df = colors.latest_per_color(items, **options)
    assert ids(all_colors_df.filter(all_colors_df.color == key), "pos") == expected


@pytest.mark.parametrize("color", ["", None, 'x" OR "1"="1', "Bl.e", "Black,Blue"])
def test_color_is_matched_as_single_non_empty_literal_token(items, color):
    assert colors.latest_by_color(items, color).isEmpty()


def test_substring_and_regex_filters_match_partial_tokens(items):
    assert ids(filter_substring(items, "colors", "Blue")) == "a1 a6 a7 a8 a9"
    assert (
        ids(filter_regex(items, "colors", not_followed_by_space("Blue")))
        == "a1 a6 a7 a8"
    )
    assert filter_regex(items, "colors", not_followed_by_space("Bl.e (")).isEmpty()


def test_store_returns_expected_json_responses(spark, table, raw, tmp_path):
    store = CatalogStore(spark, str(tmp_path))
    store.load(raw)
    expected = [
        ("color", "", "[]"),
        (
            "color",
            "COGNAC",
            '[{"id":"a4","brand":"Birch","colors":["COGNAC"],'
            '"dateAdded":"2016-05-31T23:59:59.000Z"}]',
        ),
        ("color", "cognac", "[]"),
        ("count", "2016-06-01", '[["Acme",2],["Birch",1],["Oak & \\"Co\\", Ltd.",1]]'),
        ("count", "2016-06-02", "[]"),
        (
            "recent",
            "2016-06-01",
            '{"id":"a9","brand":"Birch","colors":["Blue Suede",""]}',
        ),
        ("recent", "Blue", "{}"),
    ]
    requests_df = table([row[:2] for row in expected], "route string, argument string")
    assert collect_sorted_tuples(store.answer(requests_df)) == expected


def test_gap_equal_to_threshold_does_not_split_burst(table):
    times = [
        at("1969-12-31 23:55"),
        at("1970-01-01 00:05"),
        at("1970-01-01 00:15:00.000001"),
    ]
    items = table(
        [(f"p{n}", "Acme", "Red", time) for n, time in enumerate([times[0], *times])]
    )
    assert collect_sorted_tuples(brands.find_addition_bursts(items)) == [
        ("Acme", times[0], times[1], 3, 2),
        ("Acme", times[2], times[2], 1, 1),
    ]


def test_trends_count_missing_days_as_zero(table):
    days = ["2024-01-02", "2024-01-03", "2024-01-03"]
    rows = [(f"p{n}", "Rising", "Red", at(day)) for n, day in enumerate(days)]
    falling, rising = collect_sorted_tuples(
        brands.brand_addition_trends(
            table([*rows, ("q", "Falling", "Red", at("2024-01-01"))])
        )
    )
    assert rising == ("Rising", 3, 1.0, 0.0, float(sum(range(3, 10))))
    assert falling == ("Falling", 1, -0.5, pytest.approx(5 / 6), 0.0)
    assert collect_sorted_tuples(brands.brand_addition_trends(table(rows[1:]))) == [
        ("Rising", 2, 0.0, 2.0, 14.0)
    ]
