"""Edge case tests for feed transformations: unchanged messages and tied timestamps."""

from datetime import timedelta

import pytest

from shelfscope.plans.feed import build_item_history, latest_color_item_as_of_request
from shelfscope.sources.tables import SCHEMAS
from tests.support import at, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


def timestamp_at_minute(minute):
    return at("2024-07-01") + timedelta(minutes=minute)


def test_unchanged_messages_create_no_new_version_across_slices(table):
    brands = ["Acme"] * 100 + [None] * 100 + ["Birch"] + ["Acme"] * 99
    messages = [
        (n, timestamp_at_minute(n // 2), "a", brand, None, None)
        for n, brand in enumerate(brands)
    ]
    history_df = build_item_history(
        table(messages + messages[90:110], SCHEMAS["catalog_feed"])
    )
    assert collect_sorted_tuples(
        history_df.select("version", "brand", "valid_from", "valid_to")
    ) == [
        (1, "Acme", timestamp_at_minute(0), timestamp_at_minute(50)),
        (2, None, timestamp_at_minute(50), timestamp_at_minute(100)),
        (3, "Birch", timestamp_at_minute(100), timestamp_at_minute(100)),
        (4, "Acme", timestamp_at_minute(100), None),
    ]


def test_as_of_join_includes_messages_at_or_before_request_time(table):
    old_date = at("2024-01-01")
    new_date = at("2024-02-01")
    messages = [
        (1, timestamp_at_minute(1), "b", "Acme", "Red", old_date),
        (2, timestamp_at_minute(3), "c", "Acme", "Tan,Red", new_date),
        (3, timestamp_at_minute(4), "a", None, "Red", new_date),
        (4, timestamp_at_minute(5), "a", "Acme", "Red", new_date),
    ]
    requests = [(n, timestamp_at_minute(n), "color", "Red") for n in range(6)]
    result_df = latest_color_item_as_of_request(
        table(requests, SCHEMAS["lookup_requests"]),
        table(messages, SCHEMAS["catalog_feed"]),
    )
    assert [id_ for _, id_, _ in collect_sorted_tuples(result_df)] == [
        None,
        "b",
        "b",
        "c",
        "c",
        "a",
    ]
