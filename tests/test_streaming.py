"""Streaming results must match batch results across multiple micro-batches and restarts."""

import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from shelfscope.jobs import streams
from shelfscope.operators.folds import explode_pairs
from shelfscope.plans.colors import explode_results
from shelfscope.sources.csv_export import HEADER
from shelfscope.sources.keyed_table import KeyedTable
from shelfscope.sources.tables import read_table, stream_table
from shelfscope.stores.results import CountTable
from shelfscope.stores.store import CatalogStore
from shelfscope.streaming.feed import stream_feed_to_store
from shelfscope.streaming.ingest import (
    ingest_exports,
    build_ingestion_report,
    read_ingested_records,
)
from shelfscope.streaming.requests import answer_color_requests, answer_table
from tests.odd_tables import (
    generate_feed_rows,
    generate_raw_rows,
    generate_request_rows,
)
from tests.support import (
    assert_matches_sql,
    at,
    crash_on_next_call,
    collect_sorted_tuples,
    write_table,
)


@pytest.fixture
def data_dir(tmp_path):
    return str(tmp_path / "data")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to an input table as a new Parquet file."""

    def add_file(table_name, rows):
        table_dir = tmp_path / "data" / f"{table_name}.parquet"
        write_table(
            table_dir / f"part-{len(list(table_dir.glob('*')))}.parquet",
            table_name,
            rows,
        )

    return add_file


def test_feed_keeps_all_tables_up_to_date_after_restart(
    spark, data_dir, folder, deliver, monkeypatch
):
    messages = generate_feed_rows(random.Random(14), 400, ids=200)

    def run_feed_stream():
        store = CatalogStore(spark, folder, ("recent", "count", "color"))
        feed_df = stream_table(spark, data_dir, "catalog_feed", files_per_batch=1)
        stream_feed_to_store(feed_df, store).awaitTermination()
        return store

    deliver("catalog_feed", messages[:200])
    deliver("catalog_feed", messages[200:330])
    crash_on_next_call(monkeypatch, CountTable, "upsert")
    with pytest.raises(StreamingQueryException):
        run_feed_stream()
    deliver("catalog_feed", messages[300:])
    store = run_feed_stream()

    for result_df, sql in [
        (store.catalog.items(), streams.STREAM_CLEAN_CATALOG_SQL),
        (
            store.recent.read().drop("date_added"),
            streams.STREAM_RECENT_ITEM_PER_DAY_SQL,
        ),
        (explode_pairs(store.counts.read()), streams.STREAM_BRAND_COUNTS_PER_DAY_SQL),
        (explode_results(store.colors.read()), streams.STREAM_LATEST_PER_COLOR_SQL),
    ]:
        assert_matches_sql(result_df, sql, data_dir)


def test_long_running_stream_compacts_tables_and_reclaims_space(
    spark, data_dir, folder, deliver
):
    messages = generate_feed_rows(random.Random(18), 200, ids=100)
    for batch_index in range(6):
        deliver("catalog_feed", messages[batch_index::6])
    store = CatalogStore(spark, folder, results=("count",))
    store.catalog.table.max_increments = 1
    stream_feed_to_store(
        stream_table(spark, data_dir, "catalog_feed", 1), store
    ).awaitTermination()
    counts_df = explode_pairs(store.counts.read())
    assert_matches_sql(counts_df, streams.STREAM_BRAND_COUNTS_PER_DAY_SQL, data_dir)
    assert min(os.listdir(store.catalog.table.path)) == "00000004-full-0-compacted"
    assert store.counts.folders()[0].endswith("00000001-full-1")


def test_running_stream_processes_new_files(spark, data_dir, folder, deliver):
    messages = generate_feed_rows(random.Random(15), 60, ids=30)
    deliver("catalog_feed", messages[:30])
    store = CatalogStore(spark, folder, results=())
    query = stream_feed_to_store(
        stream_table(spark, data_dir, "catalog_feed"), store, "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        deliver("catalog_feed", messages[30:])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        store.catalog.items(), streams.STREAM_CLEAN_CATALOG_SQL, data_dir
    )


def test_requests_are_answered_exactly_once_despite_duplicates_and_batch_replay(
    spark, data_dir, folder, deliver, monkeypatch
):
    rng = random.Random(16)
    requests = generate_request_rows(rng, 300)
    deliver("catalog_rows", generate_raw_rows(rng, 200, ids=150))
    deliver("lookup_requests", requests[:40])
    store = CatalogStore(spark, folder, results=())
    answer_log = answer_table(spark, f"{folder}/answers")
    store.load(read_table(spark, data_dir, "catalog_rows"))
    # Crash after the answers are written, but before Spark commits the batch to the checkpoint.
    crash_on_next_call(monkeypatch, answer_log, "drop_own_superseded")
    with pytest.raises(StreamingQueryException):
        requests_df = stream_table(spark, data_dir, "lookup_requests")
        answer_color_requests(requests_df, store, answer_log).awaitTermination()
    assert answer_log.stamp == 1
    deliver("lookup_requests", requests[20:])
    answers_df = streams.stream_color_requests(spark, data_dir, folder)
    assert_matches_sql(answers_df, streams.STREAM_COLOR_REQUESTS_SQL, data_dir)

    def get_requested_colors(rows):
        return {
            argument for _, _, route, argument in rows if route == "color" and argument
        }

    cached_colors_df = store.color_cache.read().select("color", "stored_by")
    assert collect_sorted_tuples(cached_colors_df) == sorted(
        (color, 1 if color in get_requested_colors(requests[:40]) else 2)
        for color in get_requested_colors(requests)
    )


def test_lateness_counts_each_message_once_across_batches_and_restarts(
    spark, data_dir, folder, deliver, monkeypatch
):
    messages = generate_feed_rows(random.Random(17), 300, ids=100)
    deliver("catalog_feed", messages[:150])
    assert len(streams.stream_feed_lateness(spark, data_dir, folder).inputFiles()) == 1
    deliver("catalog_feed", messages[100:250])
    crash_on_next_call(monkeypatch, KeyedTable, "drop_own_superseded")
    with pytest.raises(StreamingQueryException):
        streams.stream_feed_lateness(spark, data_dir, folder)
    deliver("catalog_feed", messages[250:] + messages[:50])
    hourly_lateness_df = streams.stream_feed_lateness(spark, data_dir, folder)
    assert_matches_sql(hourly_lateness_df, streams.STREAM_FEED_LATENESS_SQL, data_dir)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_csv_files_are_ingested_exactly_once(spark, tmp_path, folder):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    record = "a,Acme,Boot,Red,2024-01-15T09:30:00Z,5"
    date_added = at("2024-01-15 09:30:00")
    # The truncated line is synthetic test data.
    (input_dir / "one.csv").write_text(f'{HEADER}\n{record}\n{record}\n\nb,"cut\n')
    ingest_exports(spark, str(input_dir), folder).awaitTermination()
    # Clear the checkpoint commit log to simulate a crash just before the batch was committed.
    for commit_file in (tmp_path / "output" / "_progress" / "commits").iterdir():
        commit_file.unlink()
    (input_dir / "two.csv").write_text(f"{HEADER}\nc,Acme,Boot,Red,never,5\n")
    (input_dir / "bare.csv").write_text(f"{HEADER}\n")
    ingest_exports(spark, str(input_dir), folder).awaitTermination()
    assert collect_sorted_tuples(
        build_ingestion_report(read_ingested_records(spark, folder))
    ) == [
        ("one.csv", 3, 2, date_added, date_added),
        ("two.csv", 1, 0, None, None),
    ]
