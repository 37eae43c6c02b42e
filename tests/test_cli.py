import json

import pytest

from shelfscope import cli
from shelfscope.jobs import get_all_jobs
from shelfscope.jobs.streams import STREAM_CLEAN_CATALOG_SQL
from shelfscope.jobs.tokens import DISTINCT_TOKENS_SQL
from shelfscope.sources.csv_export import HEADER
from shelfscope.stores.store import CatalogStore
from tests.support import assert_matches_sql


@pytest.fixture
def command(spark, monkeypatch, capsys):
    """Provide a function that runs the CLI with the test SparkSession and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_cli(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_load_merge_and_ask(command, tmp_path):
    store = tmp_path / "store"
    first_csv = tmp_path / "first.csv"
    second_csv = tmp_path / "second.csv"
    first_csv.write_text(f'{HEADER}\na,Acme,Boot,"Red,Tan",2024-01-15T09:30:00Z,5\n')
    second_csv.write_text("colors,brand,id,dateAdded\nRed,Acme,b,2024-01-15 10:00:00\n")

    def query_store(*args):
        return json.loads(command("ask", store, *args))

    command("load", store, first_csv)
    assert query_store("recent", "2024-01-15") == {
        "id": "a",
        "brand": "Acme",
        "colors": ["Red", "Tan"],
    }
    assert [item["id"] for item in query_store("color", "Red")] == ["a"]
    command("merge", store, second_csv, "--multi-line")
    assert [item["id"] for item in query_store("color", "Red")] == ["b", "a"]
    assert query_store("count", "2024-01-15") == [["Acme", 2]]
    assert query_store("color", "TAN") == []
    assert [item["id"] for item in query_store("color", "TAN", "--ignore-case")] == [
        "a"
    ]


def test_export(spark, command, tmp_path):
    (tmp_path / "a.csv").write_text(
        f"{HEADER}\na,Acme,Boot,RED,2024-01-15T09:30:00Z,5\n"
    )
    command("load", tmp_path / "store", tmp_path / "a.csv")
    command("export", tmp_path / "store", tmp_path / "entries")
    keys = {
        row.store_key for row in spark.read.parquet(str(tmp_path / "entries")).collect()
    }
    assert keys == {"recent:2024-01-15", "count:2024-01-15", "color:red"}


def test_restored_results_can_be_queried_without_catalog(command, odd_tables, tmp_path):
    for _ in range(3):
        command("restore", tmp_path, odd_tables)
    assert command("ask", tmp_path, "count", "d2", "--read-only") == "[]\n"
    assert json.loads(command("ask", tmp_path, "count", "d0", "--read-only"))[0] == [
        "Acme",
        2,
    ]
    table_names = ("recent", "count", "color_any_case")
    superseded_dirs = [f"{tmp_path}/{name}/00000001-full-0" for name in table_names]
    assert command("superseded", tmp_path).splitlines() == superseded_dirs


def test_querying_uninitialized_store_fails(command, tmp_path):
    with pytest.raises(SystemExit, match="no catalog"):
        command("ask", tmp_path, "color", "Red")


def test_follow(spark, command, odd_tables, tmp_path):
    command("follow", tmp_path, odd_tables)
    items_df = CatalogStore(spark, str(tmp_path)).catalog.items()
    assert_matches_sql(items_df, STREAM_CLEAN_CATALOG_SQL, odd_tables)


def test_lists_and_runs_jobs(spark, command, odd_tables, tmp_path):
    assert [line.split()[0] for line in command("jobs").splitlines()] == sorted(
        get_all_jobs()
    )
    command("run", "distinct_tokens", odd_tables, "--output", tmp_path / "out")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")), DISTINCT_TOKENS_SQL, odd_tables
    )
