"""Tests for CSV and in-memory sources. The malformed records are synthetic."""

import csv
import random
from datetime import datetime
from functools import partial

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from shelfscope.jobs import files
from shelfscope.sources.csv_export import (
    HEADER,
    parse_records,
    read_export,
    read_multiline_export,
    validate_records,
)
from shelfscope.sources.csv_files import read_csv, write_csv
from shelfscope.sources.tables import rows_source
from tests.support import at, plan_of, collect_sorted_tuples

CSV_RECORD = 'a1,"Oak & ""Co""",3" Heel,"Black, Blue",2024-03-10T02:30:00Z,19.99'
EXPECTED_TYPED_ROW = (
    "a1",
    'Oak & "Co"',
    '3" Heel',
    "Black, Blue",
    at("2024-03-10 02:30:00"),
    19.99,
)


def test_read_export_handles_mixed_line_endings_and_header_positions(spark, tmp_path):
    (tmp_path / "windows.csv").write_bytes(
        f"\ufeff{HEADER}\r\n{CSV_RECORD}\r\n\r\n".encode()
    )
    (tmp_path / "joined.csv").write_text(f'cut,"short\n{HEADER}\n{CSV_RECORD}')
    truncated_row = ("cut", "short", None, None, None, None)
    assert collect_sorted_tuples(read_export(spark, str(tmp_path))) == [
        EXPECTED_TYPED_ROW,
        EXPECTED_TYPED_ROW,
        truncated_row,
    ]


def test_truncated_line_parsing_matches_python_csv_reader(table):
    rng = random.Random(8)

    def generate_field():
        text = "".join(rng.choices('a," \\#\t\uffff👢', k=rng.randrange(5)))
        return (
            '"' + text.replace('"', '""') + '"'
            if "," in text or text[:1] == '"'
            else text
        )

    lines = [
        ",".join(generate_field() for _ in range(4))[: rng.randint(1, 30)]
        for _ in range(3000)
    ]
    parsed_df = parse_records(table(enumerate(lines), "number int, line_text string"))
    assert collect_sorted_tuples(parsed_df.drop("date_added", "price")) == [
        (
            number,
            *(value or None for value in [*next(csv.reader([line])), "", "", ""][:4]),
        )
        for number, line in enumerate(lines)
    ]


def test_rejection_reason_is_first_failed_validation(table):
    expected_reasons = {
        CSV_RECORD: None,
        "a,b,,c,2024-01-15T09:30:00Z,call us": None,
        'a,"b"x,t,c,never,1,surplus': "bad_quoting",
        'a,"b" ,t,c,2024-01-15T09:30:00Z,1': "bad_quoting",
        ",b,t,c,never,1,surplus": "field_count",
        " ": "field_count",
        ",b,t,c,never,1": "bad_date",
        'a,b,t,c,"",1': "missing_value",
    }
    lines_df = table(
        [(line,) for line in [*expected_reasons, "", HEADER]], "line_text string"
    )
    assert (
        dict(
            collect_sorted_tuples(
                validate_records(lines_df).select("line_text", "reason")
            )
        )
        == expected_reasons
    )


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    header = '"notes, more",dateAdded,"colors",title,brand,x,x,id'
    record = 'n,2024-01-15T09:30:00Z,"Red,Tan",Boot,Acme,,,b2'
    (tmp_path / "usual.csv").write_text(f"{HEADER}\n{CSV_RECORD}\n")
    (tmp_path / "other.csv").write_text(
        f'\n{header}\n{record}{"," * 30_000}\n{header}\nn,,"cut\n'
    )
    assert collect_sorted_tuples(
        read_export(spark, str(tmp_path), require_header=True)
    ) == [
        (None, None, None, "cut", None, None),
        EXPECTED_TYPED_ROW,
        ("b2", "Acme", "Boot", "Red,Tan", at("2024-01-15 09:30:00"), None),
    ]


@pytest.mark.parametrize(
    ("first_line", "require_header"),
    [(CSV_RECORD, True), ("ID, Brand, Colors, DateAdded", False)],
)
def test_missing_or_misspelled_header_raises(
    spark, tmp_path, first_line, require_header
):
    (tmp_path / "a.csv").write_text(f"{first_line}\n{HEADER}\n")
    with pytest.raises(ValueError, match="lacks one of"):
        read_export(spark, str(tmp_path), require_header)


def test_files_with_same_header_are_read_without_join(spark, tmp_path, as_if_large):
    for name in ("a", "b"):
        (tmp_path / f"{name}.csv").write_text(
            f"colors,id,dateAdded,brand\nRed,{name},,Acme\n"
        )
    records_df = read_export(spark, str(tmp_path))
    assert collect_sorted_tuples(records_df) == [
        (name, "Acme", None, "Red", None, None) for name in ("a", "b")
    ]
    assert "Join" not in plan_of(records_df) and "Exchange" not in plan_of(records_df)


def test_single_large_file_is_read_in_parallel(spark, tmp_path):
    lines = "".join(f"Red,{n},{'x' * 300},,Acme\n" for n in range(40_000))
    (tmp_path / "large.csv").write_text(f"colors,id,notes,dateAdded,brand\n{lines}")
    records_df = read_export(spark, str(tmp_path)).where(
        "brand = 'Acme' AND colors = 'Red'"
    )
    partition_sizes = [
        size
        for _, size in collect_sorted_tuples(
            records_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert len(partition_sizes) >= 3 and sum(partition_sizes) == 40_000


def test_csv_round_trip_uses_schema_inference(spark, odd_tables, monkeypatch):
    assert (
        dict(files.csv_inferred_round_trip(spark, odd_tables).dtypes)["price"]
        == "double"
    )
    monkeypatch.setattr(files, "read_csv", partial(read_csv, inferSchema=False))
    assert (
        dict(files.csv_inferred_round_trip(spark, odd_tables).dtypes)["price"]
        == "string"
    )


def test_multiline_reader_allows_newlines_in_fields(spark, tmp_path):
    (tmp_path / "wide.csv").write_text(
        "dateAdded,notes,colors,id,brand\n"
        '2016-05-31T12:00:00+02:00,"two\nlines",Red,007,1901\n'
        "2024-03-10 02:30:00,,Blue,008,1901\n"
        "soon,,Tan,009,1901\n"
    )
    assert collect_sorted_tuples(read_multiline_export(spark, str(tmp_path))) == [
        ("007", "1901", "Red", at("2016-05-31 10:00:00")),
        ("008", "1901", "Blue", at("2024-03-10 02:30:00")),
        ("009", "1901", "Tan", None),
    ]


def test_read_csv_supports_inference_type_overrides_and_explicit_schema(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text("code,price,seen\n007,1.5,2024-01-15T09:30:00Z\n")
    path = str(tmp_path)
    seen_at = at("2024-01-15 09:30:00")
    assert collect_sorted_tuples(read_csv(spark, path)) == [(7, 1.5, seen_at)]
    assert collect_sorted_tuples(read_csv(spark, path, types={"code": "string"})) == [
        ("007", 1.5, seen_at)
    ]
    explicit_schema_df = read_csv(
        spark, path, "code string, price string, seen timestamp"
    )
    assert collect_sorted_tuples(explicit_schema_df) == [("007", "1.5", seen_at)]


@given(
    st.lists(
        st.tuples(
            st.text(min_size=1) | st.text('a,"\\\r\n #\0', min_size=1),
            st.floats(allow_nan=False),
            st.datetimes(min_value=datetime(1900, 1, 1)),
        ),
        min_size=50,
    )
)
def test_csv_round_trip_preserves_rows(spark, table, tmp_path_factory, values):
    path = str(tmp_path_factory.mktemp("csv") / "out")
    write_csv(
        table(values, "text string, number double, time timestamp_ntz"),
        path,
        lineSep="\n",
    )
    loaded_df = read_csv(
        spark, path, types={"text": "string"}, multiLine=True, lineSep="\n"
    )
    assert collect_sorted_tuples(loaded_df) == sorted(values)


def test_rows_source_accepts_tuples_or_pandas_dataframe(spark):
    rows = [(None, 2), ("Acme", None)]
    schema = "brand string, n bigint"
    assert collect_sorted_tuples(rows_source(spark, rows, schema)) == rows
    assert collect_sorted_tuples(rows_source(spark, pd.DataFrame(rows), schema)) == rows
    assert rows_source(spark, [], schema).dtypes == [
        ("brand", "string"),
        ("n", "bigint"),
    ]
