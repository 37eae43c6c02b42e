"""Helpers for building test inputs, exercising rare code paths and comparing results."""

import math
import os
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic import dataframe
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfscope.operators import joins, skew
from shelfscope.sources.tables import SCHEMAS


def get_dataset_dir(scale_factor: str) -> str:
    """Return the directory of the supplied dataset for a scale factor such as "sf0.01"."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the schema of input table ``table_name``."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    # Write to a hidden file and rename it, so a running stream never reads a partial file.
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(table, temp_path)
    temp_path.rename(path)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows in sorted order, converting arrays and structs to tuples."""
    return _sorted_rows(df.toArrow())


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert collect_sorted_tuples(actual) == collect_sorted_tuples(
        expected.select(*actual.columns)
    )


def assert_matches_sql(actual: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the DuckDB query result, ignoring row order."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected = run_sql(sql, data_dir)
    assert [(f.name, _normalize_type(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type(f.type)) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


@contextmanager
def large_input_behavior(spark: SparkSession) -> Iterator[None]:
    """Make small inputs behave like large ones: many partitions, hot keys, few broadcasts."""
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with patch.object(joins, "BROADCAST_BYTES", -1), patch.object(
        skew, "MIN_HOT_ROWS", 1
    ):
        for key, value in conf_overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key in conf_overrides:
                spark.conf.unset(key)


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


def crash_on_next_call(monkeypatch, target_class: type, method_name: str) -> None:
    """Patch a method so that its next call raises ``SimulatedCrash`` instead of running."""
    original = getattr(target_class, method_name)

    def crash_once(*_args, **_kwargs):
        monkeypatch.setattr(target_class, method_name, original)
        raise SimulatedCrash

    monkeypatch.setattr(target_class, method_name, crash_once)


def plan_of(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class Step(NamedTuple):
    """A "write" or "checkpoint" action, its DataFrame and the ``STEP_OWNER`` set when it ran."""

    action: str
    rows: DataFrame
    owner: str | None


STEP_OWNER = "tests.step_owner"


@contextmanager
def recorded_steps() -> Iterator[list[Step]]:
    """Record writes and checkpoints, whose lineage is missing from the final query plan."""
    steps = []

    def spy_on(target_class: type, method_name: str, action: str):
        original = getattr(target_class, method_name)

        def record_step(self, *args, **kwargs):
            df = self if isinstance(self, DataFrame) else self._df
            owner = df.sparkSession.sparkContext.getLocalProperty(STEP_OWNER)
            steps.append(Step(action, df, owner))
            return original(self, *args, **kwargs)

        return patch.object(target_class, method_name, record_step)

    with (
        spy_on(dataframe.DataFrame, "checkpoint", "checkpoint"),
        spy_on(DataFrameWriter, "parquet", "write"),
        spy_on(DataFrameWriter, "csv", "write"),
    ):
        yield steps


def get_file_mtimes(directory: str | Path) -> dict[str, int]:
    """Map every file under a directory to its modification time in nanoseconds."""
    files = filter(Path.is_file, Path(directory).rglob("*"))
    return {str(file): file.stat().st_mtime_ns for file in files}


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        [
            _to_hashable(sorted(v) if pa.types.is_map(column.type) else v)
            for v in column.to_pylist()
        ]
        for column in table.columns
    ]
    return sorted(zip(*columns), key=_sort_key)


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value


def _sort_key(value):
    if isinstance(value, tuple):
        return (1, tuple(map(_sort_key, value)))
    if value is None:
        return (0,)
    return (2,) if isinstance(value, float) and math.isnan(value) else (1, value)


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _normalize_type(dtype: pa.DataType):
    """Strip field names and nullability from a type, since they differ between engines."""
    return [
        _normalize_type(dtype.field(i).type) for i in range(dtype.num_fields)
    ] or str(dtype)
