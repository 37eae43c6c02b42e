"""Read Parquet input tables from a data directory and create DataFrames from local data."""

import re
from collections.abc import Iterable, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ITEM_SCHEMA = "id string, brand string, colors string, date_added timestamp_ntz"

# Each table is stored in the data directory as a file or directory called <name>.parquet.
SCHEMAS = {
    "catalog_rows": (
        f"{ITEM_SCHEMA}, title string, barcode string, merchant string, price double,"
        " date_seen timestamp_ntz, description string"
    ),
    "catalog_feed": f"message_id bigint, received_at timestamp_ntz, {ITEM_SCHEMA}",
    "csv_lines": "file_name string, line_no bigint, line_text string",
    "json_lines": "line_id bigint, doc string",
    "lookup_requests": (
        "request_id bigint, requested_at timestamp_ntz, route string, argument string"
    ),
    "store_entries": "snapshot_id bigint, store_key string, field_name string, payload string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, including files that arrive later."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a path to a single file but accepts a glob that matches it.
    escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(data_dir))
    return reader.parquet(f"{escaped_dir}/{{{name}.parquet}}")


def rows_source(
    spark: SparkSession, rows: Iterable[Sequence] | pd.DataFrame, schema: str
) -> DataFrame:
    """Create a DataFrame from tuples or a pandas DataFrame whose columns are in ``schema`` order.

    The rows are passed as an Arrow table, so Spark has size statistics when planning joins.
    """
    if isinstance(rows, pd.DataFrame):
        rows = rows.astype(object).where(rows.notna(), None).itertuples(index=False)
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
