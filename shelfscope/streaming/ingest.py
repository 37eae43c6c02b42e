"""Ingest CSV export files as they arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr
from pyspark.sql.streaming import StreamingQuery

from shelfscope.plans.cleaning import ITEM_COLUMNS
from shelfscope.sources.csv_export import (
    RECORD_SCHEMA,
    read_export_lines,
    parse_records,
)
from shelfscope.streaming.running import start


def ingest_exports(
    spark: SparkSession,
    input_path: str,
    raw_table_path: str,
    file_name: Column | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append every record of the CSV files in ``input_path`` to the raw table exactly once.

    Each record includes its source file name. If a large file is delivered as a folder of part
    files, pass a ``file_name`` expression to use the folder name instead. Spark's file sink logs
    the files each batch commits, and readers see only those files.
    """
    source_name = col("_metadata.file_name") if file_name is None else file_name
    records = parse_records(
        read_export_lines(spark.readStream, input_path, source_name.alias("file_name"))
    )
    writer = records.writeStream.format("parquet").option("path", raw_table_path)
    return start(spark, writer, f"{raw_table_path}/_progress", interval)


def read_ingested_records(spark: SparkSession, raw_table_path: str) -> DataFrame:
    """Read the records written by ``ingest_exports``."""
    return spark.read.schema(f"file_name string, {RECORD_SCHEMA}").parquet(
        raw_table_path
    )


def build_ingestion_report(records: DataFrame) -> DataFrame:
    """Return the total and complete record counts and the date range for each file."""
    return records.groupBy("file_name").agg(
        count("*").alias("records"),
        expr(f"count({', '.join(ITEM_COLUMNS)})").alias("complete"),
        F.min("date_added").alias("first_added"),
        F.max("date_added").alias("last_added"),
    )
