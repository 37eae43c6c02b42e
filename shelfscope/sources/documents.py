"""Convert items to and from JSON documents.

Example: ``{"id":"a1","brand":"Acme","colors":["Red"],"dateAdded":"2026-01-15T09:30:00.000Z"}``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

from shelfscope.functions.times import parse_time
from shelfscope.functions.tokens import split_tokens
from shelfscope.operators.rows import rows_from_json, rows_to_json

DOCUMENT_SCHEMA = "id string, brand string, colors array<string>, dateAdded string"


def document_members(item: Column) -> list[Column]:
    """Return the JSON document fields for an item struct, in serialization order."""
    return [
        item["id"].alias("id"),
        item["brand"].alias("brand"),
        split_tokens(item["colors"]).alias("colors"),
        item["date_added"].alias("dateAdded"),
    ]


def items_to_documents(items: DataFrame) -> DataFrame:
    """Serialize each item to JSON, returning ``id`` and ``doc`` columns."""
    item = struct("id", "brand", "colors", "date_added")
    return rows_to_json(items, document_members(item)).select("id", "doc")


def items_from_documents(documents: DataFrame, column: str = "doc") -> DataFrame:
    """Replace a JSON column with ``parsed`` and the typed item columns (null if malformed)."""
    return with_typed_date(rows_from_json(documents, column, DOCUMENT_SCHEMA))


def with_typed_date(df: DataFrame) -> DataFrame:
    """Replace the ``dateAdded`` string with a ``date_added`` timestamp (null if invalid)."""
    return df.withColumn("date_added", parse_time("dateAdded", millis=True)).drop(
        "dateAdded"
    )
