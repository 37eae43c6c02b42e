"""Narrow, row-level transformations that require no shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    posexplode,
    posexplode_outer,
    struct,
    when,
)

from shelfscope.functions.columns import ColumnOrName
from shelfscope.functions.json_text import from_json, is_complete_json, to_json


def project_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the named columns, in the given order."""
    return df.select(*columns)


def derive_columns(
    df: DataFrame, expressions: Mapping[str, Column], drop: Sequence[str] = ()
) -> DataFrame:
    """Add or replace columns, then drop the columns listed in ``drop``."""
    return df.withColumns(dict(expressions)).drop(*drop)


def drop_null_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (default: all). Empty strings are not null.

    Unlike ``dropna``, this uses a predicate that can be pushed down to Parquet scans.
    """
    return df.filter(
        " AND ".join(f"`{name}` IS NOT NULL" for name in columns or df.columns)
    )


def with_column_evaluated_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add an expensive column that is evaluated only once per row.

    Catalyst inlines a projected expression into every downstream filter that references it, but
    does not inline generator output.
    """
    return df.select("*", explode(F.array(expression)).alias(name))


def explode_with_position(
    df: DataFrame, array: ColumnOrName, out: str, outer: bool = False
) -> DataFrame:
    """Explode ``array`` into one row per element, as ``out``, with its 1-based position ``pos``.

    With ``outer``, rows with an empty or null array are kept, with ``pos`` 0.
    """
    generator = posexplode_outer if outer else posexplode
    exploded = df.select("*", generator(array).alias("pos", out))
    return exploded.withColumn("pos", expr("coalesce(pos + 1L, 0L)"))


def rows_to_json(
    df: DataFrame, fields: Sequence[ColumnOrName], out: str = "doc"
) -> DataFrame:
    """Serialize each row's ``fields`` to a JSON object in column ``out``."""
    return df.withColumn(out, to_json(struct(*fields)))


def rows_from_json(df: DataFrame, column: str, schema: str) -> DataFrame:
    """Parse a JSON column, replacing it with a ``parsed`` flag and the fields in ``schema``.

    If a document is not a single complete object, ``parsed`` is false and all its fields are null.
    """
    flagged = df.withColumn("parsed", is_complete_json(column, "{"))
    fields = when(col("parsed"), from_json(column, schema))
    other_cols = [name for name in flagged.columns if name != column]
    return with_column_evaluated_once(flagged, "_members", fields).select(
        *other_cols, "_members.*"
    )
