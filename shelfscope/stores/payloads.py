"""Write-once storage of each key's rows as a JSON array."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shelfscope.operators.folds import collect_json
from shelfscope.sources.keyed_table import KeyedTable


def add_json_payloads(
    table: KeyedTable,
    df: DataFrame,
    payload_columns: Sequence[str],
    order_by: Sequence[str],
    origin: str,
) -> None:
    """Append one row per new key, with its rows as a JSON array in ``payload`` and its ``origin``.

    Keys already in ``table`` are filtered out before aggregation and left unchanged, so the write
    is idempotent.
    """
    new_rows = table.unstored(df.select(table.key, *payload_columns).distinct())
    payloads = collect_json(new_rows, table.key, payload_columns, order_by)
    table.append(payloads.withColumn("origin", lit(origin)))
