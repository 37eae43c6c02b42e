"""Convert results to and from key-value serving store entries ``(store_key, field_name, payload)``.

==================  =========================  =======================================
``recent:<day>``    ``id``, ``brand``,         the day's latest item as plain text
                    ``colors``
``count:<day>``     ``brandCount``             the day's brand counts as JSON pairs, or
                                               as delimited pairs in older snapshots
``color:<color>``   empty                      JSON array of the color's latest items
==================  =========================  =======================================

The readers pass through any extra columns, such as a snapshot ID.
"""

import re
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_and,
    coalesce,
    col,
    count,
    forall,
    isnotnull,
    lit,
    size,
    substr,
    when,
)

from shelfscope.functions.columns import lookup_key
from shelfscope.functions.json_text import from_json, is_complete_json
from shelfscope.functions.pairs import (
    pairs_from_delimited,
    pairs_from_json,
    pairs_to_json,
)
from shelfscope.functions.tokens import split_tokens
from shelfscope.operators.folds import explode_pairs
from shelfscope.operators.rows import (
    drop_null_rows,
    explode_with_position,
    with_column_evaluated_once,
)
from shelfscope.sources.documents import DOCUMENT_SCHEMA, with_typed_date
from shelfscope.sources.folders import SUCCESS_MARKER, Folder

# Key prefixes and field names that clients of the serving store rely on.
RECENT_PREFIX = "recent"
RECENT_FIELDS = ("id", "brand", "colors")
COUNT_PREFIX, COUNT_FIELD = "count", "brandCount"
COLOR_PREFIX, COLOR_FIELD = "color", ""

_LISTED_COLUMNS = ("pos", "id", "brand", "colors", "date_added", "n")

# Parquet readers ignore names that start with an underscore.
_EXPORT_HISTORY = "_exports"
_EXPORT_FILE = re.compile(rf"entries-part-.+\.parquet|{SUCCESS_MARKER}")


def to_key_value_entries(
    recent: DataFrame, counts: DataFrame, colors: DataFrame
) -> DataFrame:
    """Build store entries from each day's latest item and ``pairs``, and each color's ``payload``."""
    recent_entries = recent.select(
        lookup_key(RECENT_PREFIX, "day").alias("store_key"), *RECENT_FIELDS
    ).unpivot("store_key", list(RECENT_FIELDS), "field_name", "payload")
    count_entries = counts.select(
        lookup_key(COUNT_PREFIX, "day"), lit(COUNT_FIELD), pairs_to_json("pairs")
    )
    color_entries = colors.select(
        lookup_key(COLOR_PREFIX, "color"), lit(COLOR_FIELD), "payload"
    )
    return recent_entries.union(count_entries).union(color_entries)


def flatten_results(
    recent: DataFrame, counts: DataFrame, items: DataFrame, *extra_columns: str
) -> DataFrame:
    """Flatten all three result types into typed rows of ``store_key``, ``pos`` and an item or pair.

    ``recent`` and ``counts`` are the stored tables; ``items`` has one row per ``color`` and item.
    Item rows populate ``id``, ``brand`` and ``colors``, plus ``date_added`` for color keys. Pair
    rows populate ``brand`` and ``n``. An empty result produces one row with ``pos`` 0.
    """

    def build_key_columns(prefix: str, key: str) -> list:
        return [lookup_key(prefix, key).alias("store_key"), *extra_columns]

    latest_items = recent.withColumns({"pos": lit(1), "colors": split_tokens("colors")})
    pairs = explode_with_position(counts, "pairs", "pair", outer=True)
    result_dfs = [
        latest_items.select(
            *build_key_columns(RECENT_PREFIX, "day"), "pos", *RECENT_FIELDS
        ),
        pairs.select(*build_key_columns(COUNT_PREFIX, "day"), "pos", "pair.*"),
        items.select(
            *build_key_columns(COLOR_PREFIX, "color"),
            "pos",
            *RECENT_FIELDS,
            "date_added",
        ),
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), result_dfs
    )
    return combined.select("store_key", *extra_columns, *_LISTED_COLUMNS)


def export_entries(entries: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``output_dir`` with ``entries`` as a plain Parquet table and read it back.

    New files are staged and then moved into place; ``_SUCCESS`` is absent during the swap. The
    previous export is archived under ``_exports``, which readers ignore, to allow a rollback.
    Raises ``FileExistsError`` if the directory contains anything other than an export.
    """
    root = Folder(entries.sparkSession, output_dir)
    existing_files = sorted(set(root.names()) - {_EXPORT_HISTORY})
    if unexpected := [
        name for name in existing_files if not _EXPORT_FILE.fullmatch(name)
    ]:
        raise FileExistsError(
            f"{output_dir} holds {unexpected[0]}, which is no part of an export"
        )
    run_dir = f"{_EXPORT_HISTORY}/{uuid.uuid4().hex}"
    root.write(f"{run_dir}/new", entries)
    for name in existing_files:
        root.move(name, f"{run_dir}/replaced/{name}")
    for name in set(root.names(f"{run_dir}/new")) - {SUCCESS_MARKER}:
        root.move(f"{run_dir}/new/{name}", f"entries-{name}")
    root.move(f"{run_dir}/new/{SUCCESS_MARKER}", SUCCESS_MARKER)
    return entries.sparkSession.read.schema(entries.schema).parquet(output_dir)


def changed_entries(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the diff from ``before`` to ``after``, with an ``action`` of "set" or "delete"."""
    old_entries = before.withColumnRenamed("payload", "old_payload")
    joined = after.join(old_entries, ["store_key", "field_name"], "full")
    changed = joined.filter("NOT payload <=> old_payload")
    action = "if(payload IS NULL, 'delete', 'set') AS action"
    return changed.selectExpr("store_key", "field_name", "payload", action)


def find_corrupt_keys(entries: DataFrame) -> DataFrame:
    """Return each ``store_key`` that cannot be fully deserialized, along with its ``fault``.

    The fault is "unknown_key" for keys outside the three namespaces, "missing_field" if an expected
    field is absent, and "bad_payload" if a payload cannot be parsed.
    """
    key = col("store_key")
    field = col("field_name")
    is_count = key.startswith(f"{COUNT_PREFIX}:")
    is_color = key.startswith(f"{COLOR_PREFIX}:")
    expected_fields = (
        when(key.startswith(f"{RECENT_PREFIX}:"), lit(list(RECENT_FIELDS)))
        .when(is_count, lit([COUNT_FIELD]))
        .when(is_color, lit([COLOR_FIELD]))
    )
    is_parseable = (
        when(is_count, forall(_parse_count_payload()["n"], isnotnull).eqNullSafe(True))
        .when(is_color, forall(_parse_color_payload(), isnotnull).eqNullSafe(True))
        .otherwise(True)
    )
    is_valid_field = when(array_contains(expected_fields, field), is_parseable)
    group_columns = entries.drop("field_name", "payload").columns
    key_stats = (
        entries.withColumn("verdict", is_valid_field)
        .groupBy(*group_columns)
        .agg(count("verdict").alias("fields"), bool_and("verdict").alias("is_readable"))
    )
    fault = (
        when(expected_fields.isNull(), "unknown_key")
        .when(col("fields") < size(expected_fields), "missing_field")
        .when(~col("is_readable"), "bad_payload")
    )
    return key_stats.select(*group_columns, fault.alias("fault")).filter(
        "fault IS NOT NULL"
    )


def read_valid_recent_entries(entries: DataFrame) -> DataFrame:
    """Return ``day``, ``id``, ``brand`` and ``colors`` for ``recent`` keys with all fields set."""
    return drop_null_rows(_pivot_recent_fields(entries), RECENT_FIELDS)


def read_valid_count_entries(entries: DataFrame) -> DataFrame:
    """Return ``day`` and ``pairs`` for ``count`` payloads that parse completely."""
    payloads = _select_payloads(entries, COUNT_PREFIX, COUNT_FIELD, "day")
    parsed = with_column_evaluated_once(payloads, "pairs", _parse_count_payload())
    return parsed.filter(forall("pairs.n", isnotnull)).drop("payload")


def read_valid_color_entries(entries: DataFrame) -> DataFrame:
    """Return ``color``, ``payload`` and parsed ``documents`` for well-formed color payloads."""
    payloads = _select_payloads(entries, COLOR_PREFIX, COLOR_FIELD, "color")
    parsed = with_column_evaluated_once(payloads, "documents", _parse_color_payload())
    return parsed.filter(forall("documents", isnotnull))


def read_recent_entries(entries: DataFrame) -> DataFrame:
    """Return ``day``, ``id``, ``brand`` and ``colors`` per ``recent`` key, null where missing."""
    return _pivot_recent_fields(entries).withColumn("colors", split_tokens("colors"))


def read_json_counts(entries: DataFrame) -> DataFrame:
    """Explode JSON ``count`` payloads into one row per pair, dropping malformed payloads."""
    payloads = _select_payloads(entries, COUNT_PREFIX, COUNT_FIELD, "day")
    json_payloads = payloads.filter(col("payload").startswith("["))
    parsed = with_column_evaluated_once(
        json_payloads, "pairs", pairs_from_json("payload")
    )
    return explode_pairs(parsed.drop("payload"))


def read_delimited_counts(entries: DataFrame) -> DataFrame:
    """Explode delimited ``count`` payloads into one row per element."""
    payloads = _select_payloads(entries, COUNT_PREFIX, COUNT_FIELD, "day")
    delimited = payloads.filter(~col("payload").startswith("["))
    parsed = with_column_evaluated_once(
        delimited, "pairs", pairs_from_delimited("payload")
    )
    return explode_pairs(parsed.drop("payload"))


def read_color_entries(entries: DataFrame) -> DataFrame:
    """Apply ``explode_color_payloads`` to the entries in the ``color`` namespace."""
    return explode_color_payloads(
        _select_payloads(entries, COLOR_PREFIX, COLOR_FIELD, "color")
    )


def explode_color_payloads(payloads: DataFrame) -> DataFrame:
    """Explode each ``payload`` into one row per item, with its ``pos`` and ``status`` "item".

    A color cached with no items produces one row with status "empty", which is a valid result. A
    malformed payload produces one row with status "invalid" and must be recomputed.
    """
    parsed = with_column_evaluated_once(
        payloads, "_items", _parse_color_payload()
    ).drop("payload")
    status = (
        when(size("_items") == 0, "empty")
        .when(forall("_items", isnotnull), "item")
        .otherwise("invalid")
    )
    items = when(col("status") == "item", col("_items"))
    exploded = explode_with_position(
        parsed.withColumn("status", status), items, "_item", outer=True
    )
    return with_typed_date(
        exploded.select(*parsed.drop("_items").columns, "pos", "status", "_item.*")
    )


def _pivot_recent_fields(entries: DataFrame) -> DataFrame:
    recent_entries = _filter_by_namespace(entries, RECENT_PREFIX, "day")
    return recent_entries.groupBy(
        *recent_entries.drop("field_name", "payload").columns
    ).agg(
        *(
            F.max(when(col("field_name") == name, col("payload"))).alias(name)
            for name in RECENT_FIELDS
        )
    )


def _parse_count_payload() -> Column:
    """Parse a JSON or delimited ``payload`` into pairs; null if it is empty or malformed JSON."""
    payload = col("payload")
    delimited = when(
        ~payload.startswith("[") & (payload != ""), pairs_from_delimited(payload)
    )
    return coalesce(pairs_from_json(payload), delimited)


def _parse_color_payload() -> Column:
    """Parse ``payload`` into documents; null unless it is a complete JSON array."""
    documents = from_json("payload", f"array<struct<{DOCUMENT_SCHEMA}>>")
    return when(is_complete_json("payload", "["), documents)


def _filter_by_namespace(entries: DataFrame, prefix: str, key_column: str) -> DataFrame:
    """Filter entries to one namespace and extract the key suffix into ``key_column``."""
    filtered = entries.filter(col("store_key").startswith(f"{prefix}:"))
    return filtered.withColumn(
        key_column, substr("store_key", lit(len(prefix) + 2))
    ).drop("store_key")


def _select_payloads(
    entries: DataFrame, prefix: str, field: str, key_column: str
) -> DataFrame:
    return (
        _filter_by_namespace(entries, prefix, key_column)
        .filter(col("field_name") == field)
        .drop("field_name")
    )
