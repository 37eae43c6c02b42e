"""Jobs that convert catalog rows to and from CSV and JSON."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfscope.cluster import new_run_dir
from shelfscope.jobs import shared_sql as sql
from shelfscope.plans.cleaning import ITEM_COLUMNS, read_items
from shelfscope.sources.csv_export import HEADER, RECORD_SCHEMA, validate_records
from shelfscope.sources.csv_files import read_csv, write_csv
from shelfscope.sources.documents import items_from_documents, items_to_documents
from shelfscope.sources.keyed_table import KeyedTable
from shelfscope.sources.layouts import KeyRangeLayout, Layout
from shelfscope.sources.tables import read_table


def csv_inferred_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the raw catalog to a new directory as CSV and read it back with schema inference.

    All values must round-trip unchanged, except empty strings, which become null. Use this to
    validate an export before sending it downstream.
    """
    folder = folder or new_run_dir(spark, "csv")
    raw_catalog = read_table(spark, data_dir, "catalog_rows")
    exported = raw_catalog.select(*ITEM_COLUMNS, "title", "price", "description")
    write_csv(exported, folder, lineSep="\n")
    loaded = read_csv(spark, folder, multiLine=True, lineSep="\n")
    # The type of an all-null column cannot be inferred, so restore it from the exported schema.
    null_columns = {
        name: lit(None).cast(dtype)
        for name, dtype in set(exported.dtypes) - set(loaded.dtypes)
        if loaded.filter(loaded[name].isNotNull()).isEmpty()
    }
    return loaded.withColumns(null_columns)


CSV_INFERRED_ROUND_TRIP_SQL = """
SELECT nullif(id, '') AS id, nullif(brand, '') AS brand, nullif(colors, '') AS colors, date_added,
    nullif(title, '') AS title, price, nullif(description, '') AS description
FROM catalog_rows
"""


def csv_quarantine(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Route CSV export lines to the ``accepted`` and ``quarantine`` tables; return the latter.

    Rejected lines keep their file name, line number and text, with the first matching ``reason``:
    bad_quoting, field_count, bad_date or missing_value.
    """
    folder = folder or new_run_dir(spark, "validated")
    source_fields = "file_name string, line_no bigint"
    accepted_schema = f"{source_fields}, {RECORD_SCHEMA}"
    quarantine_schema = f"{source_fields}, reason string, line_text string"
    accepted = KeyedTable(
        spark, f"{folder}/accepted", "file_name", accepted_schema, Layout()
    )
    line_layout = KeyRangeLayout(("line_no",))
    quarantine = KeyedTable(
        spark, f"{folder}/quarantine", "file_name", quarantine_schema, line_layout
    )
    lines = validate_records(read_table(spark, data_dir, "csv_lines"))
    accepted.replace(lines.filter("reason IS NULL").drop("reason", "line_text"))
    invalid_lines = lines.filter("reason IS NOT NULL")
    quarantine.replace(
        invalid_lines.select("file_name", "line_no", "reason", "line_text")
    )
    return quarantine.read()


CSV_FIELDS_SQL = rf"""(
    SELECT *, list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?|[^,]*)', 1),
        lambda field: nullif(
            if(starts_with(field, '"'),
               replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"'), field),
            '')) AS fields,
        {sql.parse_timestamp("fields[5]", "%Y-%m-%dT%H:%M:%SZ")} AS date_added
    FROM csv_lines WHERE line_text NOT IN ('', '{HEADER}'))"""

CSV_QUARANTINE_SQL = f"""
SELECT file_name, line_no,
    CASE WHEN NOT regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",][^,]*|))+')
             THEN 'bad_quoting'
         WHEN len(fields) <> 6 THEN 'field_count'
         WHEN fields[5] IS NOT NULL AND date_added IS NULL THEN 'bad_date'
         WHEN fields[1] || fields[2] || fields[4] || fields[5] IS NULL THEN 'missing_value'
    END AS reason,
    line_text
FROM {CSV_FIELDS_SQL} WHERE reason IS NOT NULL
"""


def rows_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each item to a JSON document."""
    return items_to_documents(read_items(spark, data_dir))


ROWS_TO_JSON_SQL = f"SELECT id, {sql.DOCUMENT} AS doc FROM {sql.ITEMS}"


def rows_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse JSON item documents into typed records, flagging malformed documents."""
    return items_from_documents(read_table(spark, data_dir, "json_lines"))


ROWS_FROM_JSON_SQL = f"""
WITH checked AS (
    SELECT line_id, coalesce(json_type({sql.valid_json("doc")}) = 'OBJECT', false) AS parsed,
        if(parsed, doc, NULL) AS item
    FROM json_lines)
SELECT line_id, parsed, {sql.ITEM_MEMBERS} FROM checked
"""
