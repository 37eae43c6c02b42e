"""Read catalog CSV exports, which have a header and one possibly malformed record per line.

Files are split into lines first, and Spark's CSV parser handles each line independently. As a
result, a truncated line cannot corrupt the next record, files of any size can be split across
tasks, and repeated headers in concatenated files are detected.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    btrim,
    col,
    concat,
    expr,
    from_csv,
    isnull,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from shelfscope.cluster import checkpoint
from shelfscope.functions.times import parse_time
from shelfscope.operators.joins import Lookup
from shelfscope.operators.rows import with_column_evaluated_once
from shelfscope.sources.csv_files import QUOTE_OPTIONS, read_csv

# Default column layout of an export.
HEADER = "id,brand,title,colors,dateAdded,price"
RECORD_COLUMNS = ("id", "brand", "title", "colors", "date_added", "price")
RECORD_SCHEMA = "id string, brand string, title string, colors string, date_added timestamp_ntz, price double"

_FIELDS = HEADER.split(",")
_REQUIRED_FIELDS = {
    "id": "string",
    "brand": "string",
    "colors": "string",
    "dateAdded": "timestamp",
}
_PARSER_MAX_FIELDS = 20_480
# The parser stops at this character, so it is temporarily replaced by LF, which no line contains.
_PARSER_LINE_END = "\uffff"

_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_OPEN_QUOTE_PATTERN}"|[^",][^,]*+|)'
_UNCLOSED_QUOTE_PATTERN = rf"\A(?:{_FIELD_PATTERN},)*+{_OPEN_QUOTE_PATTERN}\z"
_VALID_QUOTING_PATTERN = rf"\A(?:{_FIELD_PATTERN},)*+{_FIELD_PATTERN}\z"
_VALID_RECORD_PATTERN = (
    rf"\A(?:{_FIELD_PATTERN},){{{len(RECORD_COLUMNS) - 1}}}{_FIELD_PATTERN}\z"
)
_LENIENT_FIELD_PATTERN = rf'(?:{_OPEN_QUOTE_PATTERN}"?+)?+[^,]*+'
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)\z"


def read_export_lines(
    reader: DataFrameReader | DataStreamReader, path: str, *extra_columns: Column
) -> DataFrame:
    """Read export files into a ``line_text`` column, accepting LF or CRLF line endings."""
    lines = reader.text(path, lineSep="\n")
    text = expr(r"if(endswith(value, '\r'), left(value, length(value) - 1), value)")
    return lines.select(*extra_columns, text.alias("line_text"))


def read_export(
    spark: SparkSession, path: str, require_header: bool = False
) -> DataFrame:
    """Read CSV files as typed records, resolving fields by name from each file's header.

    Raises ``ValueError`` if a header is missing ``id``, ``brand``, ``colors`` or ``dateAdded``.
    Unless ``require_header`` is set, a file whose first line names at most one of these fields is
    treated as headerless and read with the default layout. Malformed lines never fail the read;
    see ``parse_records``. Header detection requires an extra pass over the files.
    """
    file_path = col("_metadata.file_path").alias("_file")
    lines = read_export_lines(
        spark.read, path, file_path, col("_metadata.file_block_start").alias("_at")
    )
    layouts = checkpoint(_parse_headers(lines, require_header))
    missing_field_sql = " OR ".join(f"_places.{name} = 0" for name in _REQUIRED_FIELDS)
    invalid_file, num_fields, shared_layout = layouts.selectExpr(
        f"min(if({missing_field_sql}, _file, NULL))",
        f"max(greatest({', '.join(f'_places.{name}' for name in _FIELDS)}))",
        "if(min(_header) = max(_header), min(struct(_header, _places)), NULL)",
    ).first()
    if invalid_file:
        raise ValueError(
            f"the header of {invalid_file} lacks one of {', '.join(_REQUIRED_FIELDS)}"
        )

    if shared_layout:
        # All files share one header, so inline it as literals to avoid a join.
        header, positions = shared_layout
        literals = (
            lit(position).alias(name) for name, position in positions.asDict().items()
        )
        lines = lines.withColumns(
            {"_header": lit(header), "_places": struct(*literals)}
        )
    else:
        lines = Lookup(layouts, "_file").attach(lines)
    records = lines.filter("line_text NOT IN ('', _header)")
    parsed = with_column_evaluated_once(
        records, "_values", _values(col("line_text"), num_fields or 1)
    )
    fields = (expr(f"get(_values, _places.{name} - 1) AS {name}") for name in _FIELDS)
    return _cast_fields(parsed.select(struct(*fields).alias("_fields"))).drop("_fields")


def read_multiline_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the four item columns by name from well-formed CSV that may have multiline fields.

    Multiline files are not splittable, so each is read by a single task. All files must have the
    same header. Any timestamp Spark can parse is accepted, and the time zone defaults to UTC.
    """
    options = {"inferSchema": False, "enforceSchema": False, "multiLine": True}
    df = read_csv(spark, path, types=_REQUIRED_FIELDS, **options)
    return df.selectExpr("id", "brand", "colors", "dateAdded AS date_added")


def parse_records(lines: DataFrame) -> DataFrame:
    """Replace ``line_text`` in the default layout with typed columns, in batch or streaming mode.

    Empty lines and headers are skipped, and extra fields are ignored. Missing, empty and
    unparseable fields become null. An unclosed quote extends to the end of its line.
    """
    return _with_parsed_record(lines).drop("line_text", "_fields")


def validate_records(lines: DataFrame) -> DataFrame:
    """Add the typed record columns and a rejection ``reason``, which is null for valid lines."""
    line = col("line_text")
    fields = col("_fields")
    format_error = when(line.rlike(_VALID_QUOTING_PATTERN), "field_count").otherwise(
        "bad_quoting"
    )
    any_missing = expr(
        " OR ".join(f"_fields.{name} IS NULL" for name in _REQUIRED_FIELDS)
    )
    reason = (
        when(~line.rlike(_VALID_RECORD_PATTERN), format_error)
        .when(fields["dateAdded"].isNotNull() & isnull("date_added"), "bad_date")
        .when(any_missing, "missing_value")
    )
    return _with_parsed_record(lines).withColumn("reason", reason).drop("_fields")


def _parse_headers(lines: DataFrame, require_header: bool) -> DataFrame:
    """Return each file's ``_header`` and 1-based field positions in ``_places`` (0 if absent)."""
    line = col("line_text")
    # Collapse lines that cannot be headers into one group to minimize the text shuffled.
    name_matches = (
        lower(line).contains(name.lower()).cast("int") for name in _REQUIRED_FIELDS
    )
    is_header_candidate = sum(name_matches) > 1
    numbered = lines.filter("_at = 0 AND line_text <> ''").select(
        "_file",
        when(is_header_candidate, line).otherwise("").alias("line_text"),
        monotonically_increasing_id().alias("_number"),
    )
    deduplicated = numbered.groupBy("_file", "line_text").agg(
        F.min("_number").alias("_number")
    )
    first_lines = deduplicated.groupBy("_file").agg(
        min_by("line_text", "_number").alias("line_text")
    )

    def split_header(header: Column) -> Column:
        fields = regexp_extract_all(
            concat(header, lit(",")), lit(f"({_LENIENT_FIELD_PATTERN}),")
        )
        return transform(fields, lambda field: btrim(field, lit('"')))

    required = lit([name.lower() for name in _REQUIRED_FIELDS])
    matched = array_intersect(split_header(lower(replace(line, lit(" ")))), required)
    header = when((size(matched) > 1) | lit(require_header), line).otherwise(HEADER)
    positions = (
        array_position("_names", name).cast("int").alias(name) for name in _FIELDS
    )
    headers = first_lines.select(
        "_file", header.alias("_header"), split_header(header).alias("_names")
    )
    return headers.select("_file", "_header", struct(*positions).alias("_places"))


def _values(line: Column, num_fields: int) -> Column:
    """Parse the first ``num_fields`` fields as strings, since the parser's casts are too lenient.

    The parser also fails on lines with too many fields and treats a trailing opening quote as
    literal text, so both cases are repaired first.
    """
    may_exceed_limit = octet_length(line) >= _PARSER_MAX_FIELDS
    truncated = regexp_replace(
        line, rf"(?s)\A((?:{_LENIENT_FIELD_PATTERN},){{{num_fields}}}).*", "$1"
    )
    line = when(may_exceed_limit, truncated).otherwise(line)
    has_unclosed_quote = line.endswith('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)
    line = when(has_unclosed_quote, concat(line, lit('"'))).otherwise(line)
    names = [f"field_{index}" for index in range(num_fields)]
    text = replace(line, lit(_PARSER_LINE_END), lit("\n"))
    parsed = from_csv(
        text, ", ".join(f"{name} string" for name in names), QUOTE_OPTIONS
    )
    return transform(array(parsed), lambda row: array(*(row[name] for name in names)))[
        0
    ]


def _with_parsed_record(lines: DataFrame) -> DataFrame:
    records = lines.filter(~col("line_text").isin("", HEADER))
    parsed = with_column_evaluated_once(
        records, "_values", _values(col("line_text"), len(_FIELDS))
    )
    fields = (col("_values")[index].alias(name) for index, name in enumerate(_FIELDS))
    return _cast_fields(parsed.withColumn("_fields", struct(*fields)).drop("_values"))


def _cast_fields(parsed: DataFrame) -> DataFrame:
    """Add typed record columns from the string values in ``_fields``."""
    price = col("_fields.price")
    return parsed.select(
        "*",
        *(
            replace(f"_fields.{name}", lit("\n"), lit(_PARSER_LINE_END)).alias(name)
            for name in ("id", "brand", "title", "colors")
        ),
        parse_time("_fields.dateAdded").alias("date_added"),
        when(price.rlike(_DECIMAL_PATTERN), price.try_cast("double")).alias("price"),
    )
