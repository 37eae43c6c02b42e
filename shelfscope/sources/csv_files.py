"""Read and write generic CSV files with a header and an explicit or inferred schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructField, StructType

from shelfscope.functions.times import to_utc_ntz

# RFC 4180: a quote inside a quoted field is doubled, and a backslash is a literal character.
QUOTE_OPTIONS = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"'}

_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    types: Mapping[str, str] | None = None,
    **options: object,
) -> DataFrame:
    """Read CSV files with a header, returning timestamps as UTC ``timestamp_ntz``.

    ``schema`` is applied by position. If omitted, it is inferred at the cost of a second pass, and
    ``types`` overrides the inferred type of the named columns, e.g. to keep an id such as ``007``
    a string. Pass ``multiLine=True`` if quoted fields may contain line breaks.
    """
    options = {
        "header": True,
        "inferSchema": True,
        "timeZone": "UTC",
        **QUOTE_OPTIONS,
        **options,
    }
    if schema is None:
        inferred = spark.read.options(**options).csv(path).schema
        overrides = {
            name: DataType.fromDDL(dtype) for name, dtype in (types or {}).items()
        }
        schema = StructType(
            [StructField(f.name, overrides.get(f.name, f.dataType)) for f in inferred]
        )
    df = spark.read.options(**options).schema(schema).csv(path)
    timestamp_columns = [name for name, dtype in df.dtypes if dtype == "timestamp"]
    return df.withColumns({name: to_utc_ntz(f"`{name}`") for name in timestamp_columns})


def write_csv(df: DataFrame, path: str, **options: object) -> None:
    """Write CSV files with a header to a new directory.

    Leading and trailing whitespace and microsecond precision are preserved. CSV cannot distinguish
    empty strings from nulls, so both are read back as null.
    """
    defaults = {
        "header": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "emptyValue": "",
        "timeZone": "UTC",
        "timestampFormat": _TIME_FORMAT,
        "timestampNTZFormat": _TIME_FORMAT,
    }
    df.write.options(**{**defaults, **QUOTE_OPTIONS, **options}).csv(path)
