"""JSON serialization and strict parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, lit, ltrim, xxhash64

from shelfscope.functions.columns import ColumnOrName, as_column

# JSON timestamps are truncated to milliseconds and marked as UTC.
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
_WRITE_OPTIONS = {
    "timestampFormat": _TIME_FORMAT,
    "timestampNTZFormat": _TIME_FORMAT,
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}
_STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def to_json(value: ColumnOrName) -> Column:
    """Serialize a struct or array to compact JSON, omitting null fields."""
    return F.to_json(value, _WRITE_OPTIONS)


def from_json(text: ColumnOrName, schema: str) -> Column:
    """Parse standard JSON into ``schema``, without Spark's syntax extensions."""
    return F.from_json(text, schema, _STRICT_OPTIONS)


def is_complete_json(text: ColumnOrName, start_char: str) -> Column:
    """Check that ``text`` is exactly one JSON value starting with ``start_char`` (``{`` or ``[``).

    Spark's parser returns partial results for truncated input and ignores trailing content. To
    detect both, wrap the text in an array with its hash as a sentinel: the hash is parsed as the
    second element only if the entire text was consumed as a single value. Never returns null.
    """
    text = as_column(text)
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(',"'), sentinel, lit('"]'))
    trailing_elements = F.slice(from_json(wrapped, "array<string>"), 2, 2)
    has_start_char = ltrim(text, lit(" \t\r\n")).startswith(start_char)
    return has_start_char & trailing_elements.eqNullSafe(array(sentinel))
