"""Timestamp and date expressions.

Catalog timestamps are ``timestamp_ntz`` values in UTC. Spark's formatting and difference functions
convert these through the session time zone, which shifts values that fall in a daylight-saving
gap. These expressions avoid those functions, so results don't depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, rtrim, unix_micros, when

from shelfscope.functions.columns import ColumnOrName, as_column

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_ISO_DATETIME_PREFIX = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"


def date_of(time: ColumnOrName) -> Column:
    """Return the date of a timestamp. Grouping by it is cheaper than grouping by ``day_key``."""
    return as_column(time).cast("date")


def day_key(time: ColumnOrName) -> Column:
    """Format a timestamp or date as ``yyyy-MM-dd``, the key format for storage and lookups."""
    return date_of(time).cast("string")


def age(time: ColumnOrName) -> Column:
    """Return the interval ``epoch - time``, for sorting latest first in a struct sort key."""
    return expr(_EPOCH) - as_column(time)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def epoch_seconds(time: ColumnOrName) -> Column:
    """Return the exact seconds since the Unix epoch."""
    return seconds_between(expr(_EPOCH), time)


def parse_time(text: ColumnOrName, millis: bool = False) -> Column:
    """Read ``2024-01-15T09:30:00Z`` or, with ``millis``, ``2024-01-15T09:30:00.000Z``.

    Any other spelling and any impossible time gives null.
    """
    text = as_column(text)
    pattern = _ISO_DATETIME_PREFIX + (r"\.\d{3}" if millis else "") + r"Z\z"
    return when(text.rlike(pattern), rtrim(text, lit("Z")).try_cast("timestamp_ntz"))


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a time-zone-aware ``timestamp`` to ``timestamp_ntz`` in UTC."""
    return expr(_EPOCH) + expr("INTERVAL 1 MICROSECOND") * unix_micros(timestamp)
