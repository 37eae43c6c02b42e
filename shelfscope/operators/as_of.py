"""Point-in-time (as-of) lookups."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shelfscope.operators.slices import SlicedWindow, running_min


def min_as_of(
    probes: DataFrame, events: DataFrame, key_col: str, time_col: str, value_col: str
) -> DataFrame:
    """Return each distinct probe row with the minimum event value for its key as of its time.

    The value is null if there is no such event or the key is null. Both tables are unioned into one
    timeline with a running minimum, which avoids joining each probe to all earlier events.
    """
    valid_events = events.select(key_col, time_col, value_col).dropna(
        subset=[key_col, time_col]
    )
    timeline = valid_events.withColumn("_is_probe", lit(False)).unionByName(
        probes.withColumn("_is_probe", lit(True)), allowMissingColumns=True
    )
    tiebreak_cols = [name for name in probes.columns if name not in (key_col, time_col)]
    order_cols = [time_col, "_is_probe", value_col, *tiebreak_cols]
    window = SlicedWindow(timeline, [key_col], order_cols, may_drop_copies=True)
    probes_with_min = window.compute(_least=running_min(value_col)).filter("_is_probe")
    return probes_with_min.select(
        *probes.columns, col("_least").alias(value_col)
    ).distinct()
