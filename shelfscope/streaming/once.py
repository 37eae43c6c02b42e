"""Exactly-once stream processing that tolerates duplicate deliveries and batch replays."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from shelfscope.cluster import checkpoint
from shelfscope.sources.keyed_table import KeyedTable
from shelfscope.streaming.running import start


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row only in the batch where it first appears. Requires update mode.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation
    combines them before the shuffle. In a stream, ``current_timestamp`` is the batch timestamp,
    which stays the same on replay.
    """
    timestamped = stream.withColumn("_batch_time", current_timestamp())
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        timestamped.groupBy(*stream.columns)
        .agg(is_new.alias("_new"))
        .filter("_new")
        .drop("_new")
    )


def write_exactly_once(
    stream: DataFrame,
    table: KeyedTable,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``write_batch(df, stamp)`` for each micro-batch produced by ``deduplicate_stream``.

    ``write_batch`` must end with a single write to ``table`` using that stamp, the 1-based batch
    number. The stamp is used to skip already committed batches that are replayed after a restart.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Consume the whole batch even on replay, because that is what commits its state.
        materialized_df = checkpoint(batch_df)
        if table.stamp <= batch_id:
            write_batch(
                _rebind_to_session(materialized_df, stream.sparkSession), batch_id + 1
            )
        table.drop_own_superseded()

    writer = (
        deduplicate_stream(stream)
        .writeStream.outputMode("update")
        .foreachBatch(process_batch)
    )
    return start(stream.sparkSession, writer, f"{table.path}/_progress", interval)


def _rebind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind a micro-batch to ``spark`` through a union with an empty DataFrame.

    Adaptive query execution is disabled in the stream's private session, so even a tiny result
    would be written as one file per shuffle partition.
    """
    return spark.createDataFrame([], df.schema).limit(0).union(df)
