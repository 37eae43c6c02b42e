"""Start streaming queries."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# State grows without bound when there is no watermark, so keep it on disk rather than on the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, such as "1 minute".

    Without an interval, the query processes all available input and then stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    # A query copies the session config when it starts. Don't override the caller's settings.
    unset_keys = [
        key for key in _STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    try:
        for key in unset_keys:
            spark.conf.set(key, _STATE_STORE_SETTINGS[key])
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
