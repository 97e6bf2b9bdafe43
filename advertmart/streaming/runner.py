"""Shared startup logic for streaming queries."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from advertmart.session import default_settings, limit_listing_tasks

# Rows can arrive weeks late and must still be counted, so state is never evicted. RocksDB keeps it
# on disk, where it can exceed memory, and changelog checkpointing uploads only per-batch changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query, resuming from ``checkpoint``.

    By default, the query processes all available data and stops. With a ``trigger_interval`` such
    as '5 minutes', it keeps running.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    limit_listing_tasks(spark)
    # A query copies the session config at startup, so these settings are needed only until then.
    with default_settings(spark, _STATE_SETTINGS):
        return writer.trigger(**trigger).start(checkpointLocation=checkpoint)
