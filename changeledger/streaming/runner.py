"""Streaming query startup and the shared file and ``foreachBatch`` sinks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from changeledger.jobs.maintenance import maintain_table
from changeledger.jobs.merging import upsert
from changeledger.session import temporary_settings
from changeledger.sources.tables import Table
from changeledger.streaming.days import build_daily_layout

TRIGGER_INTERVAL_SETTING = "spark.changeledger.triggerInterval"
DEFAULT_TRIGGER_INTERVAL = "5 seconds"
UPKEEP_BATCHES_SETTING = "spark.changeledger.upkeepBatches"
RETENTION_HOURS_SETTING = "spark.changeledger.streamRetentionHours"

# Without a watermark, state grows without bound, so keep it on disk. Explicit session settings take precedence.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state store's row count would add a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def append_to_files(
    df: DataFrame,
    folder: str,
    checkpoint: str,
    drain: bool,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to Parquet files. Spark's file sink logs committed files, so readers see each row once."""
    writer = (
        df.writeStream.format("parquet")
        .option("path", folder)
        .partitionBy(*partition_by)
    )
    return _start_query(df.sparkSession, writer, checkpoint, drain)


def for_each_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    checkpoint: str,
    drain: bool,
    table_locations: Sequence[str] = (),
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch. It must be idempotent, as a batch can be replayed after a failure.

    The output tables at ``table_locations`` are compacted periodically, and folders that this stream wrote and has
    since superseded are purged once their retention period expires.
    """
    conf = df.sparkSession.conf
    maintenance_interval = int(conf.get(UPKEEP_BATCHES_SETTING, "100"))
    retention = timedelta(hours=float(conf.get(RETENTION_HOURS_SETTING, "1")))

    def process_batch_with_maintenance(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch)
        if (batch_id + 1) % maintenance_interval == 0:
            for location in table_locations:
                if Table(batch.sparkSession, location).exists:
                    maintain_table(batch.sparkSession, location, retention)

    writer = df.writeStream.outputMode(output_mode).foreachBatch(
        process_batch_with_maintenance
    )
    return _start_query(df.sparkSession, writer, checkpoint, drain)


def upsert_windows(
    windows: DataFrame, keys: list[str], location: str, checkpoint: str, drain: bool
) -> StreamingQuery:
    """Upsert aggregates by ``window_start`` into a table, writing only the daily partitions each batch changes."""
    layout = build_daily_layout("unix_millis(window_start)", keys, nullable_keys=True)
    Table(windows.sparkSession, location, layout).declare(windows.schema)

    def process_batch(batch: DataFrame) -> None:
        upsert(Table(batch.sparkSession, location), batch)

    return for_each_batch(
        windows, process_batch, checkpoint, drain, [location], "update"
    )


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, drain: bool
) -> StreamingQuery:
    """Start a query that runs until stopped or, with ``drain``, until the currently available input is processed."""
    interval = spark.conf.get(TRIGGER_INTERVAL_SETTING, DEFAULT_TRIGGER_INTERVAL)
    trigger = {"availableNow": True} if drain else {"processingTime": interval}
    defaults = {
        name: value
        for name, value in _STATE_STORE_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    with temporary_settings(spark, defaults):
        return (
            writer.trigger(**trigger).option("checkpointLocation", checkpoint).start()
        )
