"""Batch and streaming queries that monitor the CDC feed and payment activity."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeledger.operators import feed_health, sketches
from changeledger.operators.quality import get_valid_changes
from changeledger.payments import POSITION_COLUMNS, TRANSACTIONS, TRANSACTIONS_TOPIC
from changeledger.plans.period import NOW
from changeledger.sources.inputs import read_input, read_input_stream
from changeledger.sources.scratch import allocate_scratch_folder
from changeledger.sources.tables import read_table
from changeledger.streaming.refunds import start_refund_matching
from changeledger.streaming.timeouts import read_alerts, start_pending_alerts
from changeledger.streaming.windows import start_merchant_velocity, start_reject_rates


def feed_freshness(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Report the latest message and the lag for each topic partition."""
    return feed_health.compute_partition_freshness(
        read_input(spark, data_dir, "cdc_messages"), now
    )


def capture_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure change latency from the database to the connector and from the connector to the broker."""
    return feed_health.compute_delivery_latency(
        read_input(spark, data_dir, "cdc_messages")
    )


def keys_across_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that were sent to multiple partitions, so their changes may arrive out of order."""
    return feed_health.find_multi_partition_keys(
        read_input(spark, data_dir, "cdc_messages")
    )


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes redelivered to the broker and measure the delay since their first delivery."""
    return feed_health.summarise_redeliveries(
        read_input(spark, data_dir, "cdc_messages")
    )


def commit_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions for which a merge would keep a change other than the last one committed."""
    return feed_health.find_order_conflicts(
        get_valid_changes(read_input(spark, data_dir, "bronze_changes"))
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges missing from both the raw log and the broker."""
    broker_offsets_df = read_input(spark, data_dir, "cdc_messages").select(
        "topic", *POSITION_COLUMNS
    )
    log_offsets_df = read_input(spark, data_dir, "bronze_changes").select(
        F.lit(TRANSACTIONS_TOPIC), *POSITION_COLUMNS
    )
    return feed_health.find_offset_gaps(broker_offsets_df.union(log_offsets_df))


def change_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that are inconsistent with the previous change to the same transaction."""
    return feed_health.find_continuity_breaks(
        read_input(spark, data_dir, "bronze_changes")
    )


def late_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion lag and the number of out-of-order changes per ingest date."""
    return feed_health.compute_daily_lateness(
        read_input(spark, data_dir, "bronze_changes")
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types in the raw messages, including those that the fixed schema drops."""
    return feed_health.detect_schema_drift(
        read_input(spark, data_dir, "bronze_changes"), TRANSACTIONS.image_schema
    )


def approx_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct transactions and merchants changed per day and week, for sizing merges."""
    return sketches.estimate_changed_key_counts(
        read_input(spark, data_dir, "bronze_changes")
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the transactions and merchants that account for at least 1% of all changes."""
    return sketches.find_hot_keys(read_input(spark, data_dir, "bronze_changes"))


def stream_reject_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the message rejection rate per ten-minute tumbling window."""
    return _run_stream_to_completion(
        start_reject_rates, read_input_stream(spark, data_dir, "cdc_messages")
    )


def stream_merchant_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each merchant's new payments over a one-hour sliding window."""
    return _run_stream_to_completion(
        start_merchant_velocity, read_input_stream(spark, data_dir, "bronze_changes")
    )


def stream_pending_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that were, or still are, pending for more than a day."""
    return _run_stream_to_completion(
        start_pending_alerts,
        read_input_stream(spark, data_dir, "bronze_changes"),
        read_alerts,
    )


def stream_refund_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match settlements to the refunds that followed within a week."""
    return _run_stream_to_completion(
        start_refund_matching, read_input_stream(spark, data_dir, "bronze_changes")
    )


def _run_stream_to_completion(
    start_query: Callable[..., StreamingQuery],
    stream: DataFrame,
    read_result: Callable = read_table,
) -> DataFrame:
    """Run a streaming query until all available input is processed and return its output table."""
    scratch_dir = allocate_scratch_folder(stream.sparkSession, "monitor")
    start_query(
        stream, f"{scratch_dir}/result", f"{scratch_dir}/state", drain=True
    ).awaitTermination()
    return read_result(stream.sparkSession, f"{scratch_dir}/result")
