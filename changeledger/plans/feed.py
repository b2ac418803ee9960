"""Queries that produce a CDC feed, ingest it and read the resulting raw log."""

from __future__ import annotations

import sys
from contextlib import redirect_stdout
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeledger import payments
from changeledger.jobs.publishing import publish_changes
from changeledger.jobs.raw_log import reparse_log, verify_log
from changeledger.operators.capture import capture_changes, build_snapshot_events
from changeledger.operators.conform import image_field
from changeledger.plans.period import EXPORTED_MS
from changeledger.sources.inputs import get_input_path, read_input, read_input_stream
from changeledger.sources.scratch import allocate_scratch_folder
from changeledger.streaming import landing


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the transactions topic as a stream and return the raw log, one row per message."""
    work_dir = allocate_scratch_folder(spark, "landing")
    messages = read_input_stream(spark, data_dir, "cdc_messages")
    landing.start_landing(
        messages, f"{work_dir}/log", f"{work_dir}/checkpoint", drain=True
    ).awaitTermination()
    return spark.read.schema(payments.RAW_LOG_SCHEMA).parquet(f"{work_dir}/log")


def bronze_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main after-image fields of every ingested change, and print the schema and a preview to stderr."""
    with redirect_stdout(sys.stderr):
        return verify_log(spark, get_input_path(data_dir, "bronze_changes"))


def bronze_reparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reparse the raw log to backfill ``channel`` and ``memo`` and recover messages with no payload envelope."""
    log_path = get_input_path(data_dir, "bronze_changes")
    output_path = allocate_scratch_folder(spark, "reparsed")
    reparsed = reparse_log(
        spark, log_path, output_path, "channel string, memo string"
    ).read()
    fields = [
        image_field(name).alias(name)
        for name in ("transaction_id", "amount", "status", "channel", "memo")
    ]
    return reparsed.select(
        *payments.POSITION_COLUMNS,
        "envelope",
        "cdc_operation",
        "source_ts_ms",
        *fields,
        "recovered",
    )


def cdc_snapshot_diff(
    spark: SparkSession, data_dir: str, ts_ms: int = EXPORTED_MS
) -> DataFrame:
    """Diff two snapshots of the transactions table into create, update and delete events."""
    old_snapshot, new_snapshot = (
        read_input(spark, data_dir, name)
        for name in ("txn_export_old", "txn_export_new")
    )
    return capture_changes(old_snapshot, new_snapshot, payments.TRANSACTIONS.key, ts_ms)


def cdc_initial_snapshot(
    spark: SparkSession, data_dir: str, ts_ms: int = EXPORTED_MS
) -> DataFrame:
    """Return a snapshot event for every row of the three captured tables, to bootstrap or restart a feed."""
    exports = [
        ("merchants", payments.MERCHANTS, "merchant_image"),
        ("accounts", payments.ACCOUNTS, "account_image"),
        ("txn_export_new", payments.TRANSACTIONS, "transaction_image"),
    ]
    events = [
        build_snapshot_events(
            read_input(spark, data_dir, name), spec.key, ts_ms
        ).select(
            F.lit(spec.topic(payments.TOPIC_PREFIX)).alias("topic"),
            F.col(spec.key).alias("row_id"),
            "cdc_operation",
            "source_ts_ms",
            F.col("after_image").alias(image_column),
        )
        for name, spec, image_column in exports
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), events
    )


def cdc_encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the snapshot diff events as JSON messages that the ingestion job can read."""
    key = payments.TRANSACTIONS.key
    output_path = allocate_scratch_folder(spark, "messages")
    messages = publish_changes(
        cdc_snapshot_diff(spark, data_dir),
        key,
        payments.TRANSACTIONS_TOPIC,
        output_path,
    )
    decoded_columns = [
        F.col(name).cast("string") for name in ("message_key", "message_value")
    ]
    return messages.select(key, "cdc_operation", "topic", *decoded_columns)


def cdc_route_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the broker's message stream into one log per captured table and return the combined logs."""
    work_dir = allocate_scratch_folder(spark, "routing")
    table_names = [spec.name for spec in payments.CAPTURED_TABLES]
    messages = read_input_stream(spark, data_dir, "cdc_messages")
    landing.start_routing(
        messages,
        payments.TOPIC_PREFIX,
        table_names,
        f"{work_dir}/logs",
        f"{work_dir}/checkpoint",
        drain=True,
    ).awaitTermination()
    routed = spark.read.schema(landing.ROUTED_SCHEMA).parquet(f"{work_dir}/logs")
    return routed.select(
        "table_name", *payments.POSITION_COLUMNS, "kafka_key", "raw_json", "broker_ts"
    )


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the broker's message stream and return the resulting log."""
    work_dir = allocate_scratch_folder(spark, "deduplication")
    messages = read_input_stream(spark, data_dir, "cdc_messages")
    query = landing.start_dropping_redeliveries(
        messages, f"{work_dir}/log", f"{work_dir}/checkpoint", drain=True
    )
    query.awaitTermination()
    return spark.read.schema(landing.DEDUPLICATED_SCHEMA).parquet(f"{work_dir}/log")
