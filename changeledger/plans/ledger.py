"""Queries that create the ledger, merge the raw log into it and report on the results."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeledger.jobs.backlog import backfill_ledger
from changeledger.jobs.ledger import (
    archive_deleted,
    merge_log,
    read_ledger,
    reconstruct_as_of,
)
from changeledger.jobs.serving import LEDGER_VIEW, run_sql
from changeledger.operators.checks import CheckViolation
from changeledger.operators.conform import conform
from changeledger.operators.history import compute_net_changes
from changeledger.operators.quality import validate_changes, get_latest_valid_changes
from changeledger.payments import (
    LEDGER_CHECKS,
    LEDGER_COLUMNS,
    LEDGER_SCHEMA,
    RAW_LOG_SCHEMA,
    TRANSACTIONS,
)
from changeledger.plans.common import (
    create_empty_layers,
    create_layers_with_ledger,
    get_pending_upserts,
)
from changeledger.plans.period import ARCHIVE_CUTOFF_MS, AUDIT_TIMESTAMP
from changeledger.sources.commits import TableLayout
from changeledger.sources.inputs import get_input_path, read_input
from changeledger.sources.scratch import allocate_scratch_folder
from changeledger.sources.streams import replay_as_stream
from changeledger.sources.tables import Table
from changeledger.streaming.ledger import start_merge_stream


def silver_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load, creating the ledger from each transaction's latest valid change in the raw log."""
    layers = create_empty_layers(spark, data_dir)
    merge_log(spark, layers.raw_log, layers.ledger, layers.quarantine)
    return read_ledger(spark, layers.ledger)


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw log into the existing ledger, retaining soft deletes and ignoring stale changes."""
    layers = create_layers_with_ledger(spark, data_dir)
    merge_log(spark, layers.raw_log, layers.ledger, layers.quarantine)
    return read_ledger(spark, layers.ledger)


def stream_silver_merge(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Upsert the raw log into the existing ledger as a stream of micro-batches in arbitrary order."""
    layers = create_layers_with_ledger(spark, data_dir)
    log_stream = replay_as_stream(spark, layers.raw_log, RAW_LOG_SCHEMA, batches)
    start_merge_stream(
        [log_stream], layers.ledger, layers.quarantine, layers.state, drain=True
    ).awaitTermination()
    return read_ledger(spark, layers.ledger)


def merge_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw log in one run per ingest date and return each run's row counts."""
    layers = create_layers_with_ledger(spark, data_dir)
    runs_path = allocate_scratch_folder(spark, "runs")
    return backfill_ledger(
        spark,
        layers.raw_log,
        layers.ledger,
        layers.quarantine,
        runs_path,
        through=date.max,
    ).read()


def ledger_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = AUDIT_TIMESTAMP
) -> DataFrame:
    """Reconstruct the active ledger rows as known at ``moment`` in a separate snapshot table."""
    ledger_path = get_input_path(data_dir, "silver_ledger")
    log_path = get_input_path(data_dir, "bronze_changes")
    snapshot = reconstruct_as_of(
        spark, ledger_path, log_path, allocate_scratch_folder(spark, "as-of"), moment
    )
    return read_ledger(spark, snapshot.location)


def ledger_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net inserts, deletes and updates that merging the raw log applies to the active ledger rows."""
    return compute_net_changes(get_pending_upserts(spark, data_dir))


def soft_delete_archive(
    spark: SparkSession, data_dir: str, cutoff_ms: int = ARCHIVE_CUTOFF_MS
) -> DataFrame:
    """Archive expired soft deletes, merge the raw log and return ledger and archive rows labelled by ``stored_in``."""
    layers = create_layers_with_ledger(spark, data_dir)
    archive_path = allocate_scratch_folder(spark, "archive")
    archive_deleted(spark, layers.ledger, archive_path, cutoff_ms)
    merge_log(spark, layers.raw_log, layers.ledger, layers.quarantine)
    ledger_df = read_ledger(spark, layers.ledger).withColumn(
        "stored_in", F.lit("ledger")
    )
    return ledger_df.unionByName(
        read_ledger(spark, archive_path).withColumn("stored_in", F.lit("archive"))
    )


def ledger_write_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ledger's check constraint results for writing the raw log with and without the quality rules."""
    log_df = read_input(spark, data_dir, "bronze_changes")
    ungated_report_df = _attempt_write("ungated", conform(log_df, TRANSACTIONS))
    return ungated_report_df.unionByName(
        _attempt_write("gated", get_latest_valid_changes(validate_changes(log_df)))
    )


def serve_ledger_sql(
    spark: SparkSession, data_dir: str, statement: str = f"SELECT * FROM {LEDGER_VIEW}"
) -> DataFrame:
    """Answers SQL on the view ``ledger_transactions``, which has the soft-deleted rows too."""
    return run_sql(
        spark, statement, {LEDGER_VIEW: get_input_path(data_dir, "silver_ledger")}
    )


def _attempt_write(candidate: str, rows: DataFrame) -> DataFrame:
    """Try to append the rows to an empty table with the ledger's constraints and return one result per check."""
    table = Table(
        rows.sparkSession,
        allocate_scratch_folder(rows.sparkSession, candidate),
        TableLayout(checks=LEDGER_CHECKS),
    )
    table.declare(LEDGER_SCHEMA)
    violations, rows_checked = {}, F.col("rows_stored")
    try:
        table.append(rows.select(LEDGER_COLUMNS))
    except CheckViolation as exc:
        violations, rows_checked = exc.violations, F.lit(exc.rows_checked)
    check_results = [
        F.struct(
            F.lit(candidate).alias("candidate"),
            F.lit(name).alias("check_name"),
            rows_checked.cast("bigint").alias("rows_checked"),
            F.lit(violations.get(name, 0)).cast("bigint").alias("violations"),
            F.lit(not violations).alias("write_accepted"),
            "rows_stored",
        )
        for name in LEDGER_CHECKS
    ]
    return (
        table.read()
        .agg(F.count("*").alias("rows_stored"))
        .select(F.inline(F.array(*check_results)))
    )
