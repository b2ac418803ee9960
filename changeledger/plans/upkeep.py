"""Table maintenance queries: commit history, compaction reports and vacuum candidates."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeledger.jobs.maintenance import get_latest_commits
from changeledger.operators.upkeep import (
    compute_daily_file_counts,
    summarise_small_files,
    find_unused_files,
)
from changeledger.plans.period import LEDGER_CLOSED_AT
from changeledger.sources.files import TARGET_FILE_BYTES
from changeledger.sources.inputs import get_input_path, read_input


def history_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger's five latest commits."""
    return get_latest_commits(spark, get_input_path(data_dir, "ledger_commits"))


def vacuum_candidates(
    spark: SparkSession,
    data_dir: str,
    now: datetime = LEDGER_CLOSED_AT,
    retention: timedelta = timedelta(0),
    ledger_folder: str = "silver/transactions/",
) -> DataFrame:
    """Dry-run a vacuum: return the listed ledger files that are unreferenced and past the retention period."""
    ledger_files_df = read_input(spark, data_dir, "storage_files").filter(
        F.col("file_path").startswith(ledger_folder)
    )
    return find_unused_files(
        ledger_files_df, read_input(spark, data_dir, "ledger_commits"), now - retention
    )


def ledger_file_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ledger's active files at the end of each day to show whether compaction is keeping up."""
    return compute_daily_file_counts(read_input(spark, data_dir, "ledger_commits"))


def small_file_report(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Estimate how much compaction would reduce the file count in each object store folder."""
    return summarise_small_files(
        read_input(spark, data_dir, "storage_files"), target_bytes
    )
