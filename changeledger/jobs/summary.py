"""The daily merchant summary table, partitioned by transaction date."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import SparkSession

from changeledger.jobs.ledger import open_ledger, read_ledger
from changeledger.jobs.maintenance import vacuum
from changeledger.operators.summary import build_merchant_daily_summary
from changeledger.payments import SUMMARY_SCHEMA
from changeledger.sources.commits import TableLayout
from changeledger.sources.tables import Table, parse_partition_date

SUMMARY_LAYOUT = TableLayout(date_column="transaction_date")

_LEDGER_FOLDERS_PROPERTY = "ledger_folders"


def create_summary_if_not_exists(spark: SparkSession, summary: str) -> None:
    """Create an empty summary table if it does not exist."""
    Table(spark, summary, SUMMARY_LAYOUT).declare(SUMMARY_SCHEMA)


def rebuild_summary(spark: SparkSession, ledger: str, summary: str) -> Table:
    """Fully rebuild the summary from the ledger, dropping date partitions that no longer have rows."""
    ledger_table = open_ledger(spark, ledger)
    summary_table = Table(spark, summary, SUMMARY_LAYOUT)
    ledger_df = (
        ledger_table.read() if ledger_table.exists else read_ledger(spark, ledger)
    )
    properties = {
        _LEDGER_FOLDERS_PROPERTY: ledger_table.folders if ledger_table.exists else None
    }
    summary_table.replace(
        summary_table.gathered(build_merchant_daily_summary(ledger_df)),
        marks=properties,
    )
    return summary_table


def refresh_summary(
    spark: SparkSession, ledger: str, summary: str, retention: timedelta | None = None
) -> Table:
    """Incrementally refresh the summary by recomputing only the date partitions that changed in the ledger.

    Both tables are partitioned by the same date, and the summary records the ledger folders it was built from.
    Diffing that list against the current folders gives the changed dates, regardless of intervening operations.
    If ``retention`` is set, the summary is then vacuumed with that retention period.
    """
    ledger_table = open_ledger(spark, ledger)
    summary_table = Table(spark, summary, SUMMARY_LAYOUT)
    processed_folders = summary_table.marks.get(_LEDGER_FOLDERS_PROPERTY)
    if processed_folders is None or not ledger_table.exists:
        summary_table = rebuild_summary(spark, ledger, summary)
    elif changed_dates := {
        parse_partition_date(folder)
        for folder in set(ledger_table.folders).symmetric_difference(processed_folders)
    }:
        recomputed_df = summary_table.gathered(
            build_merchant_daily_summary(ledger_table.read_dates(changed_dates))
        )
        properties = {_LEDGER_FOLDERS_PROPERTY: ledger_table.folders}
        summary_table.replace_folders(
            summary_table.folders_of(changed_dates),
            recomputed_df,
            operation="REPLACE DATES",
            marks=properties,
        )
    if retention is not None:
        vacuum(summary_table, retention)
    return summary_table
