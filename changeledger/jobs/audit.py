"""Consistency audit across the stored layers.

A refresh reads each change once and updates the summary incrementally, so it cannot detect a missed change or an
incorrect aggregate. This job recomputes the expected contents of downstream layers from the raw log and the ledger.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeledger.functions.times import timestamp_or_now
from changeledger.jobs.ledger import open_ledger
from changeledger.jobs.merging import read_existing_rows
from changeledger.jobs.quarantine import read_quarantine
from changeledger.jobs.refresh import Locations
from changeledger.operators.consistency import (
    check_ledger,
    check_merged,
    check_quarantined,
    check_summary,
)
from changeledger.operators.quality import (
    validate_changes,
    rejected_rows,
    filter_valid_rows,
)
from changeledger.payments import RAW_LOG_SCHEMA, TRANSACTIONS
from changeledger.sources.lease import exclusive_run
from changeledger.sources.scratch import materialize
from changeledger.sources.tables import Table, read_table


def audit_layers(
    spark: SparkSession,
    locations: Locations,
    since: date | None = None,
    landed_before: datetime | None = None,
) -> DataFrame:
    """Return one row per check, with counts of rows checked and violations found. No tables are modified.

    ``since`` is the first ingest date to audit. If ingestion is still running, set ``landed_before`` to a time
    covered by the last refresh. The lease is held only while pinning the table versions, so the audit never sees
    a partial refresh and the checks do not block refreshes.
    """
    with exclusive_run(spark, locations.lease):
        ledger = open_ledger(spark, locations.ledger)
        summary = Table(spark, locations.summary)
    log_df = read_table(spark, locations.raw_log, RAW_LOG_SCHEMA)
    quarantine_df = read_quarantine(spark, locations.quarantine)
    if since:
        log_df = log_df.filter(F.col("ingest_date") >= since)
    if landed_before:
        log_df = log_df.filter(F.col("ingested_at") < timestamp_or_now(landed_before))

    validated_df = validate_changes(log_df)
    ledger_df = ledger.read()
    max_ts_df = (
        filter_valid_rows(validated_df)
        .groupBy(TRANSACTIONS.key)
        .agg(F.max("source_ts_ms").alias("source_ts_ms"))
    )
    latest_df = materialize(max_ts_df, "latest")
    checks = [
        check_ledger(ledger_df),
        check_merged(latest_df, read_existing_rows(ledger, latest_df)),
        check_quarantined(rejected_rows(validated_df), quarantine_df),
        check_summary(summary.read(), ledger_df),
    ]
    return reduce(DataFrame.union, checks)
