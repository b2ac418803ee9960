"""Queries that quarantine, count and replay rejected changes, and repair the ledger after rejected or lost ones."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeledger.jobs.ledger import MERGED_IN, repair_from_export, replay_quarantine
from changeledger.jobs.quarantine import (
    append_rejects,
    deduplicate_quarantine,
    read_quarantine,
    split_by_rules,
)
from changeledger.operators import reconcile
from changeledger.operators.quality import count_daily_outcomes, validate_changes
from changeledger.payments import LEDGER_COLUMNS, POSITION_COLUMNS
from changeledger.plans.common import create_layers_with_ledger
from changeledger.plans.period import LEDGER_CLOSED_AT
from changeledger.sources.inputs import get_input_path, read_input
from changeledger.sources.scratch import allocate_scratch_folder


def quarantine_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw log's invalid changes, each tagged with the first rule it failed."""
    quarantine_path = allocate_scratch_folder(spark, "quarantine")
    append_rejects(
        validate_changes(read_input(spark, data_dir, "bronze_changes")), quarantine_path
    )
    return read_quarantine(spark, quarantine_path).drop("raw_json")


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and rejected changes per ingest date and rejection reason."""
    return count_daily_outcomes(
        validate_changes(read_input(spark, data_dir, "bronze_changes"))
    )


def strict_merchant_gate(
    spark: SparkSession,
    data_dir: str,
    reject_null: bool = True,
    reject_unknown: bool = True,
) -> DataFrame:
    """Split the raw log with the merchant rules also enabled and return every change with its validation result."""
    scratch_dir = allocate_scratch_folder(spark, "gate")
    accepted_table = split_by_rules(
        spark,
        get_input_path(data_dir, "bronze_changes"),
        f"{scratch_dir}/accepted",
        f"{scratch_dir}/rejected",
        reject_null_merchant=reject_null,
        known_merchants=(
            read_input(spark, data_dir, "merchants") if reject_unknown else None
        ),
    )
    all_changes_df = accepted_table.read().unionByName(
        read_quarantine(spark, f"{scratch_dir}/rejected"), allowMissingColumns=True
    )
    return all_changes_df.select(
        *POSITION_COLUMNS,
        "transaction_id",
        "merchant_id",
        "amount",
        "status",
        "rejection_reason",
    )


def quarantine_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the existing quarantine log, counting how many times each rejected change was appended."""
    output_path = allocate_scratch_folder(spark, "quarantine")
    return deduplicate_quarantine(
        spark, get_input_path(data_dir, "quarantine_log"), output_path
    ).read()


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the changes quarantined only for a misformatted status and return the merged ledger."""
    layers = create_layers_with_ledger(spark, data_dir)
    ledger = replay_quarantine(
        spark, get_input_path(data_dir, "quarantine_log"), layers.ledger
    )
    is_replayed = (F.col(MERGED_IN) == ledger.version).alias("replayed")
    return ledger.read().select(*LEDGER_COLUMNS, is_replayed)


def quarantine_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the quarantined changes superseded by later changes and those that still need manual review."""
    quarantine_df, ledger_df = (
        read_input(spark, data_dir, name)
        for name in ("quarantine_log", "silver_ledger")
    )
    return reconcile.triage_quarantine(quarantine_df, ledger_df)


def ledger_blocked_by_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that are active after a merge but stale because a newer change was rejected."""
    validated_df = validate_changes(read_input(spark, data_dir, "bronze_changes"))
    return reconcile.find_rows_blocked_by_rejects(
        read_input(spark, data_dir, "silver_ledger"), validated_df
    )


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the ledger and the export as of the same time, flagging quarantined transactions."""
    inputs = (
        read_input(spark, data_dir, name)
        for name in ("txn_export_old", "silver_ledger", "quarantine_log")
    )
    return reconcile.reconcile_with_source(*inputs)


def source_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ledger and export checksums per day and currency, avoiding a row-by-row comparison."""
    export_df, ledger_df = (
        read_input(spark, data_dir, name)
        for name in ("txn_export_old", "silver_ledger")
    )
    return reconcile.compare_daily_checksums(export_df, ledger_df)


def ledger_repair(
    spark: SparkSession, data_dir: str, exported_at: datetime = LEDGER_CLOSED_AT
) -> DataFrame:
    """Repair the ledger from the export as of the same time and return it; ``repaired`` flags the rows written."""
    layers = create_layers_with_ledger(spark, data_dir)
    ledger = repair_from_export(
        spark, get_input_path(data_dir, "txn_export_old"), layers.ledger, exported_at
    )
    is_repaired = (F.col(MERGED_IN) == ledger.version).alias("repaired")
    return ledger.read().select(*LEDGER_COLUMNS, is_repaired)
