"""Bulk loads of staged inserts into replicas of the source tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeledger.operators.inserts import (
    LOADED,
    get_rows_to_insert,
    apply_defaults,
    cast_to_source_types,
    validate_inserts,
)
from changeledger.payments import TRANSACTIONS
from changeledger.sources.scratch import materialize
from changeledger.sources.tables import Table, read_table
from changeledger.spec import TableSpec

_OUTCOME_COLUMNS = ["line_id", "outcome", "conflicts_with"]


def import_export(
    spark: SparkSession, export_path: str, location: str, spec: TableSpec
) -> Table:
    """Initialize a table from an export. No-op if the table exists."""
    table = Table(spark, location)
    if not table.exists:
        table.replace(read_table(spark, export_path, spec.schema))
    return table


def insert_if_absent(
    staged_df: DataFrame, location: str, spec: TableSpec, now: datetime | None = None
) -> Table:
    """Insert valid rows with new keys. Existing rows are kept on conflict, so a rerun inserts nothing."""
    table = Table(staged_df.sparkSession, location)
    table.append(
        get_rows_to_insert(apply_defaults(staged_df, spec, now), table.read(), spec)
    )
    return table


def bulk_load(
    staged_df: DataFrame,
    merchants_df: DataFrame,
    location: str,
    rejects_path: str,
    load_id: str,
    spec: TableSpec = TRANSACTIONS,
    now: datetime | None = None,
) -> DataFrame:
    """Load rows that pass all constraints, write the rest to the rejects table, and return each row's outcome.

    ``load_id`` identifies the batch in both tables' commit history, so a retry writes only what is missing.
    Rejected rows are committed first, and a retry derives its outcomes from them instead of revalidating.
    """
    table = Table(staged_df.sparkSession, location)
    rejects_table = Table(staged_df.sparkSession, rejects_path)
    commit_options = {"operation": f"LOAD {load_id}", "marks": {"last_load": load_id}}
    with_defaults_df = apply_defaults(
        staged_df, spec, now, seed=f"{table.location}:{load_id}"
    )
    is_loaded = F.col("outcome") == LOADED
    is_retry = _has_committed_operation(rejects_table, commit_options["operation"])
    if is_retry:
        prior_rejects_df = (
            rejects_table.read()
            .filter(F.col("load_id") == load_id)
            .select(_OUTCOME_COLUMNS)
        )
        outcomes_df = (
            cast_to_source_types(with_defaults_df, spec)
            .join(prior_rejects_df, "line_id", "left")
            .fillna(LOADED, "outcome")
        )
    else:
        outcomes_df = materialize(
            validate_inserts(with_defaults_df, table.read(), merchants_df, spec),
            "verdicts",
        )
        rejects_table.append(
            outcomes_df.filter(~is_loaded).withColumn("load_id", F.lit(load_id)),
            **commit_options,
        )
    if not (is_retry and _has_committed_operation(table, commit_options["operation"])):
        table.append(
            outcomes_df.filter(is_loaded).select(spec.column_names), **commit_options
        )
    return outcomes_df.select(_OUTCOME_COLUMNS)


def _has_committed_operation(table: Table, operation: str) -> bool:
    return (
        table.exists
        and not table.history().filter(F.col("operation") == operation).isEmpty()
    )
