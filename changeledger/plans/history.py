"""Transaction audit trails built from the raw log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeledger.operators.history import (
    extract_field_changes,
    compute_transition_times,
    build_version_history,
)
from changeledger.operators.lineage import resolve_current_ids, find_key_changes
from changeledger.operators.quality import get_valid_changes
from changeledger.sources.inputs import read_input


def transaction_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each transaction. Timestamp-only changes do not create a new version."""
    changes = get_valid_changes(read_input(spark, data_dir, "bronze_changes"))
    tracked_columns = ["merchant_id", "amount", "currency", "status", "is_deleted"]
    return build_version_history(changes, "transaction_id", tracked_columns)


def field_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level changes made by each update."""
    return extract_field_changes(read_input(spark, data_dir, "bronze_changes"))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the counts and durations of transaction status transitions per merchant."""
    return compute_transition_times(
        get_valid_changes(read_input(spark, data_dir, "bronze_changes"))
    )


def rekey_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the current id of each transaction whose primary key changed."""
    return resolve_current_ids(
        find_key_changes(read_input(spark, data_dir, "bronze_changes"))
    )
