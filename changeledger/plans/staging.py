"""Queries that audit tables against the source's constraints and enforce them when loading staged inserts."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeledger.jobs.loading import bulk_load, import_export, insert_if_absent
from changeledger.operators import audits
from changeledger.operators.dimensions import get_deleted_keys
from changeledger.operators.inserts import apply_defaults
from changeledger.payments import ACCOUNTS, MERCHANTS, TRANSACTIONS
from changeledger.plans.period import NOW
from changeledger.sources.inputs import get_input_path, read_input
from changeledger.sources.scratch import allocate_scratch_folder
from changeledger.sources.tables import WRITTEN_IN_COLUMN

_STAGING_SPECS = {"staged_txns": TRANSACTIONS, "staged_merchants": MERCHANTS}
_LOAD_TARGETS = {"staged_txns": "txn_export_new", "staged_merchants": "merchants"}


def apply_staging_defaults(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the staged transactions with default values applied to omitted columns."""
    filled_df = apply_defaults(
        read_input(spark, data_dir, "staged_txns"), TRANSACTIONS, now
    )
    key_column, *other_columns = TRANSACTIONS.column_names
    return filled_df.select("line_id", key_column, "id_generated", *other_columns)


def audit_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each required column of the staging tables and the ledger."""
    read = partial(read_input, spark, data_dir)
    table_specs = {**_STAGING_SPECS, "silver_ledger": TRANSACTIONS}
    return audits.union_table_findings(
        {
            name: audits.count_null_violations(read(name), spec)
            for name, spec in table_specs.items()
        }
    )


def audit_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged primary keys that are null, duplicated or already in the source table."""
    read = partial(read_input, spark, data_dir)
    return audits.union_table_findings(
        {
            name: audits.find_key_conflicts(
                read(name), read(_LOAD_TARGETS[name]), spec.key
            )
            for name, spec in _STAGING_SPECS.items()
        }
    )


def audit_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged values that violate the source's column types or check constraints."""
    read = partial(read_input, spark, data_dir)
    return audits.union_table_findings(
        {
            name: audits.find_domain_violations(read(name), spec)
            for name, spec in _STAGING_SPECS.items()
        }
    )


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts, exported transactions and ledger rows whose merchant does not exist."""
    read = partial(read_input, spark, data_dir)
    child_specs = {
        "accounts": ACCOUNTS,
        "txn_export_new": TRANSACTIONS,
        "silver_ledger": TRANSACTIONS,
    }
    references_df = audits.union_table_findings(
        {
            name: read(name).select(F.col(spec.key).alias("row_id"), "merchant_id")
            for name, spec in child_specs.items()
        }
    )
    return audits.find_orphans(
        references_df, "row_id", read("merchants"), "merchant_id"
    )


def audit_restricted_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants deleted in the CDC feed that are still referenced by accounts or transactions."""
    read = partial(read_input, spark, data_dir)
    child_dfs = {
        "account_count": read("accounts"),
        "transaction_count": read("txn_export_new"),
    }
    return audits.find_restricted_deletes(
        get_deleted_keys(read("cdc_messages"), MERCHANTS), "merchant_id", child_dfs
    )


def ledger_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, cardinality and skew of every ledger column."""
    return audits.profile_columns(read_input(spark, data_dir, "silver_ledger"))


def merchant_insert_if_absent(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Insert staged merchants missing from the merchants table and return it; ``is_new`` flags the inserted rows."""
    table_path = allocate_scratch_folder(spark, "merchants")
    imported_table = import_export(
        spark, get_input_path(data_dir, "merchants"), table_path, MERCHANTS
    )
    table = insert_if_absent(
        read_input(spark, data_dir, "staged_merchants"), table_path, MERCHANTS, now
    )
    is_new = F.col(WRITTEN_IN_COLUMN) > imported_table.version
    return (
        table.read(with_version=True)
        .withColumn("is_new", is_new)
        .drop(WRITTEN_IN_COLUMN)
    )


def staged_bulk_load(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Load the staged transactions into a copy of the newer export and return each staged row's load result."""
    scratch_dir = allocate_scratch_folder(spark, "load")
    import_export(
        spark,
        get_input_path(data_dir, "txn_export_new"),
        f"{scratch_dir}/transactions",
        TRANSACTIONS,
    )
    staged_df = read_input(spark, data_dir, "staged_txns")
    merchants_df = read_input(spark, data_dir, "merchants")
    return bulk_load(
        staged_df,
        merchants_df,
        f"{scratch_dir}/transactions",
        f"{scratch_dir}/refused",
        "staged_txns",
        now=now,
    )
