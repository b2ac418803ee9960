"""Input tables for the built-in queries, stored as ``<name>.parquet`` files or folders under one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeledger import payments
from changeledger.sources.commits import HISTORY_SCHEMA
from changeledger.sources.streams import read_file_stream

SCHEMAS = {
    "cdc_messages": payments.MESSAGE_SCHEMA,
    "bronze_changes": payments.RAW_LOG_SCHEMA,
    "silver_ledger": payments.LEDGER_SCHEMA,
    "quarantine_log": f"{payments.LEDGER_SCHEMA}, rejection_reason string, quarantined_at timestamp",
    "txn_export_old": payments.TRANSACTIONS.schema,
    "txn_export_new": payments.TRANSACTIONS.schema,
    "merchants": payments.MERCHANTS.schema,
    "accounts": payments.ACCOUNTS.schema,
    "staged_txns": (
        "line_id bigint, transaction_id string, merchant_id string, amount decimal(28,6), currency string, "
        "status string, created_at timestamp, updated_at timestamp, omitted_columns array<string>"
    ),
    "staged_merchants": (
        "line_id bigint, merchant_id string, name string, fee_percentage decimal(12,6), created_at timestamp"
    ),
    "ledger_commits": HISTORY_SCHEMA,
    "storage_files": "file_path string, size_bytes bigint, modified_at timestamp",
}


def get_input_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(get_input_path(data_dir, name))


def read_input_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_file_stream(spark, get_input_path(data_dir, name), SCHEMAS[name])
