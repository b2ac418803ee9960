"""Merchant and account dimension queries: current state, version history and change enrichment."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from changeledger.jobs.dimensions import sync_account_directory, sync_merchants
from changeledger.operators.dimensions import build_merchant_history
from changeledger.plans.period import EXPORTED_MS
from changeledger.sources.inputs import read_input, read_input_stream
from changeledger.sources.scratch import allocate_scratch_folder
from changeledger.streaming.enrichment import ENRICHED_SCHEMA, start_enriching


def merchants_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the merchants table from its CDC topic, applying deletes as soft deletes."""
    read_table = partial(read_input, spark, data_dir)
    return sync_merchants(
        read_table("cdc_messages"),
        read_table("merchants"),
        allocate_scratch_folder(spark, "merchants"),
    ).read()


def account_directory_sync(
    spark: SparkSession, data_dir: str, exported_ms: int = EXPORTED_MS
) -> DataFrame:
    """Sync the account directory and return non-deleted accounts with their merchant's current name and status."""
    read_table = partial(read_input, spark, data_dir)
    location = allocate_scratch_folder(spark, "directory")
    messages = read_table("cdc_messages")
    return sync_account_directory(
        messages, read_table("accounts"), exported_ms, read_table("merchants"), location
    ).read()


def merchant_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each merchant's name, fee and status."""
    return build_merchant_history(read_input(spark, data_dir, "cdc_messages"))


def stream_merchant_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream valid changes from the raw log into a table, enriching them with merchant details."""
    read_table = partial(read_input, spark, data_dir)
    work_dir = allocate_scratch_folder(spark, "enrichment")
    start_enriching(
        read_input_stream(spark, data_dir, "bronze_changes"),
        read_table("bronze_changes"),
        read_table("merchants"),
        read_table("accounts"),
        f"{work_dir}/changes",
        f"{work_dir}/state",
        drain=True,
    ).awaitTermination()
    return spark.read.schema(ENRICHED_SCHEMA).parquet(f"{work_dir}/changes")
