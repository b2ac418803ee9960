"""Setup helpers and base DataFrames shared by several queries."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from changeledger.jobs.ledger import import_ledger
from changeledger.jobs.refresh import Locations
from changeledger.operators.merge import get_upsert_pairs
from changeledger.operators.quality import validate_changes, get_latest_valid_changes
from changeledger.operators.summary import build_merchant_daily_summary
from changeledger.payments import TRANSACTIONS
from changeledger.sources.inputs import get_input_path, read_input
from changeledger.sources.scratch import materialize, allocate_scratch_folder


def create_empty_layers(spark: SparkSession, data_dir: str) -> Locations:
    """Allocate scratch locations for every layer downstream of the input raw log."""
    locations = Locations.under(allocate_scratch_folder(spark, "layers"))
    return replace(locations, raw_log=get_input_path(data_dir, "bronze_changes"))


def create_layers_with_ledger(spark: SparkSession, data_dir: str) -> Locations:
    """Allocate scratch layer locations and seed the ledger with a copy of the input ledger."""
    locations = create_empty_layers(spark, data_dir)
    import_ledger(spark, get_input_path(data_dir, "silver_ledger"), locations.ledger)
    return locations


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily merchant summary from the input ledger without writing it."""
    return build_merchant_daily_summary(read_input(spark, data_dir, "silver_ledger"))


def get_pending_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``old`` and ``new`` row of each transaction that merging the raw log would upsert."""
    changes = materialize(
        get_latest_valid_changes(
            validate_changes(read_input(spark, data_dir, "bronze_changes"))
        ),
        "changes",
    )
    return get_upsert_pairs(
        read_input(spark, data_dir, "silver_ledger"), changes, TRANSACTIONS.key
    )
