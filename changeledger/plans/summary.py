"""Queries that build, refresh and report on the daily merchant summary."""

from __future__ import annotations

import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeledger.jobs.audit import audit_layers
from changeledger.jobs.catalog import CatalogLayers, run_into_catalog
from changeledger.jobs.ledger import import_ledger, merge_log
from changeledger.jobs.open_tables import publish_tables, read_as_external_engine
from changeledger.jobs.refresh import (
    HEALTHY_CONNECTOR_STATE,
    Locations,
    run_end_to_end,
    run_refresh,
)
from changeledger.jobs.serving import LEDGER_VIEW, SUMMARY_VIEW, run_sql
from changeledger.jobs.summary import rebuild_summary, refresh_summary
from changeledger.operators import kpis
from changeledger.operators.consistency import ledger_totals, summary_totals
from changeledger.operators.quality import get_valid_changes
from changeledger.operators.summary import (
    compute_restatement_ages,
    find_restatements,
    compute_summary_delta,
)
from changeledger.payments import MESSAGE_SCHEMA
from changeledger.plans.common import (
    daily_summary,
    create_empty_layers,
    create_layers_with_ledger,
    get_pending_upserts,
)
from changeledger.plans.period import BOOKS_CLOSED_THROUGH
from changeledger.sources.inputs import get_input_path, read_input
from changeledger.sources.scratch import materialize, allocate_scratch_folder
from changeledger.sources.streams import replay_as_stream
from changeledger.sources.tables import WRITTEN_IN_COLUMN, read_table
from changeledger.streaming.ledger import start_summarising


def gold_merchant_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and store daily settlements, refunds and net revenue per merchant and currency."""
    return rebuild_summary(
        spark,
        get_input_path(data_dir, "silver_ledger"),
        allocate_scratch_folder(spark, "summary"),
    ).read()


def scheduled_refresh(
    spark: SparkSession, data_dir: str, connector_state: str = HEALTHY_CONNECTOR_STATE
) -> DataFrame:
    """Run one ten-minute refresh cycle (health check, quarantine, ledger, summary) and return the summary."""
    return run_refresh(
        spark, create_layers_with_ledger(spark, data_dir), connector_state
    ).read()


def broker_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline: ingest broker messages, merge them and the existing raw log, and build the summary."""
    root = allocate_scratch_folder(spark, "layers")
    import_ledger(
        spark, get_input_path(data_dir, "silver_ledger"), Locations.under(root).ledger
    )
    earlier_logs = [get_input_path(data_dir, "bronze_changes")]
    return run_end_to_end(
        spark, get_input_path(data_dir, "cdc_messages"), root, earlier_logs=earlier_logs
    ).read()


def broker_to_catalog(
    spark: SparkSession, data_dir: str, table_format: str = "parquet"
) -> DataFrame:
    """Run the full pipeline into catalog tables in a new database, also accepting unwrapped messages."""
    database = f"changeledger_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {database} LOCATION :folder",
        args={"folder": allocate_scratch_folder(spark, "catalog")},
    )
    layers = CatalogLayers.within(database, table_format)
    layers.open_raw_log(spark).append(read_input(spark, data_dir, "bronze_changes"))
    layers.open_ledger(spark).append(read_input(spark, data_dir, "silver_ledger"))
    source_path = get_input_path(data_dir, "cdc_messages")
    state_path = allocate_scratch_folder(spark, "state")
    return run_into_catalog(spark, source_path, layers, state_path, accept_bare=True)


def publish_open_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ledger and summary before and after a merge, returning the control totals an external engine sees."""
    locations = create_layers_with_ledger(spark, data_dir)
    publish_root = allocate_scratch_folder(spark, "published")
    totals_builders = {LEDGER_VIEW: ledger_totals, SUMMARY_VIEW: summary_totals}

    def publish_and_get_totals(publication: int) -> DataFrame:
        publish_tables(
            spark,
            locations.ledger,
            *(f"{publish_root}/{name}" for name in totals_builders),
        )
        ledger_totals_df, summary_totals_df = (
            build_totals(
                read_as_external_engine(spark, f"{publish_root}/{name}")
            ).select(F.lit(name).alias("table_name"), "*")
            for name, build_totals in totals_builders.items()
        )
        return materialize(
            ledger_totals_df.union(summary_totals_df).select(
                F.lit(publication).alias("publication"), "*"
            ),
            "totals",
        )

    pre_merge_totals_df = publish_and_get_totals(1)
    merge_log(spark, locations.raw_log, locations.ledger, locations.quarantine)
    return pre_merge_totals_df.union(publish_and_get_totals(2))


def layer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a refresh, then check that the raw log, quarantine, ledger and summary are consistent."""
    locations = create_layers_with_ledger(spark, data_dir)
    run_refresh(spark, locations, HEALTHY_CONNECTOR_STATE)
    return audit_layers(spark, locations)


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh a stored summary after a merge; ``date_rewritten`` flags the rewritten partitions."""
    locations = create_layers_with_ledger(spark, data_dir)
    initial_summary = rebuild_summary(spark, locations.ledger, locations.summary)
    merge_log(spark, locations.raw_log, locations.ledger, locations.quarantine)
    summary = refresh_summary(
        spark, locations.ledger, locations.summary, retention=timedelta(0)
    )
    is_rewritten = F.col(WRITTEN_IN_COLUMN) > initial_summary.version
    return (
        summary.read(with_version=True)
        .withColumn("date_rewritten", is_rewritten)
        .drop(WRITTEN_IN_COLUMN)
    )


def stream_gold_summary(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Maintain the summary directly from broker messages replayed in micro-batches."""
    locations = create_empty_layers(spark, data_dir)
    messages_df = replay_as_stream(
        spark, get_input_path(data_dir, "cdc_messages"), MESSAGE_SCHEMA, batches
    )
    start_summarising(
        messages_df, locations.ledger, locations.summary, locations.state, drain=True
    ).awaitTermination()
    return read_table(spark, locations.summary)


def serve_gold_sql(
    spark: SparkSession, data_dir: str, statement: str = f"SELECT * FROM {SUMMARY_VIEW}"
) -> DataFrame:
    """Stores the summary and answers SQL on it, as the view ``merchant_daily_summary``."""
    summary = rebuild_summary(
        spark,
        get_input_path(data_dir, "silver_ledger"),
        allocate_scratch_folder(spark, "summary"),
    )
    return run_sql(spark, statement, {SUMMARY_VIEW: summary.location})


def gold_restatements(
    spark: SparkSession, data_dir: str, closed_through: date = BOOKS_CLOSED_THROUGH
) -> DataFrame:
    """Return the closed-period summary rows that merging the raw log would add, remove or change."""
    delta_df = compute_summary_delta(get_pending_upserts(spark, data_dir))
    return find_restatements(daily_summary(spark, data_dir), delta_df, closed_through)


def restatement_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age of the summary dates restated by each ingest date's changes."""
    return compute_restatement_ages(
        get_valid_changes(read_input(spark, data_dir, "bronze_changes"))
    )


def gold_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the daily summary to month, merchant and currency totals."""
    return kpis.roll_up_summary(daily_summary(spark, data_dir))


def gold_trailing_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's net revenue for the trailing and previous 7 days, and its 30-day refund rate."""
    return kpis.compute_rolling_metrics(daily_summary(spark, data_dir))


def top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten merchants by net revenue for each currency and month."""
    return kpis.rank_merchants(
        daily_summary(spark, data_dir), read_input(spark, data_dir, "merchants")
    )


def daily_volume_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a merchant's settled volume is an outlier relative to its median."""
    return kpis.find_volume_outliers(daily_summary(spark, data_dir))
