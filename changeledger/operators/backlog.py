"""Single-pass processing of a multi-day backlog, equivalent to one ledger run per ingest date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeledger.operators.merge import IGNORE, INSERT, UPDATE, latest_per_key
from changeledger.operators.quality import filter_valid_rows
from changeledger.payments import (
    CHANGE_ORDER,
    LEDGER_COLUMNS,
    POSITION_COLUMNS,
    TRANSACTIONS,
)

_KEY = TRANSACTIONS.key


def get_latest_daily_changes(validated_changes: DataFrame) -> DataFrame:
    """Return the latest valid change per transaction and ingest date."""
    latest = latest_per_key(
        filter_valid_rows(validated_changes), [_KEY, "ingest_date"], CHANGE_ORDER
    )
    return latest.select(*LEDGER_COLUMNS, *POSITION_COLUMNS, "ingest_date")


def with_daily_actions(changes: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add each day's merge ``action`` and the existing ledger row (``stored``) to ``get_latest_daily_changes`` output.

    A row's timestamp never decreases, so each change is compared with the maximum preceding timestamp. The
    exception is a row whose initial timestamp is null, which is never updated.
    """
    stored = ledger.select(_KEY, F.struct("*").alias("stored"))
    key_window = Window.partitionBy(_KEY).orderBy("ingest_date")
    is_new = F.col("stored").isNull()
    source_ts = F.col("source_ts_ms")
    initial_ts = F.when(is_new, F.first(source_ts).over(key_window)).otherwise(
        F.col("stored.source_ts_ms")
    )
    max_previous_ts = F.max(source_ts).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    action = (
        F.when(is_new & (F.row_number().over(key_window) == 1), INSERT)
        .when(
            initial_ts.isNotNull()
            & (source_ts >= F.greatest(initial_ts, max_previous_ts)),
            UPDATE,
        )
        .otherwise(IGNORE)
    )
    return changes.join(stored, _KEY, "left").select(
        *changes.columns, "stored", action.alias("action")
    )


def get_final_ledger_rows(actions: DataFrame) -> DataFrame:
    """Return the final ledger row for each transaction inserted or updated by any of the runs."""
    applied = actions.filter(F.col("action") != IGNORE)
    return latest_per_key(applied, [_KEY], ["ingest_date"]).drop(
        "ingest_date", "action"
    )


def compute_run_metrics(
    validated_changes: DataFrame,
    actions: DataFrame,
    prior_run_count: int,
    prior_row_count: int,
) -> DataFrame:
    """Return one metrics row per run, continuing from ``prior_run_count`` runs and ``prior_row_count`` ledger rows."""
    input_counts = validated_changes.groupBy("ingest_date").agg(
        F.count("*").alias("input_rows"),
        F.count("rejection_reason").alias("rejected_rows"),
    )
    action_counts = actions.groupBy("ingest_date").agg(
        F.count("*").alias("source_rows"),
        F.count_if(F.col("action") == INSERT).alias("rows_inserted"),
        F.count_if(F.col("action") == UPDATE).alias("rows_updated"),
        F.count_if(F.col("action") == IGNORE).alias("rows_ignored"),
    )
    # There is only one row per day, so an unpartitioned window is safe.
    runs = input_counts.join(action_counts, "ingest_date", "left").fillna(0)
    date_window = Window.orderBy("ingest_date")
    return runs.select(
        "ingest_date",
        (F.row_number().over(date_window) + prior_run_count).alias("run_number"),
        *runs.columns[1:],
        (F.sum("rows_inserted").over(date_window) + prior_row_count).alias(
            "ledger_rows"
        ),
    )
