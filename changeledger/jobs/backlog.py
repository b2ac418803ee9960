"""Ledger backfill over a backlog of ingest dates, with metrics for each daily run."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from changeledger.jobs.ledger import (
    to_stored_rows,
    create_ledger_if_not_exists,
    open_ledger,
)
from changeledger.jobs.merging import (
    collect_dates,
    parse_dates,
    remove_restored_from_archive,
    read_existing_rows,
    delete_and_insert,
)
from changeledger.jobs.quarantine import append_rejects
from changeledger.operators.backlog import (
    get_latest_daily_changes,
    get_final_ledger_rows,
    compute_run_metrics,
    with_daily_actions,
)
from changeledger.operators.merge import INSERT, UPDATE
from changeledger.operators.quality import validate_changes, prune_columns
from changeledger.payments import RAW_LOG_SCHEMA, TRANSACTIONS
from changeledger.sources.scratch import staged
from changeledger.sources.tables import Table, read_table

_RUNS_SCHEMA = (
    "ingest_date date, run_number int, input_rows bigint, rejected_rows bigint, source_rows bigint, "
    "rows_inserted bigint, rows_updated bigint, rows_ignored bigint, ledger_rows bigint"
)


def backfill_ledger(
    spark: SparkSession,
    log: str,
    ledger: str,
    quarantine: str,
    runs: str,
    *,
    through: date | None = None,
    days_per_commit: int = 31,
) -> Table:
    """Merge a raw log into the ledger as one run per ingest date, and return the run metrics table.

    ``through`` is the inclusive end date. It defaults to yesterday because today's data is still arriving. Runs are
    computed in batches of up to ``days_per_commit`` days, so the ledger is read once per batch instead of once per
    day. The ledger stores the last merged date, so an interrupted job resumes there without recording a day twice.
    """
    create_ledger_if_not_exists(spark, ledger)
    ledger_table = open_ledger(spark, ledger)
    runs_table = Table(spark, runs)
    runs_table.declare(_RUNS_SCHEMA)
    ingest_date = F.col("ingest_date")
    end_date = through or datetime.now(UTC).date() - timedelta(days=1)
    backlog_df = read_table(spark, log, RAW_LOG_SCHEMA).filter(ingest_date <= end_date)
    if "caught_up_through" in ledger_table.marks:
        backlog_df = backlog_df.filter(
            ingest_date > date.fromisoformat(ledger_table.marks["caught_up_through"])
        )

    pending_dates = sorted(
        row.ingest_date for row in backlog_df.select(ingest_date).distinct().collect()
    )
    ledger_row_count = ledger_table.read().count()
    for start in range(0, len(pending_dates), days_per_commit):
        batch_dates = pending_dates[start : start + days_per_commit]
        with staged(
            prune_columns(
                validate_changes(
                    backlog_df.filter(
                        ingest_date.between(batch_dates[0], batch_dates[-1])
                    )
                ),
                "ingest_date",
            ),
            "judged",
        ) as validated_df:
            append_rejects(validated_df, quarantine)
            ledger_row_count += _backfill_days(
                validated_df, batch_dates, ledger_table, ledger_row_count, runs_table
            )
    return runs_table


def _backfill_days(
    validated_df: DataFrame,
    batch_dates: list[date],
    ledger: Table,
    ledger_row_count: int,
    runs_table: Table,
) -> int:
    """Merge one batch of ingest dates into the ledger and return the number of rows inserted.

    Run metrics are written first: until the ledger commits, a retry produces the same metrics for the same dates.
    """
    previous_run_count = ledger.marks.get("daily_runs", 0)
    observation = Observation()
    progress = {
        "caught_up_through": batch_dates[-1].isoformat(),
        "daily_runs": previous_run_count + len(batch_dates),
    }
    existing_df = read_existing_rows(ledger, validated_df).select(
        TRANSACTIONS.key, "source_ts_ms", "stored_on"
    )
    observed_df = with_daily_actions(
        get_latest_daily_changes(validated_df), existing_df
    ).observe(
        observation,
        F.count_if(F.col("action") == INSERT).alias("inserted"),
        collect_dates(F.when(F.col("action") == UPDATE, F.col("stored.stored_on"))),
    )
    with staged(observed_df, "actions") as actions_df:
        previous_runs_df = runs_table.read().filter(
            F.col("ingest_date") < batch_dates[0]
        )
        runs_table.replace(
            previous_runs_df.unionByName(
                compute_run_metrics(
                    validated_df, actions_df, previous_run_count, ledger_row_count
                )
            )
        )
        upserts_df = to_stored_rows(get_final_ledger_rows(actions_df), ledger)
        delete_and_insert(
            ledger,
            parse_dates(observation.get["dates"]),
            upserts_df,
            upserts_df,
            checked=False,
            marks=progress,
        )
        remove_restored_from_archive(ledger, actions_df)
    return observation.get["inserted"]
