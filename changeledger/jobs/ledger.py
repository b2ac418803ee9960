"""The ledger table: the latest valid state of each transaction, with soft deletes.

Rows are partitioned by the UTC date of ``created_at``. Each row also stores the raw log position of its change (null
for rows from other sources), which breaks ties between changes in the same millisecond across micro-batches.
``merged_in`` is the ledger version in which the change was merged.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeledger.functions.times import timestamp_or_now
from changeledger.jobs.merging import merge_into, move_to_archive
from changeledger.jobs.quarantine import append_rejects
from changeledger.operators.merge import (
    NOT_OLDER_CONDITION,
    drop_soft_deleted,
    merge_changes,
)
from changeledger.operators.quality import (
    drop_superseded,
    validate_changes,
    get_latest_valid_changes,
    prune_columns,
    filter_valid_rows,
)
from changeledger.operators.reconcile import build_corrections, repair_statuses
from changeledger.payments import (
    LEDGER_CHECKS,
    LEDGER_COLUMNS,
    LEDGER_SCHEMA,
    POSITION_COLUMNS,
    RAW_LOG_SCHEMA,
    TRANSACTIONS,
)
from changeledger.sources.commits import TableLayout
from changeledger.sources.scratch import staged
from changeledger.sources.tables import Table, read_table

LEDGER_LAYOUT = TableLayout(
    keys=[TRANSACTIONS.key],
    date_column="created_on",
    dated_by="unix_millis(created_at)",
    checks=LEDGER_CHECKS,
)
MERGED_IN = "merged_in"


def open_ledger(spark: SparkSession, location: str) -> Table:
    return Table(spark, location, LEDGER_LAYOUT)


def read_ledger(spark: SparkSession, location: str) -> DataFrame:
    """Read a ledger from a published table or plain Parquet files, including soft-deleted rows."""
    return read_table(spark, location, LEDGER_SCHEMA).select(LEDGER_COLUMNS)


def import_ledger(
    spark: SparkSession, source: str, ledger: str, file_format: str = "parquet"
) -> Table:
    """Initialize a ledger by copying an existing one without validation. No-op if the target exists."""
    table = open_ledger(spark, ledger)
    if not table.exists:
        source_df = read_table(spark, source, LEDGER_SCHEMA, file_format).select(
            LEDGER_COLUMNS
        )
        table.replace(table.gathered(to_stored_rows(source_df, table)), checked=False)
    return table


def create_ledger_if_not_exists(spark: SparkSession, ledger: str) -> None:
    """Create an empty ledger table if it does not exist."""
    schema = f"{LEDGER_SCHEMA}, source_partition bigint, source_offset bigint, {MERGED_IN} bigint"
    open_ledger(spark, ledger).declare(schema)


def merge_log(
    spark: SparkSession, log: str, ledger: str, quarantine_path: str
) -> Table:
    """Quarantine a raw log's invalid changes and merge the rest, creating the ledger if needed.

    A change overwrites the existing row, even a soft-deleted one, unless the change is older. Reruns are idempotent.
    """
    table = open_ledger(spark, ledger)
    apply_changes(
        prune_columns(validate_changes(read_table(spark, log, RAW_LOG_SCHEMA))),
        table,
        quarantine_path,
    )
    return table


def apply_changes(
    validated_df: DataFrame,
    ledger: Table,
    quarantine_path: str,
    update_condition: str = NOT_OLDER_CONDITION,
    tie_breakers: Sequence[str] = (),
) -> None:
    """Quarantine rejected changes and merge the latest valid change per key, reading the input only once.

    Both writes are idempotent, so a rerun recovers from a failure between them.
    """
    with staged(drop_superseded(validated_df, tie_breakers), "changes") as changes_df:
        append_rejects(changes_df, quarantine_path)
        merge_into(
            ledger,
            to_stored_rows(filter_valid_rows(changes_df), ledger),
            update_condition,
        )


def replay_quarantine(spark: SparkSession, quarantine_path: str, ledger: str) -> Table:
    """Repair and merge changes quarantined only for a misspelled status. The quarantine is not modified."""
    table = open_ledger(spark, ledger)
    with staged(
        repair_statuses(read_table(spark, quarantine_path)), "repaired"
    ) as repaired_df:
        merge_into(table, to_stored_rows(repaired_df, table))
    return table


def repair_from_export(
    spark: SparkSession, export_path: str, ledger: str, exported_at: datetime
) -> Table:
    """Reconcile the ledger with a source export to correct for missed changes. Rows newer than the export are kept."""
    table = open_ledger(spark, ledger)
    source_df = read_table(spark, export_path, TRANSACTIONS.schema)
    with staged(
        build_corrections(source_df, table.read(), exported_at), "corrections"
    ) as corrections_df:
        merge_into(
            table,
            to_stored_rows(corrections_df, table),
            f"old.source_ts_ms IS NULL OR {NOT_OLDER_CONDITION}",
        )
    return table


def archive_deleted(
    spark: SparkSession, ledger: str, archive_path: str, cutoff_ms: int
) -> Table:
    """Archive rows soft-deleted before the cutoff and return the archive table.

    Subsequent merges check the archive, so a late-arriving older change cannot restore a deleted row.
    """
    is_expired = F.col("is_deleted") & (F.col("source_ts_ms") < cutoff_ms)
    return move_to_archive(open_ledger(spark, ledger), archive_path, is_expired)


def reconstruct_as_of(
    spark: SparkSession,
    opening_ledger_path: str,
    log: str,
    destination: str,
    as_of: datetime,
) -> Table:
    """Write a point-in-time snapshot of active rows: the opening ledger plus changes ingested up to ``as_of``."""
    ingested_df = read_table(spark, log, RAW_LOG_SCHEMA).filter(
        F.col("ingested_at") <= timestamp_or_now(as_of)
    )
    snapshot_df = merge_changes(
        read_ledger(spark, opening_ledger_path),
        get_latest_valid_changes(validate_changes(ingested_df)),
        TRANSACTIONS.key,
    )
    table = open_ledger(spark, destination)
    table.replace(
        table.gathered(to_stored_rows(drop_soft_deleted(snapshot_df), table)),
        checked=False,
    )
    return table


def to_stored_rows(df: DataFrame, ledger: Table) -> DataFrame:
    """Project rows to the ledger's storage schema, setting ``merged_in`` to its next version."""
    position_cols = [
        (F.col(name) if name in df.columns else F.lit(None)).cast("bigint").alias(name)
        for name in POSITION_COLUMNS
    ]
    return df.select(
        *LEDGER_COLUMNS,
        *position_cols,
        F.lit(ledger.version + 1).cast("bigint").alias(MERGED_IN),
    )
