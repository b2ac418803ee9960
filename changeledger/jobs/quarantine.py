"""The dead-letter table: one row per rejected change, with the first validation rule it failed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeledger.functions.times import timestamp_or_now
from changeledger.operators.merge import anti_join
from changeledger.operators.quality import (
    validate_changes,
    rejected_rows,
    prune_columns,
    tag_merchant_violations,
    filter_valid_rows,
)
from changeledger.operators.reconcile import collapse_copies
from changeledger.payments import (
    CHANGE_ID_COLUMNS,
    LEDGER_COLUMNS,
    POSITION_COLUMNS,
    QUARANTINE_SCHEMA,
    RAW_LOG_SCHEMA,
)
from changeledger.sources.scratch import staged
from changeledger.sources.tables import Table, create_empty_df, read_table


def append_rejects(
    validated_df: DataFrame, quarantine: str, now: datetime | None = None
) -> None:
    """Append rejected changes that are not yet quarantined, with their raw JSON. No-op if there are none."""
    table = Table(validated_df.sparkSession, quarantine)
    rejects_df = to_quarantine_rows(validated_df, now)
    if not table.exists:
        if not rejects_df.isEmpty():
            table.append(rejects_df)
    elif (new_rejects_df := find_new_rejects(rejects_df, table.read())) is not None:
        table.append(new_rejects_df)


def to_quarantine_rows(
    validated_df: DataFrame, now: datetime | None = None
) -> DataFrame:
    quarantined_at = timestamp_or_now(now).alias("quarantined_at")
    return rejected_rows(validated_df).select(
        *POSITION_COLUMNS,
        *LEDGER_COLUMNS,
        "rejection_reason",
        quarantined_at,
        "raw_json",
    )


def find_new_rejects(
    rejects_df: DataFrame,
    quarantined_df: DataFrame,
    min_ingested_micros: int | None = None,
) -> DataFrame | None:
    """Return rejects that are not yet quarantined, or None if ``rejects_df`` is empty.

    Pass ``min_ingested_micros``, their earliest ingestion time in epoch microseconds, to avoid an extra scan.
    """
    if min_ingested_micros is None:
        min_ingested_micros = rejects_df.agg(
            F.min(F.unix_micros("ingested_at"))
        ).first()[0]
    if min_ingested_micros is None:
        return None
    # Rows ingested before the earliest reject cannot match, so Parquet statistics can skip nearly all files.
    recent_df = quarantined_df.filter(
        F.col("ingested_at") >= F.timestamp_micros(F.lit(min_ingested_micros))
    )
    return anti_join(rejects_df, recent_df, CHANGE_ID_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """Return the quarantined changes, or an empty DataFrame if the table does not exist."""
    table = Table(spark, quarantine)
    return table.read() if table.exists else create_empty_df(spark, QUARANTINE_SCHEMA)


def deduplicate_quarantine(spark: SparkSession, source: str, destination: str) -> Table:
    """Write a copy of the quarantine with one row per change, removing duplicates left by reruns."""
    table = Table(spark, destination)
    table.replace(collapse_copies(read_table(spark, source)))
    return table


def split_by_rules(
    spark: SparkSession,
    log: str,
    accepted_path: str,
    quarantine: str,
    *,
    reject_null_merchant: bool = False,
    known_merchants: DataFrame | None = None,
) -> Table:
    """Write a log's accepted and rejected changes to separate tables, and return the accepted table.

    ``reject_null_merchant`` and ``known_merchants`` each add a foreign key check after the standard rules.
    """
    validated_df = validate_changes(read_table(spark, log, RAW_LOG_SCHEMA))
    table = Table(spark, accepted_path)
    with staged(
        tag_merchant_violations(
            prune_columns(validated_df), reject_null_merchant, known_merchants
        ),
        "gated",
    ) as tagged_df:
        table.replace(filter_valid_rows(tagged_df).drop("raw_json"))
        append_rejects(tagged_df, quarantine)
    return table
