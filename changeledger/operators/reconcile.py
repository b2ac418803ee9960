"""Reconcile the ledger with its source, and use quarantined changes to explain or repair discrepancies."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeledger.functions.compare import differing_fields, is_true, fields_equal
from changeledger.functions.numbers import sum_money
from changeledger.functions.times import timestamp_or_now, utc_date
from changeledger.operators.capture import DELETE, SNAPSHOT
from changeledger.operators.merge import (
    latest_per_key,
    drop_soft_deleted,
    merge_changes,
    join_versions,
    semi_join,
)
from changeledger.operators.quality import (
    get_latest_valid_changes,
    rejected_rows,
    tag_rejections,
    filter_valid_rows,
)
from changeledger.operators.skew import SkewProfile, salted_join
from changeledger.payments import (
    CHANGE_ORDER,
    INVALID_STATUS,
    LEDGER_COLUMNS,
    POSITION_COLUMNS,
    TRANSACTIONS,
)
from changeledger.sources.scratch import materialize

_KEY = TRANSACTIONS.key
_COMPARED_COLUMNS = ["merchant_id", "amount", "currency", "status", "created_at"]


def reconcile_with_source(
    export: DataFrame, ledger: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Return transactions that differ between the non-deleted ledger rows and an export taken at the same time."""
    source = export.withColumns(
        {"source_amount": F.col("amount"), "amount": F.round("amount", 2)}
    )
    pairs = source.alias("source").join(
        drop_soft_deleted(ledger).alias("ledger"), _KEY, "full_outer"
    )
    mismatched_fields = differing_fields("source", "ledger", _COMPARED_COLUMNS)
    finding = (
        F.when(F.isnull(f"ledger.{_KEY}"), "MISSING_IN_LEDGER")
        .when(F.isnull(f"source.{_KEY}"), "EXTRA_IN_LEDGER")
        .when(~fields_equal("source", "ledger", _COMPARED_COLUMNS), "MISMATCH")
    )
    findings = pairs.select(
        _KEY,
        finding.alias("finding"),
        F.when(finding == "MISMATCH", mismatched_fields).alias("differing_fields"),
        "source_amount",
        F.col("ledger.amount").alias("ledger_amount"),
    ).filter("finding IS NOT NULL")
    quarantined_keys = (
        quarantine.select(_KEY).distinct().withColumn("was_quarantined", F.lit(True))
    )
    return findings.join(quarantined_keys, _KEY, "left").withColumn(
        "was_quarantined", is_true("was_quarantined")
    )


def compare_daily_checksums(export: DataFrame, ledger: DataFrame) -> DataFrame:
    """Check whether the non-deleted ledger rows match the export's valid rows for each day and currency.

    Each side is aggregated to counts, totals and a checksum before the shuffle. This is far cheaper than
    ``reconcile_with_source``, which then only needs to run on the mismatched days.
    """
    checksum_cols = [_KEY, *_COMPARED_COLUMNS]
    in_source = F.col("in_source")
    source = filter_valid_rows(_validate_export(export)).select(
        *checksum_cols, F.lit(True).alias("in_source")
    )
    combined = source.unionByName(
        drop_soft_deleted(ledger).select(
            *checksum_cols, F.lit(False).alias("in_source")
        )
    )
    # Rows present on both sides cancel out under XOR. xxhash64 skips nulls, so null flags are hashed too.
    checksum_diff = F.bit_xor(F.xxhash64(*checksum_cols, *map(F.isnull, checksum_cols)))
    return combined.groupBy(
        utc_date("created_at").alias("transaction_date"), "currency"
    ).agg(
        F.count_if(in_source).alias("source_rows"),
        F.count_if(~in_source).alias("ledger_rows"),
        sum_money(F.when(in_source, F.col("amount"))).alias("source_amount"),
        sum_money(F.when(~in_source, F.col("amount"))).alias("ledger_amount"),
        (checksum_diff == 0).alias("agrees"),
    )


def build_corrections(
    export: DataFrame, ledger: DataFrame, exported_at: datetime
) -> DataFrame:
    """Build correction rows, timestamped ``exported_at``, that sync the ledger with the export.

    Transactions missing from the export are soft-deleted. Exported rows that fail validation produce no
    correction, just as a change with the same values would have been rejected.
    """
    columns = TRANSACTIONS.column_names
    export_ts = timestamp_or_now(exported_at)
    pairs = join_versions(
        drop_soft_deleted(ledger).select(columns),
        _validate_export(export),
        [_KEY],
        "full_outer",
    )
    is_deleted = F.isnull("new")
    return pairs.filter(
        F.isnull("new.rejection_reason") & ~fields_equal("old", "new", columns)
    ).select(
        *[
            F.when(is_deleted, F.col(f"old.{name}"))
            .otherwise(F.col(f"new.{name}"))
            .alias(name)
            for name in columns
        ],
        F.when(is_deleted, DELETE).otherwise(SNAPSHOT).alias("cdc_operation"),
        F.unix_millis(export_ts).alias("source_ts_ms"),
        is_deleted.alias("is_deleted"),
        export_ts.alias("ingested_at"),
    )


def triage_quarantine(quarantine: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count rejected changes by rejection reason and triage status. Duplicates from reruns count once.

    ``SUPERSEDED`` changes can be ignored, as the ledger has a change at least as recent. ``OUTSTANDING`` ones may
    be newer than the ledger row, ``NEVER_LOADED`` ones have no ledger row, and ``UNIDENTIFIED`` ones have no id.
    """
    changes = collapse_copies(quarantine).select(
        _KEY, "rejection_reason", "source_ts_ms", "first_quarantined_at"
    )
    ledger_versions = ledger.select(_KEY, F.struct("source_ts_ms").alias("stored"))
    joined = salted_join(
        changes,
        ledger_versions,
        [_KEY],
        ["source_ts_ms", "first_quarantined_at"],
        profile=SkewProfile(quarantine),
    )
    triage_status = (
        F.when(F.isnull(_KEY), "UNIDENTIFIED")
        .when(F.isnull("stored"), "NEVER_LOADED")
        .when(F.col("stored.source_ts_ms") >= F.col("source_ts_ms"), "SUPERSEDED")
        .otherwise("OUTSTANDING")
    )
    return joined.groupBy("rejection_reason", triage_status.alias("standing")).agg(
        F.count_distinct(_KEY).alias("transactions"),
        F.count("*").alias("rejected_changes"),
        F.min("first_quarantined_at").alias("first_quarantined_at"),
    )


def find_rows_blocked_by_rejects(ledger: DataFrame, validated: DataFrame) -> DataFrame:
    """Find non-deleted rows that are stale after merging ``validated`` because a newer change was rejected.

    Only transactions with a rejected change are merged.
    """
    output_cols = [_KEY, "merchant_id", "amount", "currency", "status"]
    rejects = rejected_rows(validated).select(
        _KEY, *CHANGE_ORDER, "rejection_reason", "is_deleted"
    )
    rejects = materialize(rejects.dropna(subset=[_KEY, "source_ts_ms"]), "rejects")
    affected_keys = rejects.select(_KEY).distinct()
    merged = merge_changes(
        semi_join(ledger, affected_keys, [_KEY]),
        semi_join(get_latest_valid_changes(validated), affected_keys, [_KEY]),
        _KEY,
    )
    current = drop_soft_deleted(merged).select(
        *output_cols, F.col("source_ts_ms").alias("ledger_ts_ms")
    )
    newer_rejects = salted_join(
        rejects, current, [_KEY], POSITION_COLUMNS, "inner"
    ).filter("source_ts_ms > ledger_ts_ms")
    stale_rows = newer_rejects.groupBy(output_cols).agg(
        F.count("*").alias("newer_rejects"),
        F.max(F.struct(*CHANGE_ORDER, "rejection_reason", "is_deleted")).alias("last"),
    )
    return stale_rows.select(
        *output_cols,
        "newer_rejects",
        F.col("last.source_ts_ms").alias("last_reject_ts_ms"),
        F.col("last.rejection_reason").alias("last_reason"),
        F.col("last.is_deleted").alias("delete_missed"),
    )


def collapse_copies(quarantine: DataFrame) -> DataFrame:
    """Deduplicate the quarantine to one row per rejected change, regardless of how many runs appended it."""
    return quarantine.groupBy(
        [c for c in quarantine.columns if c != "quarantined_at"]
    ).agg(
        F.count("*").alias("copies"),
        F.min("quarantined_at").alias("first_quarantined_at"),
        F.max("quarantined_at").alias("last_quarantined_at"),
    )


def repair_statuses(quarantine: DataFrame) -> DataFrame:
    """Return each transaction's latest quarantined change that is valid once its status is trimmed and uppercased."""
    invalid_rows = quarantine.filter(
        (F.col("rejection_reason") == INVALID_STATUS.reason) & F.isnotnull("status")
    )
    repaired = invalid_rows.select(LEDGER_COLUMNS).withColumn(
        "status", F.upper(F.trim("status"))
    )
    timestamp_cols = ["source_ts_ms", "ingested_at"]
    order_by = timestamp_cols + [
        name for name in LEDGER_COLUMNS if name not in (_KEY, *timestamp_cols)
    ]
    return latest_per_key(
        filter_valid_rows(tag_rejections(repaired, TRANSACTIONS.rules)),
        [_KEY],
        order_by,
    )


def _validate_export(export: DataFrame) -> DataFrame:
    amount = F.col("amount").cast(TRANSACTIONS.conformed_schema["amount"].dataType)
    return tag_rejections(export.withColumn("amount", amount), TRANSACTIONS.rules)
