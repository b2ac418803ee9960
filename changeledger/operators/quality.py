"""Data quality validation that routes changes to the ledger or the quarantine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeledger.functions.numbers import safe_divide
from changeledger.operators.conform import conform
from changeledger.operators.merge import latest_per_key
from changeledger.operators.skew import salted_join
from changeledger.payments import (
    CHANGE_ID_COLUMNS,
    CHANGE_ORDER,
    LEDGER_COLUMNS,
    POSITION_COLUMNS,
    TRANSACTIONS,
)
from changeledger.spec import ValidationRule, TableSpec

NULL_MERCHANT_ID = ValidationRule("NULL_MERCHANT_ID", "merchant_id IS NULL")
UNKNOWN_MERCHANT = ValidationRule(
    "UNKNOWN_MERCHANT", "merchant_id IS NOT NULL AND merchant_known IS NULL"
)


def tag_rejections(changes: DataFrame, rules: Sequence[ValidationRule]) -> DataFrame:
    """Set ``rejection_reason`` to the first rule that each row violates, preserving any existing reason."""
    existing_reason = (
        F.col("rejection_reason")
        if "rejection_reason" in changes.columns
        else F.lit(None).cast("string")
    )
    reasons = [F.when(F.expr(rule.broken_when), rule.reason) for rule in rules]
    return changes.withColumn("rejection_reason", F.coalesce(existing_reason, *reasons))


def validate_changes(log: DataFrame, spec: TableSpec = TRANSACTIONS) -> DataFrame:
    """Conform a raw log and tag violations of the table's rules. Deletes are validated like any other change."""
    return tag_rejections(conform(log, spec), spec.rules)


def tag_merchant_violations(
    validated: DataFrame, reject_null: bool, merchants: DataFrame | None
) -> DataFrame:
    """Apply the opt-in foreign key checks for null merchants and, if ``merchants`` is given, unknown ones."""
    if reject_null:
        validated = tag_rejections(validated, [NULL_MERCHANT_ID])
    if merchants is None:
        return validated
    lookup = merchants.select("merchant_id", F.lit(True).alias("merchant_known"))
    tagged = tag_rejections(
        salted_join(validated, lookup, ["merchant_id"], POSITION_COLUMNS),
        [UNKNOWN_MERCHANT],
    )
    return tagged.select(validated.columns)


def prune_columns(validated: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the ledger and quarantine columns. ``raw_json`` dominates row size, so only rejected rows keep it."""
    rejected_json = F.when(F.isnotnull("rejection_reason"), F.col("raw_json")).alias(
        "raw_json"
    )
    return validated.select(
        *POSITION_COLUMNS,
        *LEDGER_COLUMNS,
        "rejection_reason",
        rejected_json,
        *extra_cols,
    )


def filter_valid_rows(validated: DataFrame) -> DataFrame:
    return validated.filter("rejection_reason IS NULL").drop("rejection_reason")


def rejected_rows(validated: DataFrame) -> DataFrame:
    return validated.filter("rejection_reason IS NOT NULL")


def get_valid_changes(log: DataFrame) -> DataFrame:
    return filter_valid_rows(validate_changes(log))


def get_latest_valid_changes(validated: DataFrame) -> DataFrame:
    """Return the latest valid change per transaction as a ledger row with its log position.

    Validation precedes deduplication, so a newer invalid change, even a delete, never supersedes a valid one.
    """
    return latest_per_key(
        filter_valid_rows(validated), [TRANSACTIONS.key], CHANGE_ORDER
    ).select(*LEDGER_COLUMNS, *POSITION_COLUMNS)


def drop_superseded(
    validated: DataFrame, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate for a ledger run in one pass, keeping all rejects and each transaction's latest valid change."""
    reject_keys = [
        F.when(F.isnotnull("rejection_reason"), F.col(name))
        for name in CHANGE_ID_COLUMNS
    ]
    return latest_per_key(
        validated, [TRANSACTIONS.key, *reject_keys], [*CHANGE_ORDER, *tie_breakers]
    )


def count_daily_outcomes(validated: DataFrame) -> DataFrame:
    """Count valid changes, and rejected changes by reason, for each ingest date."""
    outcome = F.coalesce("rejection_reason", F.lit("VALID")).alias("outcome")
    counts = validated.groupBy("ingest_date", outcome).agg(
        F.count("*").alias("changes"),
        F.count_distinct("transaction_id").alias("distinct_transactions"),
    )
    daily_total = F.sum("changes").over(Window.partitionBy("ingest_date"))
    return counts.withColumn("share", safe_divide(F.col("changes"), daily_total))
