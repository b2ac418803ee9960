"""Select payments for manual review: likely duplicate charges, payments to inactive merchants and audit samples."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeledger.functions.compare import is_true
from changeledger.functions.numbers import floor_div, to_money_total
from changeledger.operators.history import join_version_as_of
from changeledger.operators.merge import drop_soft_deleted
from changeledger.operators.slicing import (
    SlicedGroups,
    next_row,
    previous,
    running_max,
    running_min,
    running_sum,
)
from changeledger.payments import ACTIVE


def find_repeated_payments(ledger: DataFrame, max_gap_seconds: int = 60) -> DataFrame:
    """Find sequences of equal payments to one merchant, each at most ``max_gap_seconds`` after the previous one.

    Uses a gaps-and-islands approach that compares only consecutive payments rather than all pairs.
    """
    match_keys = ["merchant_id", "currency", "amount"]
    output_cols = ["transaction_id", *match_keys, "status", "created_at"]
    payments = (
        drop_soft_deleted(ledger)
        .dropna(subset=["merchant_id", "currency", "created_at"])
        .select(output_cols)
    )
    groups = SlicedGroups(payments, match_keys, ["created_at", "transaction_id"])
    numbered = groups.scan(
        payments,
        before=previous("created_at"),
        after=next_row("created_at"),
        place=running_sum(F.lit(1)),
    )

    def is_within_gap(adjacent_col: str) -> Column:
        gap_micros = F.abs(
            F.unix_micros(f"{adjacent_col}.created_at") - F.unix_micros("created_at")
        )
        return is_true(gap_micros <= max_gap_seconds * 1_000_000)

    islands = groups.scan(
        numbered.filter(is_within_gap("before") | is_within_gap("after")),
        first=running_max(
            F.when(~is_within_gap("before"), F.struct("place", "transaction_id"))
        ),
        last_place=running_min(
            F.when(~is_within_gap("after"), F.col("place")), backwards=True
        ),
    )
    return islands.select(
        *output_cols,
        F.col("first.transaction_id").alias("first_transaction_id"),
        (F.col("last_place") - F.col("first.place") + 1).alias("group_size"),
        (F.col("place") - F.col("first.place") + 1).alias("attempt_number"),
    )


def find_inactive_merchant_payments(
    ledger: DataFrame, merchant_versions: DataFrame
) -> DataFrame:
    """Find non-deleted payments made while the merchant was deleted or inactive, with that state and its period."""
    state = (
        F.when(F.col("is_deleted"), "DELETED")
        .otherwise(F.col("status"))
        .alias("merchant_state")
    )
    states = merchant_versions.select("merchant_id", "valid_from", "valid_to", state)
    payments = drop_soft_deleted(ledger).select(
        "transaction_id", "merchant_id", "currency", "amount", "created_at"
    )
    joined = join_version_as_of(
        payments, states, "merchant_id", at="created_at", row_id="transaction_id"
    )
    return joined.select(
        *payments.columns, *(f"version.{name}" for name in states.columns[1:])
    ).filter(F.col("merchant_state") != ACTIVE)


def sample_by_monetary_unit(
    ledger: DataFrame, start: Decimal, interval: Decimal
) -> DataFrame:
    """Sample payments at fixed intervals of each currency's cumulative amount, ordered by transaction id.

    Larger payments are more likely to be selected, and the sample is deterministic for a given ledger.
    """
    if interval <= 0:
        raise ValueError("The sampling interval must be positive")
    output_cols = ["transaction_id", "merchant_id", "currency", "amount"]
    payments = drop_soft_deleted(ledger).filter("amount > 0").select(output_cols)
    groups = SlicedGroups(payments, ["currency"], ["transaction_id"])
    cumulative = groups.scan(payments, running_total=running_sum(F.col("amount")))
    total = to_money_total(F.col("running_total"))

    def count_points_up_to(amount: Column) -> Column:
        return F.greatest(floor_div(amount - start, F.lit(interval)) + 1, F.lit(0))

    # High-precision decimal division is slow, so count hits only for payments that span a sampling point.
    sampled = cumulative.filter(
        (total >= start) & (F.pmod(total - start, F.lit(interval)) < F.col("amount"))
    )
    hits = count_points_up_to(total) - count_points_up_to(total - F.col("amount"))
    return sampled.select(
        *output_cols, total.alias("running_total"), hits.alias("hits")
    )
