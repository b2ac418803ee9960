"""Financial reporting on the ledger: fees, balances, payouts, the revenue journal and pending amounts."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeledger.functions.compare import is_true
from changeledger.functions.numbers import to_money_total, sum_money
from changeledger.functions.times import utc_date, epoch_ms_to_utc_date
from changeledger.operators.history import join_version_as_of
from changeledger.operators.merge import (
    first_per_key,
    latest_per_key,
    drop_soft_deleted,
    semi_join,
)
from changeledger.operators.summary import GROUP_KEYS, SERIES_KEYS
from changeledger.payments import CHANGE_ORDER, PENDING, REFUNDED, SETTLED, TRANSACTIONS
from changeledger.sources.scratch import materialize

_KEY = TRANSACTIONS.key


def compute_monthly_fees(ledger: DataFrame, merchant_versions: DataFrame) -> DataFrame:
    """Sum monthly fees on settled transactions, using the rate in effect at creation and rounding each fee to cents.

    A transaction is unpriced if, at that time, its merchant had no version, was deleted or had no rate.
    """
    settled = (
        drop_soft_deleted(ledger)
        .filter(F.col("status") == SETTLED)
        .select(_KEY, *SERIES_KEYS, "amount", "created_at")
    )
    rate = F.when(~F.col("is_deleted"), F.col("fee_percentage")).alias("rate")
    rates = merchant_versions.select("merchant_id", "valid_from", rate)
    with_rates = join_version_as_of(
        settled, rates, "merchant_id", at="created_at", row_id=_KEY
    )
    month = F.trunc(utc_date("created_at"), "month").alias("billing_month")
    return with_rates.groupBy("merchant_id", month, "currency").agg(
        F.count("*").alias("settled_count"),
        sum_money("amount").alias("settled_volume"),
        F.count_if(F.isnull("version.rate")).alias("unpriced_count"),
        sum_money(F.round(F.col("amount") * F.col("version.rate"), 2)).alias(
            "total_fees"
        ),
    )


def compute_running_balances(summary: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute daily balances, posting net revenue to the merchant's oldest account in that currency, if any."""
    oldest_accounts = first_per_key(
        accounts, SERIES_KEYS, ["created_at", "account_id"]
    ).select(*SERIES_KEYS, "account_id")
    closing_balance = F.sum("net_revenue").over(
        Window.partitionBy(SERIES_KEYS).orderBy("transaction_date")
    )
    daily_balances = summary.dropna(subset=GROUP_KEYS).withColumn(
        "closing_balance", to_money_total(closing_balance)
    )
    return daily_balances.join(oldest_accounts, SERIES_KEYS, "left").select(
        *GROUP_KEYS,
        "account_id",
        to_money_total(F.col("closing_balance") - F.col("net_revenue")).alias(
            "opening_balance"
        ),
        "net_revenue",
        "closing_balance",
    )


def compute_daily_payouts(summary: DataFrame, min_payout: Decimal) -> DataFrame:
    """Pay out each day's balance if it reaches ``min_payout``; otherwise carry it forward to the next day.

    The carryover depends on every earlier payout, which a window frame cannot express. Instead, Spark sorts
    each series and a single pass over each partition's Arrow batches tracks the running balance.
    """

    def add_carried_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        balance = zero = Decimal("0.00")
        for batch in batches:
            carryovers = []
            for is_first, net_revenue in zip(
                batch["is_first"].to_pylist(), batch["net_revenue"].to_pylist()
            ):
                carryovers.append(
                    zero if is_first or balance >= min_payout else balance
                )
                balance = carryovers[-1] + net_revenue
            yield batch.append_column(
                "carried_in", pa.array(carryovers, batch["net_revenue"].type)
            )

    is_first = (
        F.row_number().over(Window.partitionBy(SERIES_KEYS).orderBy("transaction_date"))
        == 1
    )
    daily_revenue = (
        summary.dropna(subset=GROUP_KEYS)
        .repartition(*SERIES_KEYS)
        .select(
            *GROUP_KEYS,
            to_money_total(F.col("net_revenue")).alias("net_revenue"),
            is_first.alias("is_first"),
        )
        .sortWithinPartitions(*SERIES_KEYS, "transaction_date")
    )
    with_carryover = daily_revenue.mapInArrow(
        add_carried_in,
        daily_revenue.withColumn("carried_in", F.col("net_revenue")).schema,
    )
    balance = F.col("carried_in") + F.col("net_revenue")
    return with_carryover.select(
        *GROUP_KEYS,
        "net_revenue",
        "carried_in",
        to_money_total(F.when(balance >= min_payout, balance)).alias("payout"),
        to_money_total(F.when(balance < min_payout, balance)).alias("carried_out"),
    )


def compute_journal_movements(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute net movements by event date. Each valid change reverses the previous state and posts the new one.

    A transaction's intermediate states within a day cancel out, so only its latest state per day is kept.
    This also reduces a transaction in a retry loop to one row per day.
    """
    states = changes.filter("source_ts_ms IS NOT NULL").select(
        _KEY,
        *CHANGE_ORDER,
        epoch_ms_to_utc_date(F.col("source_ts_ms")).alias("posting_date"),
        _posting_state().alias("state"),
    )
    opening_states = ledger.select(
        _KEY,
        F.col("source_ts_ms").alias("opening_ms"),
        _posting_state().alias("opening"),
    )
    daily_states = materialize(
        latest_per_key(states, [_KEY, "posting_date"], CHANGE_ORDER), "daily-states"
    )
    daily_states = daily_states.join(
        semi_join(opening_states, daily_states, [_KEY]), _KEY, "left"
    )
    daily_states = daily_states.filter(
        "opening_ms IS NULL OR source_ts_ms >= opening_ms"
    )
    previous_state = F.lag("state").over(
        Window.partitionBy(_KEY).orderBy("posting_date")
    )
    daily_states = daily_states.withColumn(
        "before", F.coalesce(previous_state, "opening")
    )
    reversal = F.col("before").withField("worth", -F.col("before.worth"))
    postings = daily_states.select(
        "posting_date", F.inline(F.array("state", reversal))
    ).filter("worth IS NOT NULL")
    movements = postings.groupBy("merchant_id", "posting_date", "currency")
    return movements.agg(sum_money("worth").alias("net_movement")).filter(
        "net_movement != 0"
    )


def summarise_pending_by_age(ledger: DataFrame, reporting_date: date) -> DataFrame:
    """Aggregate pending transactions per merchant and currency, bucketed by days since creation."""
    age_days = F.datediff(F.lit(reporting_date), utc_date("created_at"))
    bucket = (
        F.when(age_days <= 2, "UP_TO_2")
        .when(age_days <= 7, "3_TO_7")
        .when(age_days <= 30, "8_TO_30")
        .when(age_days > 30, "OVER_30")
        .otherwise("UNKNOWN")
    )
    pending = drop_soft_deleted(ledger).filter(F.col("status") == PENDING)
    return pending.groupBy(*SERIES_KEYS, bucket.alias("age_bucket")).agg(
        F.count("*").alias("pending_count"),
        sum_money("amount").alias("pending_amount"),
        F.min("created_at").alias("oldest_created_at"),
    )


def _posting_state() -> Column:
    """Return a struct of a transaction's posting keys and its net revenue contribution (null if it has none)."""
    status = F.when(~is_true("is_deleted"), F.col("status"))
    amount = F.col("amount")
    return F.struct(
        *SERIES_KEYS,
        F.when(status == SETTLED, amount)
        .when(status == REFUNDED, -amount)
        .alias("worth"),
    )
