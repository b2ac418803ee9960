"""Daily merchant summary aggregation, incremental deltas and restatement reports."""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeledger.functions.compare import is_true, fields_equal
from changeledger.functions.numbers import to_money_total, sum_money
from changeledger.functions.times import parse_iso_timestamp, utc_date
from changeledger.operators.merge import drop_soft_deleted
from changeledger.operators.percentiles import percentile, rank_distinct_values
from changeledger.payments import REFUNDED, SETTLED

GROUP_KEYS = ["merchant_id", "transaction_date", "currency"]
SERIES_KEYS = ["merchant_id", "currency"]
COUNT_COLUMNS = ["total_transactions", "settled_count", "refunded_count"]
VOLUME_COLUMNS = ["total_settled_volume", "total_refunded_volume", "net_revenue"]

# The ledger columns that the summary depends on.
SUMMARY_INPUT_COLUMNS = [
    "transaction_id",
    "merchant_id",
    "created_at",
    "currency",
    "status",
    "amount",
    "is_deleted",
]


def build_merchant_daily_summary(ledger: DataFrame) -> DataFrame:
    """Aggregate settled, refunded and net totals by merchant, currency and UTC date of ``created_at``.

    A refund is a status change, not a second payment: a settled 100 that is later refunded is removed from the
    settled volume and also subtracted, so it nets -100 on its original date. Null keys form their own groups.
    No currency conversion or fees are applied.
    """
    return _aggregate_metrics(drop_soft_deleted(ledger), F.lit(1))


def compute_summary_delta(upsert_pairs: DataFrame) -> DataFrame:
    """Compute the per-group summary delta from replacing ``old`` ledger rows with ``new`` ones.

    Returns a row for every group that either version belongs to, even if its delta is all zeros.
    """
    versions = [
        F.struct(
            *[f"{side}.{name}" for name in SUMMARY_INPUT_COLUMNS],
            F.lit(sign).alias("sign"),
        )
        for side, sign in (("old", -1), ("new", 1))
    ]
    signed_rows = upsert_pairs.select(F.inline(F.array(*versions))).filter(
        "transaction_id IS NOT NULL"
    )
    return _aggregate_metrics(
        signed_rows, F.when(is_true("is_deleted"), 0).otherwise(F.col("sign"))
    )


def metric_sum_exprs() -> list[Column]:
    """Return aggregate expressions that sum the summary's count and volume columns."""
    return [
        *[F.sum(name).alias(name) for name in COUNT_COLUMNS],
        *[sum_money(name).alias(name) for name in VOLUME_COLUMNS],
    ]


def find_restatements(
    published: DataFrame, delta: DataFrame, closed_through: date
) -> DataFrame:
    """Return the groups on closed dates that ``delta`` adds, removes or changes in the published summary."""
    is_closed = F.col("transaction_date") <= closed_through
    nonzero_delta = delta.filter(
        is_closed
        & reduce(or_, (F.col(name) != 0 for name in COUNT_COLUMNS + VOLUME_COLUMNS))
    )
    joined = nonzero_delta.alias("delta").join(
        published.filter(is_closed).alias("was"),
        fields_equal("delta", "was", GROUP_KEYS),
        "left",
    )
    old_count = F.coalesce("was.total_transactions", F.lit(0))
    new_count = old_count + F.col("delta.total_transactions")
    old_net = to_money_total(F.col("was.net_revenue"))
    net_change = F.col("delta.net_revenue")
    return joined.select(
        *[f"delta.{name}" for name in GROUP_KEYS],
        F.when(old_count == 0, "ADDED")
        .when(new_count == 0, "REMOVED")
        .otherwise("CHANGED")
        .alias("kind"),
        old_count.alias("old_transactions"),
        new_count.alias("new_transactions"),
        old_net.alias("old_net_revenue"),
        to_money_total(old_net + net_change).alias("new_net_revenue"),
        net_change.alias("net_revenue_change"),
    )


def compute_restatement_ages(changes: DataFrame) -> DataFrame:
    """For each ingest date, count the summary dates affected by valid changes and report their ages in days.

    This shows how much a refresh has to rewrite, and how long to wait before closing a day's books. A change that
    moves ``created_at`` to another date restates both dates and is counted once for each.
    """
    new_date = utc_date("created_at")
    old_date = utc_date(parse_iso_timestamp(F.col("before_image.created_at")))
    affected_dates = F.array_distinct(F.array_compact(F.array(new_date, old_date)))
    ages = changes.select(
        "ingest_date", F.explode(affected_dates).alias("restated")
    ).select("ingest_date", F.datediff("ingest_date", "restated").alias("age_days"))
    return (
        rank_distinct_values(ages, ["ingest_date"], "age_days")
        .groupBy("ingest_date")
        .agg(
            F.sum("frequency").alias("restatements"),
            F.count("*").alias("dates_touched"),
            percentile("age_days", 50).alias("median_age_days"),
            percentile("age_days", 99).alias("p99_age_days"),
            F.max("age_days").alias("max_age_days"),
        )
    )


def _aggregate_metrics(df: DataFrame, weight: Column) -> DataFrame:
    settled_weight, refunded_weight = (
        F.when(F.col("status") == status, weight).otherwise(0)
        for status in (SETTLED, REFUNDED)
    )
    totals = df.groupBy(
        "merchant_id", utc_date("created_at").alias("transaction_date"), "currency"
    ).agg(
        F.sum(weight).alias("total_transactions"),
        F.sum(settled_weight).alias("settled_count"),
        F.sum(refunded_weight).alias("refunded_count"),
        sum_money(_signed_amount(settled_weight)).alias("total_settled_volume"),
        sum_money(_signed_amount(refunded_weight)).alias("total_refunded_volume"),
    )
    net_revenue = F.col("total_settled_volume") - F.col("total_refunded_volume")
    return totals.withColumn("net_revenue", to_money_total(net_revenue))


def _signed_amount(sign: Column) -> Column:
    return F.when(sign > 0, F.col("amount")).when(sign < 0, -F.col("amount"))
