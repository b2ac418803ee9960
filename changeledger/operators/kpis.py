"""Reports on the daily summary.

The summary has at most one row per day for each merchant and currency. The size of each window partition is
therefore bounded by the number of days, regardless of the merchant's transaction count.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeledger.functions.numbers import to_money_total, sum_money, safe_divide
from changeledger.operators.summary import (
    COUNT_COLUMNS,
    GROUP_KEYS,
    SERIES_KEYS,
    VOLUME_COLUMNS,
    metric_sum_exprs,
)
from changeledger.sources.scratch import materialize


def roll_up_summary(summary: DataFrame) -> DataFrame:
    """Compute per-currency subtotals by merchant and month, by merchant, by month and overall."""
    group_cols = ["currency", "merchant_id", "report_month"]
    grouping_sets = [
        group_cols,
        ["currency", "merchant_id"],
        ["currency", "report_month"],
        ["currency"],
    ]
    by_merchant = F.grouping("merchant_id") == 0
    by_month = F.grouping("report_month") == 0
    level = (
        F.when(by_merchant & by_month, "MERCHANT_MONTH")
        .when(by_merchant, "MERCHANT")
        .when(by_month, "MONTH")
        .otherwise("CURRENCY")
    )
    totals = (
        _with_month(summary)
        .groupingSets(grouping_sets, *group_cols)
        .agg(level.alias("rollup_level"), *metric_sum_exprs())
    )
    return totals.select("rollup_level", *group_cols, *COUNT_COLUMNS, *VOLUME_COLUMNS)


def compute_rolling_metrics(summary: DataFrame) -> DataFrame:
    """Compute net revenue for the trailing and previous 7 calendar days, and the 30-day refund rate."""
    window = Window.partitionBy(SERIES_KEYS).orderBy("day")

    def rolling_sum(col_name: str, start_offset: int, end_offset: int = 0) -> Column:
        return F.sum(col_name).over(window.rangeBetween(start_offset, end_offset))

    refunds_30d = rolling_sum("refunded_count", -29)
    daily = summary.dropna(subset="transaction_date").withColumn(
        "day", F.unix_date("transaction_date")
    )
    return daily.select(
        *GROUP_KEYS,
        to_money_total(rolling_sum("net_revenue", -6)).alias("net_7d"),
        to_money_total(rolling_sum("net_revenue", -13, -7)).alias("net_previous_7d"),
        rolling_sum("total_transactions", -29).alias("transactions_30d"),
        safe_divide(refunds_30d, refunds_30d + rolling_sum("settled_count", -29)).alias(
            "refund_rate_30d"
        ),
    )


def rank_merchants(
    summary: DataFrame, merchants: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top merchants by net revenue per currency and month, with their share of settled volume."""
    market_keys = ["currency", "report_month"]
    by_merchant = _with_month(summary.dropna(subset=GROUP_KEYS)).groupBy(
        *market_keys, "merchant_id"
    )
    sum_exprs = [
        sum_money(name).alias(name) for name in ("net_revenue", "total_settled_volume")
    ]
    monthly = materialize(by_merchant.agg(*sum_exprs), "monthly")
    # Spark applies the top-N limit per task before the shuffle, so no task ranks an entire market.
    rank = F.row_number().over(
        Window.partitionBy(market_keys).orderBy(F.desc("net_revenue"), "merchant_id")
    )
    top_merchants = monthly.withColumn("place", rank).filter(F.col("place") <= top_n)
    market_volumes = monthly.groupBy(market_keys).agg(
        F.sum("total_settled_volume").alias("market_volume")
    )
    merchant_names = merchants.select(
        "merchant_id", F.col("name").alias("merchant_name")
    )
    return (
        top_merchants.join(market_volumes, market_keys)
        .join(merchant_names, "merchant_id", "left")
        .select(
            *market_keys,
            "place",
            "merchant_id",
            "merchant_name",
            "net_revenue",
            "total_settled_volume",
            safe_divide(F.col("total_settled_volume"), F.col("market_volume")).alias(
                "settled_share"
            ),
        )
    )


def find_volume_outliers(
    summary: DataFrame, min_days: int = 7, max_deviations: int = 5
) -> DataFrame:
    """Find days with settled volume over ``max_deviations`` median absolute deviations from the series median."""
    volume = F.col("total_settled_volume")
    active_days = summary.dropna(subset=GROUP_KEYS).filter("settled_count > 0")
    stats = active_days.withColumn(
        "days", F.count("*").over(Window.partitionBy(SERIES_KEYS))
    )
    stats = _with_median(
        stats.filter(F.col("days") >= min_days), volume, "median_volume"
    )
    deviation = volume - F.col("median_volume")
    stats = _with_median(stats, F.abs(deviation), "median_deviation")
    mad = F.col("median_deviation")
    return stats.filter((mad > 0) & (F.abs(deviation) > mad * max_deviations)).select(
        *GROUP_KEYS,
        volume,
        F.col("median_volume").cast("double"),
        mad.cast("double"),
        safe_divide(deviation, mad).alias("score"),
    )


def _with_median(df: DataFrame, value: Column, output_col: str) -> DataFrame:
    """Add each series' median as a decimal; Spark's built-in ``median`` would round it to a double."""
    window = Window.partitionBy(SERIES_KEYS)
    ranked = df.withColumn("rank", F.row_number().over(window.orderBy(value)))
    middle = F.when(F.abs(2 * F.col("rank") - F.col("days") - 1) <= 1, value)
    return ranked.withColumn(
        output_col,
        (F.min(middle).over(window) + F.max(middle).over(window)) * Decimal("0.5"),
    )


def _with_month(summary: DataFrame) -> DataFrame:
    return summary.withColumn("report_month", F.trunc("transaction_date", "month"))
