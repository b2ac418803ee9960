"""Forecasts of daily transaction counts per merchant.

Most merchants have too few transactions to estimate their own trend or weekly seasonality. Both are estimated
from market-wide totals, and only the weekday and weekend market shares are estimated per merchant.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeledger.functions.times import utc_date
from changeledger.operators.merge import drop_soft_deleted

_HALF_LIFE_DAYS = 42
_TREND_HALF_LIFE_WEEKS = 4
# Variance of the observed week indices, in squared weeks, at which the trend slope is shrunk by half.
_TREND_PRIOR_VARIANCE = 1.0
# Expected transaction count at which a merchant's weekend seasonality has the same weight as the market's.
_SEASONALITY_PRIOR_WEIGHT = 4


def count_daily_transactions(ledger: DataFrame) -> DataFrame:
    """Count non-deleted transactions per merchant and UTC ``day``."""
    transactions = drop_soft_deleted(ledger).dropna(
        subset=["merchant_id", "created_at"]
    )
    return transactions.groupBy(
        "merchant_id", utc_date("created_at").alias("day")
    ).count()


def forecast_transactions(
    daily_counts: DataFrame, trained_through: date, horizon_days: int
) -> DataFrame:
    """Forecast daily counts after ``trained_through`` for each merchant seen by then, using only data up to that date.

    For evaluation, include the actual count and a seasonal naive baseline: the same weekday in the last training week.
    """
    # Day 0 is the first forecast day, so training days are negative. All are used, with exponentially decaying weights.
    forecast_start = trained_through + timedelta(days=1)
    indexed_counts = daily_counts.withColumn(
        "day", F.datediff("day", F.lit(forecast_start))
    ).filter(F.col("day") < horizon_days)
    day, count = F.col("day"), F.col("count")
    is_weekend = F.pmod(day + forecast_start.weekday(), F.lit(7)) >= 5

    daily_totals = dict(
        indexed_counts.filter(day < 0).groupBy("day").sum("count").collect()
    )
    weighted_count = F.when(day < 0, count * F.pow(2.0, day / _HALF_LIFE_DAYS))
    merchants = indexed_counts.groupBy("merchant_id").agg(
        F.min(day).alias("first_seen"),
        F.sum(F.when(is_weekend, weighted_count)).alias("weekend_count"),
        F.sum(F.when(~is_weekend, weighted_count)).alias("workday_count"),
        F.map_from_entries(
            F.collect_list(F.when(day >= -7, F.struct(day, count)))
        ).alias("recent"),
    )
    # Small enough to broadcast: one row per day with transactions.
    exposures = daily_counts.sparkSession.createDataFrame(
        _compute_market_history(daily_totals, forecast_start)
    )
    merchants = merchants.join(F.broadcast(exposures), "first_seen").fillna(0)

    weekend_market = F.col("weekend_market")
    workday_market = F.col("workday_market")
    market_share = F.try_divide(
        F.col("weekend_count") + F.col("workday_count"), weekend_market + workday_market
    )
    observed = F.when(is_weekend, F.col("weekend_count")).otherwise(
        F.col("workday_count")
    )
    expected = market_share * F.when(is_weekend, weekend_market).otherwise(
        workday_market
    )
    seasonal_factor = (observed + _SEASONALITY_PRIOR_WEIGHT) / (
        expected + _SEASONALITY_PRIOR_WEIGHT
    )
    market_forecast = F.get(
        F.lit(_forecast_market_totals(daily_totals, horizon_days).tolist()), day
    )

    def get_count(day_offset: Column) -> Column:
        return F.coalesce(F.try_element_at("recent", day_offset), F.lit(0))

    return merchants.withColumn(
        "day", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1)))
    ).select(
        "merchant_id",
        F.date_add(F.lit(forecast_start), day).alias("forecast_date"),
        get_count(day).alias("actual_transactions"),
        get_count(day % 7 - 7).alias("baseline_transactions"),
        F.coalesce(market_forecast * market_share * seasonal_factor, F.lit(0.0)).alias(
            "predicted_transactions"
        ),
    )


def _compute_market_history(
    daily_totals: dict[int, int], forecast_start: date
) -> pa.Table:
    """Compute the decay-weighted market volume since each possible ``first_seen`` day.

    The window covers at least two weeks, because a new merchant's first day is a poor estimate of its rate.
    """
    days = np.array(sorted(daily_totals), np.int32)
    weighted_totals = np.array([daily_totals[day] for day in days]) * 2.0 ** (
        days / _HALF_LIFE_DAYS
    )
    is_weekend = (days + forecast_start.weekday()) % 7 >= 5
    window_starts = np.searchsorted(days, np.minimum(days, -14))
    weekend, workday = (
        np.cumsum((weighted_totals * mask)[::-1])[::-1][window_starts]
        for mask in (is_weekend, ~is_weekend)
    )
    return pa.table(
        {"first_seen": days, "weekend_market": weekend, "workday_market": workday}
    )


def _forecast_market_totals(
    daily_totals: dict[int, int], horizon_days: int
) -> np.ndarray:
    """Forecast market-wide daily totals by fitting a linear trend to weekly totals and splitting it by weekday."""
    if not daily_totals:
        return np.zeros(horizon_days)
    days, counts = np.array(sorted(daily_totals.items())).T
    weeks = np.arange(days[0] // 7, 0)
    weekly_totals = np.bincount(days // 7 - weeks[0], counts, len(weeks))
    # Weight weeks by peak volume to date, so that sparse early weeks are not mistaken for steep growth.
    weights = 2.0 ** (weeks / _TREND_HALF_LIFE_WEEKS) * np.maximum.accumulate(
        weekly_totals
    )
    mean_week = np.average(weeks, weights=weights)
    level = np.average(weekly_totals, weights=weights)
    (variance, covariance), _ = np.cov(
        weeks, weekly_totals, aweights=weights, bias=True
    )
    slope = covariance / (variance + _TREND_PRIOR_VARIANCE)
    by_weekday = np.bincount(
        days % 7, counts * 2.0 ** (7 * (days // 7 - days[-1] // 7) / _HALF_LIFE_DAYS), 7
    )
    offsets = np.arange(horizon_days)
    return (
        np.maximum(level + slope * (offsets // 7 - mean_week), 0)
        * by_weekday[offsets % 7]
        / by_weekday.sum()
    )
