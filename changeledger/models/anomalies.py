"""Anomaly detection for changes that pass validation rules but deviate from their merchant's normal payments.

A merchant profile holds the median and variance of log amounts, plus payment counts by currency and hour bucket.
Medians make the profile robust to past outliers, and merchants with little history are smoothed towards the
global profile. The anomaly score is the sum of the amount, currency and time-of-day surprisals, in nats.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeledger.functions.times import utc_hour
from changeledger.models.features import log_amount, smoothed_mean
from changeledger.operators.merge import drop_soft_deleted
from changeledger.operators.skew import SkewProfile, salted_join
from changeledger.payments import POSITION_COLUMNS
from changeledger.sources.scratch import staged
from changeledger.sources.tables import Table

REVIEW_THRESHOLD = 8.0

_HOURS_PER_BUCKET = 4
_HOUR_BUCKETS = range(24 // _HOURS_PER_BUCKET)
# Number of payments at which a merchant's history has the same weight as the global prior.
_PRIOR_WEIGHT = 5
# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
# Variance floor, so that a single-price merchant does not have every other price flagged.
_MIN_VARIANCE = 0.25**2


def train_anomaly_model(ledger: DataFrame, location: str) -> Table:
    """Compute per-merchant and global profiles from non-deleted rows and save them in a single commit.

    The ``grain`` column distinguishes the merchant, merchant-currency and currency rows.
    """
    payments = drop_soft_deleted(ledger).withColumns(
        {"log_amount": log_amount(), "currency": _currency_or_empty()}
    )
    parts = [F.count_if(_hour_bucket() == bucket) for bucket in _HOUR_BUCKETS]
    quartiles = F.percentile_approx("log_amount", [0.25, 0.5, 0.75], 1000)
    profile_aggs = [
        F.count("*").alias("payments"),
        quartiles[1].alias("centre"),
        (((quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV) ** 2).alias("variance"),
        F.array(*parts).alias("by_day_part"),
    ]
    with (
        staged(
            payments.groupBy("merchant_id").agg(*profile_aggs), "habits"
        ) as merchant_profiles,
        staged(
            payments.groupBy("merchant_id", "currency").count(), "currencies"
        ) as merchant_currency_counts,
    ):
        global_stats = payments.agg(*profile_aggs).first().asDict()
        established_merchants = merchant_profiles.filter(
            F.col("payments") > 2 * _PRIOR_WEIGHT
        )
        global_stats["merchant_variance"] = established_merchants.agg(
            F.percentile_approx("variance", 0.5)
        ).first()[0]
        currency_counts = merchant_currency_counts.groupBy("currency").agg(
            F.sum("count").alias("count")
        )
        parts = {
            "merchant": merchant_profiles,
            "merchant currency": merchant_currency_counts,
            "currency": currency_counts,
        }
        labelled_parts = (
            part.withColumn("grain", F.lit(grain)) for grain, part in parts.items()
        )
        profiles = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), labelled_parts
        )
        table = Table(ledger.sparkSession, location)
        table.replace(profiles, marks={"overall": global_stats})
    return table


def score_anomalies(
    changes: DataFrame, location: str, review_threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Add ``anomaly_score``, ``main_reason`` and ``needs_review`` to conformed changes using a saved model.

    ``usual_amount`` is the expected amount and ``amount_deviations`` is the z-score of the log amount.
    """
    model = Table(changes.sparkSession, location)
    global_stats = model.marks["overall"]
    with_profiles = _join_profiles(changes, model.read())
    centre, variance = _expected_log_amount(global_stats)
    with_deviations = with_profiles.withColumns(
        {
            "usual_amount": F.expm1(centre),
            "amount_deviations": (log_amount() - centre) / F.sqrt(variance),
        }
    )
    surprisals = {
        "AMOUNT": F.col("amount_deviations") ** 2 / 2,
        "CURRENCY": _currency_surprisal(global_stats),
        "TIME_OF_DAY": _time_surprisal(global_stats),
    }
    surprisal = F.col("surprise")
    score = sum(surprisal[reason] for reason in surprisals)
    max_surprisal = F.greatest(
        *[
            F.struct(surprisal[r].alias("nats"), F.lit(r).alias("reason"))
            for r in surprisals
        ]
    )
    return with_deviations.withColumn(
        "surprise", F.struct(*[s.alias(r) for r, s in surprisals.items()])
    ).select(
        *changes.columns,
        F.col("usual_amount").try_cast("decimal(18,2)").alias("usual_amount"),
        "amount_deviations",
        score.alias("anomaly_score"),
        max_surprisal["reason"].alias("main_reason"),
        (score >= review_threshold).alias("needs_review"),
    )


def _join_profiles(changes: DataFrame, model: DataFrame) -> DataFrame:
    """Join each change to its merchant profile and to the merchant-level and global counts for its currency."""
    currency = F.col("currency").alias("currency_key")
    join_specs = [
        (
            "merchant",
            ["merchant_id"],
            ["merchant_id", "payments", "centre", "variance", "by_day_part"],
        ),
        (
            "merchant currency",
            ["merchant_id", "currency_key"],
            ["merchant_id", currency, F.col("count").alias("own")],
        ),
        ("currency", ["currency_key"], [currency, F.col("count").alias("everywhere")]),
    ]
    df = changes.withColumn("currency_key", _currency_or_empty())
    skew_profile = SkewProfile(df, shared=["merchant_id", "currency_key"])
    for grain, join_keys, columns in join_specs:
        df = salted_join(
            df,
            model.filter(F.col("grain") == grain).select(columns),
            join_keys,
            POSITION_COLUMNS,
            profile=skew_profile,
        )
    return df.fillna(0, ["payments", "own", "everywhere"])


def _expected_log_amount(global_stats: dict) -> tuple[Column, Column]:
    """Return the predictive centre and variance of a merchant's next log amount. Less history widens the variance."""
    if not global_stats["payments"]:
        return log_amount(), F.lit(1.0)
    total_var = global_stats["variance"] or 1.0
    within_var = max(global_stats["merchant_variance"] or total_var, _MIN_VARIANCE)
    between_var = max(total_var - within_var, _MIN_VARIANCE)
    payment_count = F.col("payments")
    centre = smoothed_mean(
        F.col("centre") * payment_count,
        payment_count,
        global_stats["centre"],
        within_var / between_var,
    )
    dof = F.greatest(payment_count - 1, F.lit(0))
    merchant_var = F.greatest(
        smoothed_mean(F.col("variance") * dof, dof, within_var, 2 * _PRIOR_WEIGHT),
        F.lit(_MIN_VARIANCE),
    )
    return centre, merchant_var + 1 / (payment_count / within_var + 1 / between_var)


def _currency_surprisal(global_stats: dict) -> Column:
    prior = (F.col("everywhere") + 1) / (global_stats["payments"] + 1)
    return -F.log(smoothed_mean(F.col("own"), F.col("payments"), prior, _PRIOR_WEIGHT))


def _time_surprisal(global_stats: dict) -> Column:
    """Return the time-of-day surprisal: zero if the hour bucket has at least a uniform share or the time is null."""
    prior = (F.get(F.lit(global_stats["by_day_part"]), _hour_bucket()) + 1) / (
        global_stats["payments"] + len(_HOUR_BUCKETS)
    )
    share = smoothed_mean(
        F.get("by_day_part", _hour_bucket()),
        F.col("payments"),
        prior,
        4 * _PRIOR_WEIGHT,
    )
    return F.greatest(-F.log(share * len(_HOUR_BUCKETS)), F.lit(0.0))


def _currency_or_empty() -> Column:
    return F.coalesce("currency", F.lit(""))


def _hour_bucket() -> Column:
    return F.floor(utc_hour("created_at") / _HOURS_PER_BUCKET).cast("int")
