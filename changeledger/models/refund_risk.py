"""Refund probability model: logistic regression on merchant, amount and time-of-day features.

The model is saved as one table, with per-merchant statistics in its rows and the coefficients in its ``marks``
metadata, so both are published in the same commit.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeledger.functions.times import utc_hour
from changeledger.models.features import log_amount, smoothed_mean
from changeledger.operators.skew import salted_join
from changeledger.payments import REFUNDED, SETTLED
from changeledger.sources.scratch import staged
from changeledger.sources.tables import Table

_NUM_FOLDS = 10
_MERCHANT_STAT_COLUMNS = ["payments", "refunds", "log_amount_sum"]
# Number of payments at which a merchant's history has the same weight as the global prior.
_RATE_PRIOR_WEIGHT = 20
_AMOUNT_PRIOR_WEIGHT = 1
# Clip amounts to within a factor of about 20 of the typical amount.
_MAX_LOG_DISTANCE = 3.0
_MAX_LOG_ODDS = 12.0


def was_refunded() -> Column:
    """Return true if refunded, false if settled, and null if the outcome is not yet known."""
    return F.when(F.col("status").isin(SETTLED, REFUNDED), F.col("status") == REFUNDED)


def train_refund_model(payments: DataFrame, location: str) -> Table:
    """Train on ledger rows with a known outcome and save the model.

    Merchant statistics are computed out-of-fold to prevent target leakage. Otherwise a payment's own label
    would enter its features, and the model would overfit to the statistics of small merchants.
    """
    fold = F.pmod(F.xxhash64("transaction_id"), F.lit(_NUM_FOLDS))
    labelled = payments.withColumns(
        {"label": was_refunded().cast("int"), "fold": fold}
    ).dropna(subset="label")
    merchant_fold_stats = labelled.groupBy("merchant_id", "fold").agg(
        F.count("*").alias("payments"),
        F.sum("label").alias("refunds"),
        F.sum(log_amount()).alias("log_amount_sum"),
    )
    sum_exprs = [F.sum(name).alias(name) for name in _MERCHANT_STAT_COLUMNS]
    with staged(merchant_fold_stats, "records") as fold_stats:
        count, refunds, log_amount_sum = (
            value or 0 for value in fold_stats.agg(*sum_exprs).first()
        )
        global_stats = {
            "refund_rate": (refunds + 1) / (count + 2),
            "log_amount": log_amount_sum / max(count, 1),
        }
        merchant_window = Window.partitionBy("merchant_id")
        out_of_fold_stats = fold_stats.withColumns(
            {
                name: F.sum(name).over(merchant_window) - F.col(name)
                for name in _MERCHANT_STAT_COLUMNS
            }
        )
        weights = {
            "intercept": math.log((refunds + 1) / (count - refunds + 1)),
            "coefficients": {},
        }
        if 0 < refunds < count:
            examples = salted_join(
                labelled, out_of_fold_stats, ["merchant_id", "fold"], ["transaction_id"]
            )
            weights = _fit_model(examples, _build_features(global_stats), count)
        table = Table(payments.sparkSession, location)
        table.replace(
            fold_stats.groupBy("merchant_id").agg(*sum_exprs),
            marks={"overall": global_stats, **weights},
        )
    return table


def score_refund_risk(payments: DataFrame, location: str) -> DataFrame:
    """Add ``refund_probability`` using a saved model. Unseen merchants fall back to the global averages."""
    model = Table(payments.sparkSession, location)
    with_stats = salted_join(
        payments, model.read(), ["merchant_id"], ["transaction_id"]
    )
    features = _build_features(model.marks["overall"])
    terms = [
        features[name] * weight for name, weight in model.marks["coefficients"].items()
    ]
    log_odds = _clip(sum(terms, F.lit(model.marks["intercept"])), _MAX_LOG_ODDS)
    return with_stats.select(
        *payments.columns, (1 / (1 + F.exp(-log_odds))).alias("refund_probability")
    )


def _fit_model(
    examples: DataFrame, features: dict[str, Column], num_examples: int
) -> dict[str, object]:
    # Regularization corresponds to a fixed prior, so it weakens as the training set grows.
    regression = LogisticRegression(regParam=4 / num_examples, maxIter=30, tol=1e-5)
    with staged(
        examples.select("label", F.array(*features.values()).alias("features")),
        "examples",
    ) as training_data:
        model = regression.fit(
            training_data.withColumn("features", array_to_vector(F.col("features")))
        )
    return {
        "intercept": model.intercept,
        "coefficients": dict(zip(features, map(float, model.coefficients))),
    }


def _build_features(global_stats: dict[str, float]) -> dict[str, Column]:
    payment_count = F.col("payments")
    refund_rate = smoothed_mean(
        F.col("refunds"), payment_count, global_stats["refund_rate"], _RATE_PRIOR_WEIGHT
    )
    mean_log_amount = smoothed_mean(
        F.col("log_amount_sum"),
        payment_count,
        global_stats["log_amount"],
        _AMOUNT_PRIOR_WEIGHT,
    )
    return {
        "merchant_log_odds": F.log(refund_rate / (1 - refund_rate)),
        "amount_against_all": _clip(
            log_amount() - global_stats["log_amount"], _MAX_LOG_DISTANCE
        ),
        "amount_against_merchant": _clip(
            log_amount() - mean_log_amount, _MAX_LOG_DISTANCE
        ),
        "at_night": F.when(utc_hour("created_at") < 6, 1.0).otherwise(0.0),
    }


def _clip(value: Column, limit: float) -> Column:
    return F.greatest(F.least(value, F.lit(limit)), F.lit(-limit))
