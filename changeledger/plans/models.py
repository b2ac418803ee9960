"""Queries that train models on the ledger and apply them to later data."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeledger.functions.times import timestamp_or_now
from changeledger.models.anomalies import score_anomalies, train_anomaly_model
from changeledger.models.forecast import count_daily_transactions, forecast_transactions
from changeledger.models.refund_risk import (
    score_refund_risk,
    train_refund_model,
    was_refunded,
)
from changeledger.models.segments import segment_merchants
from changeledger.operators.merge import drop_soft_deleted
from changeledger.operators.quality import get_valid_changes
from changeledger.payments import POSITION_COLUMNS
from changeledger.plans.period import FORECAST_TRAINED_THROUGH, REFUND_TRAINING_ENDS
from changeledger.sources.inputs import read_input
from changeledger.sources.scratch import materialize, allocate_scratch_folder


def refund_risk_model(
    spark: SparkSession, data_dir: str, training_ends: datetime = REFUND_TRAINING_ENDS
) -> DataFrame:
    """Return the refund probability and actual outcome of each payment created at or after ``training_ends``."""
    payments_df = drop_soft_deleted(read_input(spark, data_dir, "silver_ledger"))
    is_training = F.col("created_at") < timestamp_or_now(training_ends)
    model_path = allocate_scratch_folder(spark, "refund-model")
    train_refund_model(payments_df.filter(is_training), model_path)
    scored_df = score_refund_risk(payments_df.filter(~is_training), model_path)
    return scored_df.select(
        "transaction_id", was_refunded().alias("was_refunded"), "refund_probability"
    )


def transaction_forecast(
    spark: SparkSession,
    data_dir: str,
    trained_through: date = FORECAST_TRAINED_THROUGH,
    days_ahead: int = 14,
) -> DataFrame:
    """Forecast daily transaction counts per merchant, alongside the actual counts and a naive baseline."""
    daily_counts_df = materialize(
        count_daily_transactions(read_input(spark, data_dir, "silver_ledger")),
        "daily-counts",
    )
    return forecast_transactions(daily_counts_df, trained_through, days_ahead)


def merchant_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group merchants into five segments by volume, ticket size, refunds and weekend activity."""
    return segment_merchants(read_input(spark, data_dir, "silver_ledger"))


def payment_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid non-delete change in the raw log against its merchant's payment history in the ledger."""
    model_path = allocate_scratch_folder(spark, "anomaly-model")
    train_anomaly_model(read_input(spark, data_dir, "silver_ledger"), model_path)
    incoming_df = drop_soft_deleted(
        get_valid_changes(read_input(spark, data_dir, "bronze_changes"))
    )
    output_columns = [
        *POSITION_COLUMNS,
        "transaction_id",
        "merchant_id",
        "amount",
        "currency",
        "created_at",
    ]
    return score_anomalies(incoming_df.select(output_columns), model_path)
