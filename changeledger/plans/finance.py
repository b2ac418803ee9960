"""Finance and audit reports."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from changeledger.operators import finance, review
from changeledger.operators.quality import get_valid_changes
from changeledger.operators.sketches import estimate_amount_quantiles
from changeledger.plans.common import daily_summary
from changeledger.plans.dimensions import merchant_versions
from changeledger.plans.period import REPORTING_DATE
from changeledger.sources.inputs import read_input
from changeledger.sources.scratch import materialize

MINIMUM_PAYOUT = Decimal("100.00")
SAMPLE_START = Decimal("500.00")
SAMPLE_INTERVAL = Decimal("5000.00")


def merchant_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly fees on settled transactions, using the merchant's rate as of each transaction's creation."""
    versions = materialize(merchant_versions(spark, data_dir), "merchant-versions")
    return finance.compute_monthly_fees(
        read_input(spark, data_dir, "silver_ledger"), versions
    )


def account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily opening and closing account balances per merchant and currency."""
    return finance.compute_running_balances(
        daily_summary(spark, data_dir), read_input(spark, data_dir, "accounts")
    )


def payout_schedule(
    spark: SparkSession, data_dir: str, minimum: Decimal = MINIMUM_PAYOUT
) -> DataFrame:
    """Compute daily payouts, carrying forward balances that are negative or below ``minimum``."""
    return finance.compute_daily_payouts(daily_summary(spark, data_dir), minimum)


def revenue_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue movements posted on the date of each change, so that closed dates need no restatement."""
    changes = get_valid_changes(read_input(spark, data_dir, "bronze_changes"))
    return finance.compute_journal_movements(
        read_input(spark, data_dir, "silver_ledger"), changes
    )


def pending_aging(
    spark: SparkSession, data_dir: str, reporting_date: date = REPORTING_DATE
) -> DataFrame:
    """Summarise each merchant's pending amounts by age bucket."""
    return finance.summarise_pending_by_age(
        read_input(spark, data_dir, "silver_ledger"), reporting_date
    )


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate payments with different transaction ids."""
    return review.find_repeated_payments(read_input(spark, data_dir, "silver_ledger"))


def inactive_merchant_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments created while the merchant was suspended, in review or deleted."""
    versions = materialize(merchant_versions(spark, data_dir), "merchant-versions")
    return review.find_inactive_merchant_payments(
        read_input(spark, data_dir, "silver_ledger"), versions
    )


def audit_sample(
    spark: SparkSession,
    data_dir: str,
    start: Decimal = SAMPLE_START,
    interval: Decimal = SAMPLE_INTERVAL,
) -> DataFrame:
    """Draw a deterministic monetary unit sample of non-deleted ledger rows, weighted by payment amount."""
    return review.sample_by_monetary_unit(
        read_input(spark, data_dir, "silver_ledger"), start, interval
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payment amount quantiles per merchant and currency."""
    return estimate_amount_quantiles(read_input(spark, data_dir, "silver_ledger"))
