"""Cross-layer consistency checks. Each check returns ``check_name``, ``rows_checked`` and ``violations``."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeledger.functions.compare import is_true
from changeledger.functions.numbers import sum_money
from changeledger.functions.times import utc_date
from changeledger.operators.checks import violation_count_exprs
from changeledger.operators.merge import IGNORE, merge_action, join_versions
from changeledger.operators.summary import (
    COUNT_COLUMNS,
    GROUP_KEYS,
    VOLUME_COLUMNS,
    build_merchant_daily_summary,
)
from changeledger.payments import (
    CHANGE_ID_COLUMNS,
    LEDGER_CHECKS,
    REFUNDED,
    SETTLED,
    TRANSACTIONS,
)

_KEY = TRANSACTIONS.key


def check_ledger(ledger: DataFrame) -> DataFrame:
    """Check id uniqueness and the ledger constraints, which are not enforced when a ledger is imported."""
    counts_by_id = ledger.groupBy(_KEY).agg(
        F.count("*").alias("copies"), *violation_count_exprs(LEDGER_CHECKS)
    )
    violation_counts = {name: F.sum(name) for name in LEDGER_CHECKS}
    return _count_violations(
        counts_by_id,
        F.sum("copies"),
        unique_transaction_id=F.sum(F.col("copies") - 1),
        **violation_counts,
    )


def check_merged(latest_changes: DataFrame, ledger: DataFrame) -> DataFrame:
    """Check that no transaction's latest valid change is missing from the ledger or newer than its ledger row."""
    joined = join_versions(ledger, latest_changes, [_KEY], "left")
    is_unmerged = merge_action(_KEY, "new.source_ts_ms > old.source_ts_ms") != IGNORE
    return _count_violations(
        joined, F.count("*"), changes_merged=F.count_if(is_unmerged)
    )


def check_quarantined(rejects: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Check that each rejected change appears in the quarantine table exactly once."""
    combined = _union_with_sign(
        quarantine.select(CHANGE_ID_COLUMNS), rejects.select(CHANGE_ID_COLUMNS)
    )
    changes = combined.groupBy(CHANGE_ID_COLUMNS).agg(
        F.count_if(F.col("sign") > 0).alias("stored"),
        F.bool_or(F.col("sign") < 0).alias("is_due"),
    )
    return _count_violations(
        changes.filter("is_due"),
        F.count("*"),
        rejects_quarantined_once=F.count_if(F.col("stored") != 1),
    )


def check_summary(summary: DataFrame, ledger: DataFrame) -> DataFrame:
    """Check that the stored summary matches a rebuild from the ledger, with no missing or extra groups."""
    sign = F.col("sign")
    metric_columns = [*COUNT_COLUMNS, *VOLUME_COLUMNS]
    combined = _union_with_sign(summary, build_merchant_daily_summary(ledger))
    differences = combined.groupBy(GROUP_KEYS).agg(
        F.sum(sign).alias("rows"),
        *[F.sum(sign * F.col(name)).alias(name) for name in metric_columns],
    )
    is_mismatch = reduce(or_, (F.col(name) != 0 for name in ["rows", *metric_columns]))
    return _count_violations(
        differences, F.count("*"), summary_equals_rebuild=F.count_if(is_mismatch)
    )


def ledger_totals(ledger: DataFrame) -> DataFrame:
    """Compute control totals per date and currency. The live count and net revenue must match ``summary_totals``."""
    is_live = ~is_true("is_deleted")
    status = F.col("status")
    amount = F.col("amount")
    net_amount = F.when(is_live & (status == SETTLED), amount).when(
        is_live & (status == REFUNDED), -amount
    )
    return ledger.groupBy(
        utc_date("created_at").alias("transaction_date"), "currency"
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(is_live).alias("live_transactions"),
        sum_money(net_amount).alias("net_revenue"),
    )


def summary_totals(summary: DataFrame) -> DataFrame:
    return summary.groupBy("transaction_date", "currency").agg(
        F.count("*").alias("row_count"),
        F.sum("total_transactions").alias("live_transactions"),
        sum_money("net_revenue").alias("net_revenue"),
    )


def _union_with_sign(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Union the inputs with opposite signs so an aggregate can compare them, including null keys, without a join."""
    return stored.withColumn("sign", F.lit(1)).unionByName(
        expected.withColumn("sign", F.lit(-1))
    )


def _count_violations(
    rows: DataFrame, checked: Column, **violations: Column
) -> DataFrame:
    agg_exprs = {"rows_checked": checked, **violations}
    counts = rows.agg(
        *[F.coalesce(expr, F.lit(0)).alias(name) for name, expr in agg_exprs.items()]
    )
    per_check = counts.unpivot(
        "rows_checked", list(violations), "check_name", "violations"
    )
    return per_check.select("check_name", "rows_checked", "violations")
