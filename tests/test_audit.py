"""Tests that the layer audit detects each type of inconsistency and reports no false positives."""

from __future__ import annotations

import pytest

from changeledger.jobs.audit import audit_layers
from changeledger.jobs.ledger import archive_deleted, merge_log
from changeledger.jobs.summary import refresh_summary
from changeledger.operators.consistency import check_ledger, check_summary
from changeledger.operators.summary import build_merchant_daily_summary
from changeledger.sources.tables import Table
from tests.builders import add_file, make_change, day, create_df, ledger_row
from tests.comparing import index_by_key


def violations(report_df) -> dict:
    return index_by_key(report_df.filter("violations > 0"), "check_name", "violations")


@pytest.fixture
def refreshed(spark, at):
    changes = [
        make_change("c", 5),
        make_change("d", 1, "deleted"),
        make_change("c", 1, "refused", amount=-1.0),
    ]
    add_file(at.raw_log, "bronze_changes", changes)
    merge_log(spark, at.raw_log, at.ledger, at.quarantine)
    refresh_summary(spark, at.ledger, at.summary)
    return at


def test_stale_changes_and_archived_rows_are_not_violations(spark, refreshed, tmp_path):
    add_file(
        refreshed.raw_log,
        "bronze_changes",
        [make_change("u", 4), make_change("u", None)],
    )
    archive_deleted(spark, refreshed.ledger, str(tmp_path / "archive"), cutoff_ms=2)
    assert violations(audit_layers(spark, refreshed)) == {}


def test_detects_unprocessed_changes_within_audit_window(spark, refreshed):
    unprocessed_changes = [
        make_change("u", 6, landed=day(1)),
        make_change("c", 1, "new", landed=day(1)),
        make_change("c", 1, None, landed=day(2)),
    ]
    add_file(refreshed.raw_log, "bronze_changes", unprocessed_changes)
    assert violations(audit_layers(spark, refreshed, landed_before=day(2))) == {
        "changes_merged": 2
    }
    assert violations(audit_layers(spark, refreshed, since=day(2).date())) == {
        "rejects_quarantined_once": 1
    }


def test_detects_duplicate_quarantine_row_and_stale_summary(spark, refreshed):
    quarantine = Table(spark, refreshed.quarantine)
    quarantine.append(quarantine.read())
    add_file(
        refreshed.raw_log, "bronze_changes", [make_change("u", 6, status="REFUNDED")]
    )
    merge_log(spark, refreshed.raw_log, refreshed.ledger, refreshed.quarantine)
    assert violations(audit_layers(spark, refreshed)) == {
        "rejects_quarantined_once": 1,
        "summary_equals_rebuild": 1,
    }


def test_detects_ledger_constraint_violations(spark):
    ledger_df = create_df(
        spark,
        "silver_ledger",
        [ledger_row(), ledger_row(), ledger_row(amount="0.00"), ledger_row(None)],
    )
    assert index_by_key(
        check_ledger(ledger_df), "check_name", "rows_checked", "violations"
    ) == {
        "unique_transaction_id": (4, 2),
        "valid_amount": (4, 1),
        "valid_transaction_id": (4, 1),
    }


def test_summary_check_flags_missing_extra_and_mismatched_groups_and_is_null_safe(
    spark,
):
    def create_ledger_df(*rows: dict):
        return create_df(
            spark,
            "silver_ledger",
            [ledger_row("t0", merchant_id=None, created_at=None), *rows],
        )

    summary_df = build_merchant_daily_summary(
        create_ledger_df(
            ledger_row(amount="100.01"), ledger_row("t2", merchant_id="extra")
        )
    )
    report_df = check_summary(
        summary_df,
        create_ledger_df(ledger_row(), ledger_row("t2", merchant_id="missing")),
    )
    assert index_by_key(report_df, "check_name", "rows_checked", "violations") == {
        "summary_equals_rebuild": (4, 3)
    }
