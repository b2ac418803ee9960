"""Boundary-case tests for reports, with expected results calculated by hand rather than with SQL."""

from __future__ import annotations

import json
from datetime import date, timedelta
from decimal import Decimal

import pytest

from changeledger.payments import MERCHANTS, TOPIC_PREFIX
from changeledger.plans import (
    dimensions,
    finance,
    history,
    ledger,
    monitoring,
    quarantine,
    staging,
    summary,
    upkeep,
)
from tests.builders import (
    make_change,
    day,
    to_epoch_ms,
    make_row_image,
    ledger_row,
    make_message,
    uuid_of,
    write_tables,
)
from tests.comparing import to_multiset, index_by_key

ONE_MICROSECOND = timedelta(microseconds=1)
MARCH, APRIL = date(2026, 3, 1), date(2026, 4, 1)


def make_merchant_change(
    operation: str, day_offset: float, merchant_id: str = "m1", **fields
) -> dict:
    row = {
        "merchant_id": merchant_id,
        "name": "Shop",
        "fee_percentage": 0.01,
        "status": "ACTIVE",
        **fields,
    }
    payload = {
        "before" if operation == "d" else "after": row,
        "op": operation,
        "ts_ms": to_epoch_ms(day(day_offset)),
    }
    return make_message(json.dumps({"payload": payload}), MERCHANTS.topic(TOPIC_PREFIX))


# Active with a 1% fee from day 0, suspended at 2.5% from day 2, deleted on day 3. The day 1 update is a no-op.
MERCHANT_LIFECYCLE_CHANGES = [
    make_merchant_change("d", 3),
    make_merchant_change("c", 0),
    make_merchant_change("u", 1),
    make_merchant_change("u", 2, name="Overtaken"),
    make_merchant_change("u", 2, fee_percentage=0.025, status="SUSPENDED"),
]


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(
        spark, write_tables(tmp_path, **tables)
    ).toArrow()


def test_merchant_versions_skip_noop_and_superseded_changes(run):
    result = run(dimensions.merchant_versions, cdc_messages=MERCHANT_LIFECYCLE_CHANGES)
    assert index_by_key(
        result, "version_number", "name", "is_deleted", "valid_from", "valid_to"
    ) == {
        1: ("Shop", False, day(0), day(2)),
        2: ("Shop", False, day(2), day(3)),
        3: ("Shop", True, day(3), None),
    }


def test_merchant_fees_use_point_in_time_rate_and_round_per_payment(run):
    creation_times = [
        day(0),
        day(2) - ONE_MICROSECOND,
        day(2),
        day(3),
        day(0) - ONE_MICROSECOND,
    ]
    payments = [
        ledger_row(f"t{n}", "100.50", created_at=timestamp)
        for n, timestamp in enumerate(creation_times)
    ]
    result = run(
        finance.merchant_fees,
        cdc_messages=MERCHANT_LIFECYCLE_CHANGES,
        silver_ledger=payments,
    )
    expected_fees = Decimal("1.01") + Decimal("1.01") + Decimal("2.51")
    assert index_by_key(result, "billing_month", "unpriced_count", "total_fees") == {
        APRIL: (1, expected_fees),
        MARCH: (1, 0),
    }


def test_reports_each_payment_to_inactive_merchant(run):
    creation_times = {
        "just in time": day(2) - ONE_MICROSECOND,
        "first": day(2),
        "second": day(2.5),
        "after the end": day(3),
    }
    payments = [
        ledger_row(key, created_at=timestamp)
        for key, timestamp in creation_times.items()
    ]
    payments.append(ledger_row("withdrawn", created_at=day(2), is_deleted=True))
    result = run(
        finance.inactive_merchant_payments,
        cdc_messages=MERCHANT_LIFECYCLE_CHANGES,
        silver_ledger=payments,
    )
    expected_states = {
        "first": "SUSPENDED",
        "second": "SUSPENDED",
        "after the end": "DELETED",
    }
    assert index_by_key(result, "transaction_id", "merchant_state") == expected_states


def test_revenue_journal_posts_reversal_to_previous_merchant(run):
    changes = [
        make_change("u", 9, amount=1.0),
        make_change("u", to_epoch_ms(day(1)) - 1, merchant_id="m2"),
        make_change("u", to_epoch_ms(day(1)), merchant_id="m2", status="REFUNDED"),
        make_change("u", to_epoch_ms(day(2)), merchant_id="m2", status="REFUNDED"),
    ]
    result = run(
        finance.revenue_journal, silver_ledger=[ledger_row()], bronze_changes=changes
    )
    assert set(to_multiset(result, "merchant_id", "posting_date", "net_movement")) == {
        ("m1", APRIL, -100),
        ("m2", APRIL, 100),
        ("m2", date(2026, 4, 2), -200),
    }


def test_running_balances_use_earliest_account_and_can_be_negative(run):
    creation_times = {"a": day(9), "c": day(5), "b": day(5)}
    accounts = [
        ledger_row(account_id=key, created_at=timestamp)
        for key, timestamp in creation_times.items()
    ]
    payments = [
        ledger_row("t1", "30"),
        ledger_row("t2", "50", status="REFUNDED", created_at=day(4)),
    ]
    payments.append(ledger_row("t3", currency="usd"))
    result = run(finance.account_balances, accounts=accounts, silver_ledger=payments)
    assert set(
        to_multiset(result, "account_id", "opening_balance", "closing_balance")
    ) == {
        ("b", 0, 30),
        ("b", 30, -20),
        (None, 0, 100),
    }


def test_restatements_cover_closed_days_only(run):
    def created_on(day_offset: float) -> dict:
        return {"created_at": day(day_offset).isoformat()}

    rows = [
        ledger_row(key, created_at=day(day_offset))
        for key, day_offset in {"moved": -3, "refunded": -1, "same": -5}.items()
    ]
    changes = [
        make_change("u", 11, "moved", **created_on(-2)),
        make_change("u", 11, "refunded", status="REFUNDED", **created_on(-0.001)),
    ]
    changes += [
        make_change("u", 11, "same", **created_on(-5)),
        make_change("c", 11, "open day", **created_on(0)),
    ]
    result = run(summary.gold_restatements, silver_ledger=rows, bronze_changes=changes)
    assert index_by_key(result, "transaction_date", "kind", "net_revenue_change") == {
        date(2026, 3, 29): ("REMOVED", -100),
        date(2026, 3, 30): ("ADDED", 100),
        date(2026, 3, 31): ("CHANGED", -200),
    }


def test_payment_date_change_restates_old_and_new_dates(run):
    changes = [
        make_change("u", 1, before=make_row_image(created_at="2026-03-22T00:00:00Z")),
        make_change("u", 2, before=make_row_image()),
    ]
    result = run(summary.restatement_horizon, bronze_changes=changes)
    assert to_multiset(
        result, "restatements", "dates_touched", "median_age_days", "max_age_days"
    ) == {(3, 2, 0, 10): 1}


def test_rollup_distinguishes_null_merchant_from_subtotal(run):
    rows = [
        ledger_row("t1", "1"),
        ledger_row("t2", "2", merchant_id=None, created_at=day(0) - ONE_MICROSECOND),
    ]
    result = run(summary.gold_rollup, silver_ledger=rows)
    assert set(
        to_multiset(
            result, "rollup_level", "merchant_id", "report_month", "net_revenue"
        )
    ) == {
        *(("MERCHANT_MONTH", "m1", APRIL, 1), ("MERCHANT_MONTH", None, MARCH, 2)),
        *(("MERCHANT", "m1", None, 1), ("MERCHANT", None, None, 2)),
        *(
            ("MONTH", None, APRIL, 1),
            ("MONTH", None, MARCH, 2),
            ("CURRENCY", None, None, 3),
        ),
    }


def test_trailing_kpis_respect_window_boundaries(run):
    ages_in_days = (0, 6, 7, 13, 14, 29, 30)
    rows = [
        ledger_row(f"t{n}", str(2**n), created_at=day(-age))
        for n, age in enumerate(ages_in_days)
    ]
    rows.append(ledger_row("refund", status="REFUNDED", created_at=day(-29)))
    result = run(summary.gold_trailing_kpis, silver_ledger=rows)
    kpis_by_date = index_by_key(
        result,
        "transaction_date",
        "net_7d",
        "net_previous_7d",
        "transactions_30d",
        "refund_rate_30d",
    )
    assert kpis_by_date[APRIL] == (1 + 2, 4 + 8, 7, 1 / 7)


def test_top_merchants_breaks_ties_by_id_and_computes_shares_over_all_merchants(run):
    rows = [
        ledger_row(merchant_id, merchant_id=merchant_id)
        for merchant_id in "abcdefghijZ"
    ]
    rankings = index_by_key(
        run(summary.top_merchants, silver_ledger=rows),
        "place",
        "merchant_id",
        "settled_share",
    )
    assert rankings == {
        rank: (merchant_id, pytest.approx(1 / 11))
        for rank, merchant_id in enumerate("Zabcdefghi", 1)
    }


def test_change_feed_emits_only_net_changes_to_active_rows(run):
    ledger_timestamps = {
        "created_at": day(0).isoformat(),
        "updated_at": day(0).isoformat(),
    }
    rows = [
        *map(ledger_row, ("raised", "gone", "replayed")),
        ledger_row("revived", is_deleted=True),
    ]
    changes = [
        make_change("u", 11, "raised", amount=7.0),
        make_change("d", 11, "gone", amount=1.0),
        make_change("c", 11, "revived"),
    ]
    changes += [
        make_change("u", 11, "replayed", **ledger_timestamps),
        make_change("c", 1, "brief"),
        make_change("d", 2, "brief"),
    ]
    result = run(ledger.ledger_change_feed, silver_ledger=rows, bronze_changes=changes)
    assert set(to_multiset(result, "transaction_id", "change_type", "amount")) == {
        *(("raised", "update_preimage", 100), ("raised", "update_postimage", 7)),
        *(("gone", "delete", 100), ("revived", "insert", 100)),
    }


def test_transaction_versions_skip_timestamp_only_and_superseded_changes(run):
    changes = [
        make_change("d", 4),
        make_change("c", 1, status="PENDING"),
        make_change("u", 2, status="PENDING", updated_at="2027-01-01"),
    ]
    changes += [
        make_change("u", 3, status="REFUNDED"),
        make_change("u", 3),
        make_change("u", None, amount=5.0),
    ]
    result = run(history.transaction_versions, bronze_changes=changes)
    assert index_by_key(
        result, "version_number", "status", "valid_from_ms", "valid_to_ms"
    ) == {
        1: ("PENDING", 1, 3),
        2: ("SETTLED", 3, 4),
        3: ("SETTLED", 4, None),
    }


def test_transition_duration_is_measured_from_entering_previous_status(run):
    changes = [make_change("c", 0, key, status="PENDING") for key in "ab"]
    changes += [
        make_change("u", 5, "a", status="PENDING"),
        make_change("u", 6, "a", status=None),
        make_change("u", 10, "a"),
    ]
    changes += [make_change("u", 30, "b"), make_change("d", 31, "b")]
    result = run(history.status_transitions, bronze_changes=changes)
    assert index_by_key(
        result, "to_state", "from_state", "transitions", "median_ms", "p95_ms"
    ) == {
        "SETTLED": ("PENDING", 2, 10, 30),
        "DELETED": ("SETTLED", 1, 1, 1),
    }


def test_detects_each_chain_break_kind_and_ignores_redeliveries(run):
    changes = [
        make_change("c", 1),
        make_change("c", 1),
        make_change("c", 2),
        make_change("u", 3, before=make_row_image(updated_at=None)),
    ]
    changes += [
        make_change("u", 4, before=make_row_image(amount=100.001)),
        make_change("d", 5),
        make_change("u", 6, before=make_row_image()),
    ]
    result = run(monitoring.change_chain_breaks, bronze_changes=changes)
    expected_breaks = {
        2: "CREATE_OVER_LIVE",
        4: "IMAGE_MISMATCH",
        6: "CHANGE_AFTER_DELETE",
    }
    assert index_by_key(result, "source_ts_ms", "break_kind") == expected_breaks


def test_ten_minute_lateness_and_out_of_order_checks_use_strict_comparisons(run):
    ingested_at_ms = to_epoch_ms(day(0))
    changes = [
        make_change("u", ingested_at_ms + 5),
        make_change("u", ingested_at_ms - 600_000),
        make_change("u", None),
    ]
    changes.append(
        make_change("u", ingested_at_ms - 600_001, landed=day(0) + ONE_MICROSECOND)
    )
    result = run(monitoring.late_change_report, bronze_changes=changes)
    assert to_multiset(result) == {(APRIL, 3, 1, 1, 600_000, 600_001, 600_001): 1}


def test_reconciliation_rounds_export_amounts_and_excludes_deleted_ledger_rows(run):
    export_rows = [
        ledger_row("equal", "99.9950"),
        ledger_row("off", "100.0050", status="settled"),
        ledger_row("deleted"),
    ]
    ledger_rows = [
        *map(ledger_row, ("equal", "off", "extra")),
        ledger_row("deleted", is_deleted=True),
    ]
    result = run(
        quarantine.source_reconciliation,
        txn_export_old=export_rows,
        silver_ledger=ledger_rows,
        quarantine_log=ledger_rows[1:2],
    )
    assert index_by_key(
        result, "transaction_id", "finding", "differing_fields", "was_quarantined"
    ) == {
        "off": ("MISMATCH", "amount,status", True),
        "deleted": ("MISSING_IN_LEDGER", None, False),
        "extra": ("EXTRA_IN_LEDGER", None, False),
    }


def test_quarantine_triage_deduplicates_and_classifies_rejected_changes(run):
    def make_rejected_row(key: str | None, ts_ms: int, quarantine_day: int = 0) -> dict:
        return ledger_row(
            key,
            "-1",
            source_ts_ms=ts_ms,
            rejection_reason="INVALID_AMOUNT",
            quarantined_at=day(quarantine_day),
        )

    rejected_rows = [
        make_rejected_row("t1", 9),
        make_rejected_row("t1", 10),
        *(make_rejected_row("t1", 11, quarantine_day) for quarantine_day in (3, 1, 2)),
    ]
    rejected_rows += [make_rejected_row("t2", 1), make_rejected_row(None, 1)]
    result = run(
        quarantine.quarantine_triage,
        quarantine_log=rejected_rows,
        silver_ledger=[ledger_row("t1")],
    )
    assert index_by_key(
        result, "standing", "transactions", "rejected_changes", "first_quarantined_at"
    ) == {
        "SUPERSEDED": (1, 2, day(0)),
        "OUTSTANDING": (1, 1, day(1)),
        "NEVER_LOADED": (1, 1, day(0)),
        "UNIDENTIFIED": (0, 1, day(0)),
    }


def test_vacuum_candidates_exclude_readded_hidden_and_recently_removed_files(run):
    def make_paths(*names: str) -> list[str]:
        return [f"silver/transactions/{name}" for name in names]

    commits = [
        {
            "table_version": 0,
            "committed_at": day(-3),
            "added_files": make_paths("gone", "back"),
            "removed_files": [],
        },
        {
            "table_version": 1,
            "committed_at": day(-2),
            "added_files": [],
            "removed_files": make_paths("gone", "back"),
        },
        {
            "table_version": 2,
            "committed_at": day(0),
            "added_files": make_paths("back"),
            "removed_files": make_paths("young"),
        },
    ]
    file_paths = [
        *make_paths("gone", "back", "young", "orphan", "_log/0"),
        "gold/other",
    ]
    listing = [
        {"file_path": path, "size_bytes": 1, "modified_at": day(0) - ONE_MICROSECOND}
        for path in file_paths
    ]
    result = run(
        upkeep.vacuum_candidates, ledger_commits=commits, storage_files=listing
    )
    assert index_by_key(result, "file_path", "reason") == dict(
        zip(make_paths("gone", "orphan"), ("REMOVED", "ORPHAN"))
    )


def test_not_null_audit_flags_omitted_column_only_without_default(run):
    staged_row = ledger_row(
        merchant_id=None,
        currency=None,
        status=None,
        omitted_columns=["merchant_id", "status"],
    )
    result = to_multiset(
        run(staging.audit_not_null, staged_txns=[staged_row]),
        "column_name",
        "violations",
    )
    assert result.total() == 18 and {
        name for name, violations in result if violations
    } == {"merchant_id", "currency"}


def test_primary_key_audit_ignores_case_but_not_whitespace(run):
    ids = ["twice", "TWICE", " twice", "TAKEN", None]
    staged_rows = [
        ledger_row(key, line_id=n, omitted_columns=[]) for n, key in enumerate(ids)
    ]
    staged_rows.append(ledger_row(None, line_id=9, omitted_columns=["transaction_id"]))
    result = run(
        staging.audit_primary_keys,
        staged_txns=staged_rows,
        txn_export_new=[ledger_row("Taken")],
    )
    expected_conflicts = {"twice": (2, False), "taken": (1, True), None: (1, False)}
    assert (
        index_by_key(result, "key_value", "line_count", "in_target")
        == expected_conflicts
    )


def test_domain_audit_validates_rounded_values_and_code_point_lengths(run):
    fees = ["9.999949", "9.999950", "-0.000049", "-0.000050"]
    staged_rows = [
        {"line_id": n, "fee_percentage": Decimal(fee)} for n, fee in enumerate(fees)
    ]
    staged_rows += [
        {"line_id": 4, "name": "😀" * 255, "merchant_id": uuid_of(1).upper()},
        {"line_id": 5, "name": " " * 256},
    ]
    staged_rows.append({"line_id": 6, "merchant_id": uuid_of(1) + "\n"})
    result = run(staging.audit_domains, staged_merchants=staged_rows)
    assert index_by_key(result, "line_id", "violation") == {
        1: "OVERFLOW",
        3: "NEGATIVE_FEE",
        5: "TOO_LONG",
        6: "BAD_UUID",
    }


def test_foreign_key_audit_includes_deleted_rows_and_skips_null_merchants(run):
    rows = [ledger_row("known"), ledger_row("null", merchant_id=None)]
    rows.append(ledger_row("t", merchant_id="M1", is_deleted=True))
    result = run(
        staging.audit_foreign_keys,
        merchants=[{"merchant_id": "m1"}],
        silver_ledger=rows,
    )
    assert to_multiset(result) == {("silver_ledger", "t", "M1"): 1}


def test_redelivered_merchant_delete_counts_child_rows_once(run):
    messages = [
        make_merchant_change("d", 1),
        make_merchant_change("d", 2),
        make_merchant_change("c", 3),
    ]
    messages.append(make_merchant_change("d", 1, "childless"))
    result = run(
        staging.audit_restricted_deletes,
        cdc_messages=messages,
        txn_export_new=[ledger_row()],
    )
    assert to_multiset(result) == {("m1", to_epoch_ms(day(2)), 0, 1): 1}
