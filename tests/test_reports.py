"""Tests for long chains, long series and boundary values that the reference SQL comparisons cover only by chance."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from changeledger.operators.feed_health import find_offset_gaps, find_order_conflicts
from changeledger.operators.finance import compute_daily_payouts
from changeledger.operators.kpis import find_volume_outliers
from changeledger.operators.lineage import resolve_current_ids, find_key_changes
from changeledger.operators.quality import get_valid_changes
from changeledger.operators.review import (
    sample_by_monetary_unit,
    find_repeated_payments,
)
from changeledger.operators.summary import build_merchant_daily_summary
from changeledger.session import temporary_settings
from tests.builders import make_change, day, create_df, ledger_row, make_message
from tests.comparing import to_multiset, index_by_key


def test_lineage_resolves_long_chains_and_returns_null_for_cycles(spark):
    edges = [(f"n{n}", f"n{n + 1}") for n in range(20)] + [
        ("a", "b"),
        ("b", "c"),
        ("c", "a"),
        ("into", "a"),
    ]
    changes = [
        make_change(op, 1, key, lsn=lsn)
        for lsn, edge in enumerate(edges)
        for op, key in zip("dc", edge)
    ]
    lineage_df = resolve_current_ids(
        find_key_changes(create_df(spark, "bronze_changes", changes))
    )
    assert index_by_key(lineage_df, "transaction_id", "current_id", "hops") == {
        **{f"n{n}": ("n20", 20 - n) for n in range(20)},
        **dict.fromkeys(["a", "b", "c", "into"], (None, None)),
    }


def test_payout_balance_carries_over_across_arrow_batches(spark):
    amounts = {0: "60", 1: "39.99", 2: "0.01", 3: "-250", 9: "300", 10: "50"}
    ledger_rows = [
        ledger_row(
            f"t{n}",
            amount.lstrip("-"),
            created_at=day(n),
            status="REFUNDED" if "-" in amount else "SETTLED",
        )
        for n, amount in amounts.items()
    ]
    with temporary_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        payouts_df = compute_daily_payouts(
            build_merchant_daily_summary(
                create_df(spark, "silver_ledger", ledger_rows)
            ),
            Decimal(100),
        )
        actual = index_by_key(payouts_df, "transaction_date", "payout", "carried_out")
    expected = [(0, 60), (0, Decimal("99.99")), (100, 0), (0, -250), (0, 50), (100, 0)]
    assert [actual[date] for date in sorted(actual)] == expected


def test_detects_offset_gaps_across_bitmap_word_boundaries(spark):
    offsets = [5, 62, 63, 64, 127, 129, *range(192, 320), 2**40]
    messages_df = create_df(
        spark,
        "cdc_messages",
        [make_message(None, source_offset=offset) for offset in offsets + [63]],
    )
    gaps = index_by_key(find_offset_gaps(messages_df), "first_missing", "last_missing")
    assert gaps == {6: 61, 65: 126, 128: 128, 130: 191, 320: 2**40 - 1}


def test_repeated_payment_group_can_exceed_max_gap_and_span_slices(spark, tiny_slices):
    seconds = [*range(0, 1200, 60), 1200.000001]
    ledger_rows = [
        ledger_row(f"t{n:02}", created_at=day(0) + timedelta(seconds=s))
        for n, s in enumerate(seconds)
    ]
    repeated_df = find_repeated_payments(create_df(spark, "silver_ledger", ledger_rows))
    actual = index_by_key(
        repeated_df,
        "transaction_id",
        "first_transaction_id",
        "group_size",
        "attempt_number",
    )
    assert actual == {f"t{n:02}": ("t00", 20, n + 1) for n in range(20)}


def test_monetary_unit_sample_selects_payment_that_reaches_sampling_point(spark):
    amounts = {"a": "4.99", "b": "0.01", "c": "9.99", "d": "20.01", "e": "0.01"}
    ledger_df = create_df(
        spark,
        "silver_ledger",
        [ledger_row(key, amount) for key, amount in amounts.items()],
    )
    assert index_by_key(
        sample_by_monetary_unit(ledger_df, Decimal(5), Decimal(10)),
        "transaction_id",
        "hits",
    ) == {"b": 1, "d": 3}


def test_outlier_must_exceed_five_median_absolute_deviations(spark):
    last_amounts = {"on the limit": "105.00", "beyond": "105.01"}
    ledger_rows = [
        ledger_row(f"{merchant}{n}", amount, merchant_id=merchant, created_at=day(n))
        for merchant, last_amount in last_amounts.items()
        for n, amount in enumerate(
            ["99", "99", "100", "100", "100", "101", "101", last_amount]
        )
    ]
    outliers_df = find_volume_outliers(
        build_merchant_daily_summary(create_df(spark, "silver_ledger", ledger_rows))
    )
    assert to_multiset(outliers_df, "merchant_id", "total_settled_volume") == {
        ("beyond", Decimal("105.01")): 1
    }


def test_order_conflict_requires_two_lsns_and_differing_states(spark):
    def make_update_pair(key: str, kept_lsn: int | None, **fields) -> list[dict]:
        return [
            make_change("u", 20, key, lsn=kept_lsn),
            make_change("u", 10, key, lsn=2, **fields),
        ]

    changes = [
        *make_update_pair("conflict", 1, amount=5.0, status="REFUNDED"),
        *make_update_pair("same state", 1),
        *make_update_pair("in order", 3, amount=5.0),
        *make_update_pair("unplaced", None, amount=5.0),
        *make_update_pair("rejected", 1, amount=-5.0),
    ]
    conflicts_df = find_order_conflicts(
        get_valid_changes(create_df(spark, "bronze_changes", changes))
    )
    assert index_by_key(
        conflicts_df, "transaction_id", "kept_lsn", "committed_lsn", "differing_fields"
    ) == {"conflict": (1, 2, "amount,status")}
