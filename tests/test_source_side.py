"""Tests for generating a CDC feed from exports and loading staged inserts."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal
from uuid import UUID

import pytest

from changeledger.jobs.loading import bulk_load, import_export, insert_if_absent
from changeledger.jobs.publishing import publish_changes
from changeledger.payments import (
    MERCHANTS,
    POSITION_COLUMNS,
    TRANSACTIONS,
    TRANSACTIONS_TOPIC,
)
from changeledger.plans import feed, staging
from changeledger.plans.period import EXPORTED_MS, NOW
from changeledger.sources.inputs import get_input_path, read_input
from changeledger.sources.streams import read_message_stream
from changeledger.sources.tables import read_table
from changeledger.streaming.landing import start_landing
from tests.builders import add_file, create_df, ledger_row, uuid_of
from tests.comparing import to_multiset, index_by_key, collect_records

EVENT_COLUMNS = ["cdc_operation", "source_ts_ms", "before_image", "after_image"]


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def convert_to_source_types(image: dict | None) -> dict | None:
    """Convert a serialized CDC row image to the source table's data types."""
    if image is None:
        return None
    assert image["created_at"].endswith("Z")
    timestamps = {
        name: datetime.fromisoformat(image[name])
        for name in ("created_at", "updated_at")
    }
    return {**image, **timestamps, "amount": Decimal(str(image["amount"]))}


def test_replaying_encoded_messages_on_old_export_yields_new_export(spark, data_dir):
    replayed, expected = (
        {
            row["transaction_id"]: row
            for row in collect_records(read_input(spark, data_dir, name))
        }
        for name in ("txn_export_old", "txn_export_new")
    )
    for message in collect_records(feed.cdc_encode_messages(spark, data_dir)):
        key = message["transaction_id"]
        payload = json.loads(message["message_value"])["payload"]
        assert json.loads(message["message_key"]) == {
            "payload": {"transaction_id": key}
        }
        assert (payload["op"], payload["ts_ms"]) == (
            message["cdc_operation"],
            EXPORTED_MS,
        )
        assert convert_to_source_types(payload["before"]) == replayed.pop(key, None)
        if payload["op"] != "d":
            replayed[key] = convert_to_source_types(payload["after"])
    assert replayed == expected


def test_published_events_are_ingested_unchanged_with_unique_offsets(
    spark, awkward_dir, at, tmp_path
):
    events_df = feed.cdc_snapshot_diff(spark, awkward_dir)
    broker_path = str(tmp_path / "broker")
    for predicate in ("cdc_operation = 'u'", "cdc_operation != 'u'"):
        publish_changes(
            events_df.filter(predicate),
            TRANSACTIONS.key,
            TRANSACTIONS_TOPIC,
            broker_path,
        )
    messages_df = read_message_stream(spark, broker_path, [TRANSACTIONS_TOPIC])
    start_landing(messages_df, at.raw_log, at.state, drain=True).awaitTermination()

    raw_log_df = read_table(spark, at.raw_log)
    ingested_events = {
        json.loads(key)["payload"]["transaction_id"]: (
            operation,
            ts_ms,
            convert_to_source_types(before),
            convert_to_source_types(after),
        )
        for key, (operation, ts_ms, before, after) in index_by_key(
            raw_log_df, "kafka_key", *EVENT_COLUMNS
        ).items()
    }
    assert ingested_events == index_by_key(events_df, "transaction_id", *EVENT_COLUMNS)
    assert set(to_multiset(raw_log_df, *POSITION_COLUMNS).values()) == {1}


def test_staging_defaults_apply_only_to_omitted_columns(spark, data_dir):
    defaults = {
        "currency": "USD",
        "status": "PENDING",
        "created_at": NOW,
        "updated_at": NOW,
    }
    filled_rows = {
        row["line_id"]: row
        for row in collect_records(staging.apply_staging_defaults(spark, data_dir))
    }
    transaction_ids = [row["transaction_id"] for row in filled_rows.values()]
    for staged_row in collect_records(read_input(spark, data_dir, "staged_txns")):
        row, omitted_columns = filled_rows.pop(staged_row["line_id"]), staged_row.pop(
            "omitted_columns"
        )
        defaulted_columns = {
            name
            for name, value in staged_row.items()
            if value is None and name in omitted_columns
        }
        if "transaction_id" in defaulted_columns:
            staged_row["transaction_id"] = str(UUID(row["transaction_id"], version=4))
            assert transaction_ids.count(row["transaction_id"]) == 1
        applied_defaults = {
            name: value for name, value in defaults.items() if name in defaulted_columns
        }
        assert row == {
            **staged_row,
            **applied_defaults,
            "id_generated": "transaction_id" in defaulted_columns,
        }
    assert not filled_rows


def test_merchant_insert_if_absent_is_idempotent(spark, awkward_dir, tmp_path):
    staged_df = read_input(spark, awkward_dir, "staged_merchants")
    table_path = str(tmp_path)
    import_export(
        spark, get_input_path(awkward_dir, "merchants"), table_path, MERCHANTS
    )
    assert [
        insert_if_absent(staged_df, table_path, MERCHANTS).version for _ in range(2)
    ] == [1, 1]


def test_retried_bulk_load_loads_or_rejects_each_row_exactly_once(
    spark, tmp_path, fail_commits
):
    def make_staged_row(key: str | None, **columns) -> dict:
        return ledger_row(key, "1.00005", merchant_id=uuid_of(9).upper(), **columns)

    table_path = str(tmp_path / "transactions")
    rejects_path = str(tmp_path / "refused")
    export_path = add_file(
        tmp_path / "export", "txn_export_new", [ledger_row(uuid_of(1))]
    )
    import_export(spark, export_path, table_path, TRANSACTIONS)
    staged_rows = [
        make_staged_row(uuid_of(1)),
        make_staged_row(uuid_of(2).upper()),
        make_staged_row(uuid_of(2)),
        make_staged_row(None, omitted_columns=["transaction_id"]),
    ]
    staged_df = create_df(
        spark,
        "staged_txns",
        [{**row, "line_id": n} for n, row in enumerate(staged_rows)],
    )
    merchants_df = create_df(spark, "merchants", [{"merchant_id": uuid_of(9)}])

    fail_commits(table_path)
    with pytest.raises(OSError):
        bulk_load(staged_df, merchants_df, table_path, rejects_path, "monday")
    for _ in range(2):
        outcomes = index_by_key(
            bulk_load(staged_df, merchants_df, table_path, rejects_path, "monday"),
            "line_id",
            "outcome",
        )
        assert outcomes == {
            0: "KEY_EXISTS",
            1: "LOADED",
            2: "KEY_REPEATED",
            3: "LOADED",
        }

    stored_rows = index_by_key(
        read_table(spark, table_path), "transaction_id", "merchant_id", "amount"
    )
    assert (len(stored_rows), stored_rows[uuid_of(2)]) == (
        3,
        (uuid_of(9), Decimal("1.0001")),
    )
    assert index_by_key(read_table(spark, rejects_path), "line_id", "outcome") == {
        0: "KEY_EXISTS",
        2: "KEY_REPEATED",
    }
