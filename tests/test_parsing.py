"""Tests for parsing raw messages into typed, validated changes. The malformed messages are synthetic."""

from __future__ import annotations

from datetime import UTC, datetime
from decimal import Decimal

from changeledger.operators.envelope import to_raw_log
from changeledger.operators.feed_health import detect_schema_drift
from changeledger.operators.quality import validate_changes
from changeledger.payments import MESSAGE_SCHEMA, TRANSACTIONS, TRANSACTIONS_TOPIC
from changeledger.sources.streams import from_kafka_records, build_kafka_options
from changeledger.sources.tables import create_empty_df
from tests.builders import make_change, day, create_df, make_row_image, make_message
from tests.comparing import to_multiset, collect_records

SAMPLE_PAYLOAD = '{"op":"c","ts_ms":5,"after":{"transaction_id":"t1","amount":1.5}}'


def land_messages(spark, raw_messages, **options) -> list[dict]:
    messages_df = create_df(
        spark, "cdc_messages", [make_message(text) for text in raw_messages]
    )
    raw_log_df = to_raw_log(
        messages_df, TRANSACTIONS_TOPIC, TRANSACTIONS.image_schema, **options
    )
    return collect_records(raw_log_df.orderBy("source_offset"))


def collect_validated_column(spark, changes, column: str) -> list:
    return [
        row[column]
        for row in collect_records(
            validate_changes(create_df(spark, "bronze_changes", changes)).orderBy(
                "source_offset"
            )
        )
    ]


def test_malformed_or_unwrapped_messages_are_ingested_unparsed(spark):
    envelope = f'{{"payload":{SAMPLE_PAYLOAD}}}'
    raw_messages = [
        None,
        "",
        "{bad",
        envelope[:-1],
        envelope + "}",
        envelope + envelope,
        f"[{envelope}]",
        SAMPLE_PAYLOAD,
        envelope.replace("1.5", "NaN"),
    ]
    rows = land_messages(spark, raw_messages)
    assert [row["raw_json"] for row in rows] == raw_messages
    assert {
        (row["cdc_operation"], row["source_ts_ms"], row["after_image"]) for row in rows
    } == {(None, None, None)}


def test_type_mismatch_does_not_affect_other_fields(spark):
    after_json = '{"amount":"12.5","transaction_id":7,"currency":{"a":[true]},"Status":"x","extra":1}'
    (row,) = land_messages(
        spark,
        [f'{{"payload":{{"ts_ms":5.5,"before":3,"after":{after_json},"op":"u"}}}}'],
    )
    assert (row["cdc_operation"], row["source_ts_ms"], row["before_image"]) == (
        "u",
        None,
        None,
    )
    non_null_fields = {
        name: value for name, value in row["after_image"].items() if value is not None
    }
    assert non_null_fields == {"transaction_id": "7", "currency": '{"a":[true]}'}


def test_non_numeric_json_amount_parses_as_null(spark):
    amounts = ['""', '"NaN"', '"AYag"', "true", "[1]", '{"scale":2,"value":[1]}']
    rows = land_messages(
        spark,
        [
            f'{{"payload":{{"after":{{"amount":{amount},"status":"x"}},"op":"c"}}}}'
            for amount in amounts
        ],
    )
    actual = {
        (
            row["after_image"]["amount"],
            row["after_image"]["status"],
            row["cdc_operation"],
        )
        for row in rows
    }
    assert actual == {(None, "x", "c")}


def test_accept_bare_parses_unwrapped_messages(spark):
    wrapped, bare = land_messages(
        spark, [f'{{"payload":{SAMPLE_PAYLOAD}}}', SAMPLE_PAYLOAD], accept_bare=True
    )
    assert bare["after_image"] == wrapped["after_image"]
    assert (
        bare["cdc_operation"],
        bare["source_ts_ms"],
        bare["after_image"]["amount"],
    ) == ("c", 5, 1.5)


def test_ingest_date_uses_utc(spark):
    (row,) = land_messages(spark, ["{}"], now=day(0.01))
    assert (row["ingested_at"], row["ingest_date"]) == (day(0.01), day(0).date())


def test_amounts_round_half_away_from_zero_using_decimal_representation(spark):
    cases = {
        0.004: "0.00",
        0.005: "0.01",
        1.005: "1.01",
        2.675: "2.68",
        -1.005: "-1.01",
        1e15: "1000000000000000",
    }
    unrepresentable_amounts = [1e16, float("nan"), float("inf"), None]
    amounts = collect_validated_column(
        spark,
        [
            make_change("c", 1, amount=amount)
            for amount in [*cases, *unrepresentable_amounts]
        ],
        "amount",
    )
    assert amounts == [*map(Decimal, cases.values()), None, None, None, None]


def test_timestamps_parse_as_iso_8601_and_default_to_utc(spark):
    cases = {
        "2024-01-01T23:30:00-02:00": datetime(2024, 1, 2, 1, 30, tzinfo=UTC),
        "2024-01-01T23:30+0530": datetime(2024, 1, 1, 18, 0, tzinfo=UTC),
        "2026-03-08T02:30:00.000001": datetime(2026, 3, 8, 2, 30, 0, 1, tzinfo=UTC),
        "2026-03-08": datetime(2026, 3, 8, tzinfo=UTC),
        **dict.fromkeys(["2026-02-30T00:00:00Z", "12:30", "2026", "now", ""]),
    }
    assert collect_validated_column(
        spark, [make_change("c", 1, created_at=text) for text in cases], "created_at"
    ) == list(cases.values())


def test_null_after_image_field_falls_back_to_before_image(spark):
    update = make_change("u", 1, before=make_row_image(currency="EUR"), currency=None)
    assert collect_validated_column(spark, [update], "currency") == ["EUR"]


def test_rejection_reason_is_first_failed_rule(spark):
    cases = [
        (
            make_change("c", 1, key=None, amount=-1.0, status="FAILED"),
            "NULL_TRANSACTION_ID",
        ),
        (make_change("c", 1, amount=0.004, status="FAILED"), "INVALID_AMOUNT"),
        (make_change("d", 1, amount=None), "INVALID_AMOUNT"),
        (make_change("c", 1, status="settled"), "INVALID_STATUS"),
        (make_change(None, None, key="", status=None, merchant_id=None), None),
    ]
    assert collect_validated_column(
        spark, [row for row, _ in cases], "rejection_reason"
    ) == [reason for _, reason in cases]


def test_schema_drift_uses_last_value_of_duplicate_json_key(spark):
    raw_json = r'{"payload":{"after":{"amount":1,"a\"é":"null","amount":"1"}}}'
    raw_log_df = create_df(
        spark, "bronze_changes", [{**make_change("c", 1), "raw_json": raw_json}]
    )
    assert to_multiset(
        detect_schema_drift(raw_log_df, TRANSACTIONS.image_schema),
        "field_name",
        "json_type",
        "messages",
        "verdict",
    ) == {
        ("amount", "string", 1, "WRONG_TYPE"): 1,
        ('a"é', "string", 1, "NEW_FIELD"): 1,
    }


def test_kafka_options_start_at_earliest_offset_and_tolerate_data_loss():
    assert build_kafka_options("kafka://one:9092,two:9092", ["a", "b"]) == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }


def test_kafka_records_are_converted_to_message_schema(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    assert (
        from_kafka_records(create_empty_df(spark, kafka_schema)).dtypes
        == create_empty_df(spark, MESSAGE_SCHEMA).dtypes
    )
