"""Windowed streaming aggregations. Windows never close, so late changes still update them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeledger import payments
from changeledger.functions.numbers import sum_money, safe_divide
from changeledger.functions.times import epoch_ms_to_timestamp
from changeledger.operators.capture import CREATE
from changeledger.operators.envelope import decode_messages, parse_envelope
from changeledger.operators.quality import validate_changes, get_valid_changes
from changeledger.streaming.copies import deduplicate_stream
from changeledger.streaming.runner import upsert_windows

_COUNTED_RULES = {
    "null_id_count": payments.NULL_TRANSACTION_ID,
    "invalid_amount_count": payments.INVALID_AMOUNT,
    "invalid_status_count": payments.INVALID_STATUS,
}


def start_reject_rates(
    messages: DataFrame,
    location: str,
    checkpoint: str,
    *,
    topic: str = payments.TRANSACTIONS_TOPIC,
    length: str = "10 minutes",
    drain: bool = False,
) -> StreamingQuery:
    """Maintain message counts and rejection counts by reason, per tumbling window of broker timestamps."""
    decoded = decode_messages(messages.filter(F.col("topic") == topic))
    validated = validate_changes(
        parse_envelope(decoded, payments.TRANSACTIONS.image_schema)
    )
    reason = F.col("rejection_reason")
    windows = validated.groupBy(
        F.window("broker_ts", length)["start"].alias("window_start")
    ).agg(
        F.count("*").alias("messages"),
        *[
            F.count_if(reason == rule.reason).alias(name)
            for name, rule in _COUNTED_RULES.items()
        ],
        safe_divide(F.count(reason), F.count("*")).alias("reject_rate"),
    )
    return upsert_windows(windows, ["window_start"], location, checkpoint, drain)


def start_merchant_velocity(
    log: DataFrame,
    location: str,
    checkpoint: str,
    *,
    length: str = "1 hour",
    slide: str = "15 minutes",
    drain: bool = False,
) -> StreamingQuery:
    """Aggregate new payments by merchant, currency and sliding window, deduplicating redelivered create events."""
    dedup_keys = ["transaction_id", "source_ts_ms", "merchant_id", "currency", "amount"]
    creates = get_valid_changes(log).filter(
        (F.col("cdc_operation") == CREATE) & F.isnotnull("source_ts_ms")
    )
    deduplicated = deduplicate_stream(creates.select(dedup_keys), dedup_keys)
    windowed = deduplicated.withColumn(
        "window_start",
        F.window(epoch_ms_to_timestamp("source_ts_ms"), length, slide)["start"],
    )
    keys = ["merchant_id", "currency", "window_start"]
    windows = windowed.groupBy(keys).agg(
        F.count("*").alias("payments"),
        sum_money("amount").alias("total_amount"),
        F.max("amount").alias("max_amount"),
    )
    return upsert_windows(windows, keys, location, checkpoint, drain)
