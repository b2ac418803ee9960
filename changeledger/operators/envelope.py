"""Decode broker messages and parse their CDC envelopes into raw log rows."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changeledger.functions.json_text import with_parsed_json
from changeledger.functions.times import timestamp_or_now, utc_date
from changeledger.payments import POSITION_COLUMNS

WRAPPED = "WRAPPED"
BARE = "BARE"
UNREADABLE = "UNREADABLE"

# Maps each parsed raw log column to its source field in the CDC message.
PARSED_COLUMNS = {
    "cdc_operation": "op",
    "source_ts_ms": "ts_ms",
    "before_image": "before",
    "after_image": "after",
}


def drop_tombstones(messages: DataFrame) -> DataFrame:
    """Drop the null-valued messages that a broker may send after a delete."""
    return messages.filter(F.col("message_value").isNotNull())


def route_topics(messages: DataFrame, prefix: str, tables: Iterable[str]) -> DataFrame:
    """Filter to the ``<prefix>.<table>`` topics and label each message with its ``table_name``."""
    table_messages = messages.filter(
        F.col("topic").isin([f"{prefix}.{table}" for table in tables])
    )
    return table_messages.withColumn("table_name", F.substring_index("topic", ".", -1))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Replace the binary key and value with the string columns ``kafka_key`` and ``raw_json``."""
    decoded_columns = {
        "kafka_key": F.col("message_key").cast("string"),
        "raw_json": F.col("message_value").cast("string"),
    }
    return messages.withColumns(decoded_columns).drop("message_key", "message_value")


def message_digest() -> Column:
    """Return a 32-byte SHA-256 digest of the message's topic, key and value."""
    hashes = [
        F.coalesce(F.sha2(name, 256), F.lit("null"))
        for name in ("message_key", "message_value")
    ]
    return F.unhex(F.sha2(F.concat_ws(":", *hashes, "topic"), 256))


def parse_envelope(
    df: DataFrame, image_schema: StructType, accept_bare: bool = False
) -> DataFrame:
    """Parse the operation, timestamp and both row images from ``raw_json``, and add the ``envelope`` type.

    A change is normally wrapped in a ``payload`` field. With ``accept_bare``, messages with top-level images
    are also accepted. For anything else the four parsed columns are null.
    """
    image_ddl = image_schema.simpleString()
    payload_ddl = f"op: string, ts_ms: bigint, before: {image_ddl}, after: {image_ddl}"
    message_ddl = f"payload: struct<{payload_ddl}>" + (
        f", {payload_ddl}" if accept_bare else ""
    )
    message = F.col("_message")
    is_wrapped = message["payload"].isNotNull()

    def select_by_envelope(if_wrapped: Column, if_bare: Column) -> Column:
        case_expr = F.when(is_wrapped, if_wrapped)
        if accept_bare:
            case_expr = case_expr.when(
                message["before"].isNotNull() | message["after"].isNotNull(), if_bare
            )
        return case_expr

    columns = {
        name: select_by_envelope(message["payload"][field], message[field])
        for name, field in PARSED_COLUMNS.items()
    }
    columns["envelope"] = select_by_envelope(F.lit(WRAPPED), F.lit(BARE)).otherwise(
        UNREADABLE
    )
    return (
        with_parsed_json(df, "_message", F.col("raw_json"), message_ddl)
        .withColumns(columns)
        .drop("_message")
    )


def with_lsn(log: DataFrame) -> DataFrame:
    """Add ``lsn``, the source database's log sequence number, which is only available in ``raw_json``."""
    parsed = with_parsed_json(
        log,
        "_message",
        F.col("raw_json"),
        "payload: struct<source: struct<lsn: bigint>>",
    )
    return parsed.withColumn("lsn", F.col("_message.payload.source.lsn")).drop(
        "_message"
    )


def with_ingestion_time(df: DataFrame, now: datetime | None = None) -> DataFrame:
    return df.withColumns(
        {
            "ingested_at": timestamp_or_now(now),
            "ingest_date": utc_date(timestamp_or_now(now)),
        }
    )


def to_raw_log(
    messages: DataFrame,
    topic: str,
    image_schema: StructType,
    accept_bare: bool = False,
    now: datetime | None = None,
) -> DataFrame:
    """Return one raw log row per message in ``topic``, including messages that cannot be parsed."""
    decoded = decode_messages(messages.filter(F.col("topic") == topic))
    parsed = with_ingestion_time(
        parse_envelope(decoded, image_schema, accept_bare), now
    )
    return parsed.select(
        *POSITION_COLUMNS,
        "kafka_key",
        *PARSED_COLUMNS,
        "raw_json",
        "ingested_at",
        "ingest_date",
    )


def select_after_image_fields(log: DataFrame) -> DataFrame:
    """Select the main after-image fields of every change, exactly as ingested. They are null for deletes."""
    after_fields = [
        f"after_image.{name}" for name in ("transaction_id", "amount", "status")
    ]
    return log.select(*POSITION_COLUMNS, "cdc_operation", *after_fields, "ingest_date")
