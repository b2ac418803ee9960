"""Streams that ingest broker messages into append-only logs, exactly once across restarts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from changeledger.operators.envelope import (
    decode_messages,
    drop_tombstones,
    message_digest,
    route_topics,
    to_raw_log,
)
from changeledger.payments import POSITION_COLUMNS, TRANSACTIONS, TRANSACTIONS_TOPIC
from changeledger.spec import TableSpec
from changeledger.streaming.copies import deduplicate_stream
from changeledger.streaming.runner import append_to_files

_MESSAGE_COLUMNS_DDL = (
    "kafka_key string, raw_json string, source_partition bigint, source_offset bigint"
)
ROUTED_SCHEMA = f"{_MESSAGE_COLUMNS_DDL}, broker_ts timestamp, table_name string"
DEDUPLICATED_SCHEMA = f"topic string, {_MESSAGE_COLUMNS_DDL}"


def start_landing(
    messages: DataFrame,
    log: str,
    checkpoint: str,
    *,
    topic: str = TRANSACTIONS_TOPIC,
    spec: TableSpec = TRANSACTIONS,
    accept_bare: bool = False,
    drain: bool = False,
) -> StreamingQuery:
    """Ingest every message in ``topic``, including malformed ones, into a raw log partitioned by ``ingest_date``."""
    raw_log = to_raw_log(messages, topic, spec.image_schema, accept_bare)
    return append_to_files(raw_log, log, checkpoint, drain, ["ingest_date"])


def start_routing(
    messages: DataFrame,
    prefix: str,
    tables: Sequence[str],
    folder: str,
    checkpoint: str,
    *,
    drain: bool = False,
) -> StreamingQuery:
    """Route a multi-topic stream to one partition per captured table, dropping other topics and tombstones."""
    routed = decode_messages(drop_tombstones(route_topics(messages, prefix, tables)))
    return append_to_files(
        routed.drop("topic"), folder, checkpoint, drain, ["table_name"]
    )


def start_dropping_redeliveries(
    messages: DataFrame, folder: str, checkpoint: str, *, drain: bool = False
) -> StreamingQuery:
    """Append messages deduplicated by topic, key and value, with no state expiry.

    Only a 32-byte digest of each message is kept in state.
    """
    deduplicated = deduplicate_stream(
        drop_tombstones(messages).withColumn("digest", message_digest()), ["digest"]
    )
    decoded = decode_messages(deduplicated).select(
        "topic", "kafka_key", "raw_json", *POSITION_COLUMNS
    )
    return append_to_files(decoded, folder, checkpoint, drain)
