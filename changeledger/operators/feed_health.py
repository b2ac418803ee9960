"""Monitor the CDC feed for freshness, completeness, latency and schema drift."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from changeledger.functions.compare import differing_fields
from changeledger.functions.json_text import (
    STRING_MARKER,
    mark_strings,
    infer_marked_json_type,
    strip_string_marker,
    with_parsed_json,
)
from changeledger.functions.numbers import floor_div
from changeledger.functions.times import timestamp_or_now, utc_date
from changeledger.operators.capture import CREATE, DELETE, UPDATE
from changeledger.operators.conform import image_field
from changeledger.operators.envelope import (
    PARSED_COLUMNS,
    drop_tombstones,
    message_digest,
    with_lsn,
)
from changeledger.operators.merge import first_per_key
from changeledger.operators.percentiles import percentile, rank_distinct_values
from changeledger.operators.slicing import SlicedGroups, previous, running_max
from changeledger.payments import (
    CHANGE_ORDER,
    POSITION_COLUMNS,
    REFRESH_SECONDS,
    TRANSACTIONS,
)
from changeledger.sources.scratch import materialize

_KEY = TRANSACTIONS.key
_TOPIC_PARTITION = ["topic", "source_partition"]
_CONTINUITY_FIELDS = ["merchant_id", "amount", "currency", "status"]


def compute_partition_freshness(
    messages: DataFrame,
    now: datetime | None = None,
    max_lag_seconds: int = REFRESH_SECONDS,
) -> DataFrame:
    """Report the latest message and lag per topic partition. An idle source is indistinguishable from a failed one."""
    raw_json = F.col("message_value").cast("string")
    parsed = with_parsed_json(
        messages, "message", raw_json, "payload: struct<ts_ms: bigint>"
    )
    partition_stats = parsed.groupBy(_TOPIC_PARTITION).agg(
        F.count("*").alias("messages"),
        F.max("source_offset").alias("last_offset"),
        F.max("broker_ts").alias("last_broker_ts"),
        F.max("message.payload.ts_ms").alias("newest_change_ms"),
    )
    lag = floor_div(
        F.unix_micros(timestamp_or_now(now)) - F.unix_micros("last_broker_ts"),
        1_000_000,
    )
    return partition_stats.withColumns(
        {"lag_seconds": lag, "is_stale": lag > max_lag_seconds}
    )


def compute_delivery_latency(messages: DataFrame) -> DataFrame:
    """Compute latency statistics per topic, arrival date and pipeline stage (``leg``).

    ``CAPTURE`` measures database commit to connector, and ``DELIVERY`` measures connector to broker. A
    message with a missing timestamp is excluded from the stages that need it.
    """
    message_ddl = "payload: struct<ts_ms: bigint, source: struct<ts_ms: bigint>>"
    parsed = with_parsed_json(
        messages, "message", F.col("message_value").cast("string"), message_ddl
    )
    commit_ts_ms = F.col("message.payload.source.ts_ms")
    capture_ts_ms = F.col("message.payload.ts_ms")
    stage_latencies = parsed.select(
        "topic",
        utc_date("broker_ts").alias("broker_date"),
        F.try_subtract(capture_ts_ms, commit_ts_ms).alias("CAPTURE"),
        F.try_subtract(F.unix_millis("broker_ts"), capture_ts_ms).alias("DELIVERY"),
    )
    durations = stage_latencies.unpivot(
        ["topic", "broker_date"], None, "leg", "duration_ms"
    ).dropna(subset="duration_ms")
    group_keys = ["topic", "broker_date", "leg"]
    return (
        rank_distinct_values(durations, group_keys, "duration_ms")
        .groupBy(group_keys)
        .agg(
            F.sum("frequency").alias("messages"),
            percentile("duration_ms", 50).alias("median_ms"),
            percentile("duration_ms", 99).alias("p99_ms"),
            F.max("duration_ms").alias("max_ms"),
        )
    )


def find_multi_partition_keys(messages: DataFrame) -> DataFrame:
    """Find keys that span multiple partitions of a topic. The broker does not guarantee order across partitions."""
    grouped = messages.dropna(subset="message_key").groupBy("topic", "message_key")
    key_stats = grouped.agg(
        F.count_distinct("source_partition").alias("partitions"),
        F.count("*").alias("messages"),
        F.min("broker_ts").alias("first_broker_ts"),
        F.max("broker_ts").alias("last_broker_ts"),
    )
    return key_stats.filter("partitions > 1").withColumn(
        "message_key", F.col("message_key").cast("string")
    )


def summarise_redeliveries(messages: DataFrame) -> DataFrame:
    """Report redelivered changes, duplicate counts and the longest redelivery delay per topic and first arrival date.

    Only a digest of each message is shuffled.
    """
    grouped = drop_tombstones(messages).groupBy(
        "topic", message_digest().alias("digest")
    )
    delivery_stats = grouped.agg(
        F.count("*").alias("copies"),
        F.min("broker_ts").alias("first_at"),
        F.max("broker_ts").alias("last_at"),
    )
    return delivery_stats.groupBy(
        "topic", utc_date("first_at").alias("broker_date")
    ).agg(
        F.count("*").alias("changes"),
        F.count_if(F.col("copies") > 1).alias("redelivered_changes"),
        F.sum(F.col("copies") - 1).alias("extra_copies"),
        F.max(F.unix_millis("last_at") - F.unix_millis("first_at")).alias(
            "longest_gap_ms"
        ),
    )


def find_order_conflicts(changes: DataFrame) -> DataFrame:
    """Find transactions whose latest valid change in feed order is not the latest in commit (LSN) order.

    A merge uses feed order, based on connector timestamps and broker offsets. Only conflicts that result in
    a different state are reported. Transactions whose latest change in feed order has no LSN are skipped.
    """
    compared_fields = [*_CONTINUITY_FIELDS, "is_deleted"]
    latest_by_feed = F.max(F.struct(*CHANGE_ORDER, "lsn", *compared_fields)).alias(
        "kept"
    )
    latest_by_lsn = F.max(F.struct("lsn", *CHANGE_ORDER, *compared_fields)).alias(
        "committed"
    )
    latest_changes = with_lsn(changes).groupBy(_KEY).agg(latest_by_feed, latest_by_lsn)
    conflicts = latest_changes.filter("kept.lsn < committed.lsn").select(
        _KEY,
        F.col("kept.lsn").alias("kept_lsn"),
        F.col("kept.source_ts_ms").alias("kept_ts_ms"),
        F.col("committed.lsn").alias("committed_lsn"),
        F.col("committed.source_ts_ms").alias("committed_ts_ms"),
        differing_fields("kept", "committed", compared_fields).alias(
            "differing_fields"
        ),
    )
    return conflicts.filter("differing_fields != ''")


def find_offset_gaps(offsets: DataFrame) -> DataFrame:
    """Find the ranges of missing offsets between the observed offsets of each topic partition.

    Offsets are packed into 64-bit bitmaps before the shuffle. Only the first and last offset of a contiguous
    run within a bitmap can border a gap, so only those are sorted.
    """
    bitmaps = offsets.groupBy(
        *_TOPIC_PARTITION, F.expr("source_offset & ~63").alias("word_start")
    ).agg(F.expr("bit_or(shiftleft(1L, int(source_offset & 63)))").alias("bits"))
    boundary_bits = F.expr(
        "filter(sequence(0, 63), bit -> getbit(bits & ~((bits << 1) & (bits >>> 1)), bit) = 1)"
    )
    boundaries = bitmaps.withColumn("bit", F.explode(boundary_bits)).select(
        *_TOPIC_PARTITION,
        F.expr("word_start + bit").alias("edge"),
        F.expr("getbit(bits << 1, bit) = 0").alias("starts_stretch"),
    )
    boundaries = materialize(boundaries, "offset-edges")
    with_previous = SlicedGroups(boundaries, _TOPIC_PARTITION, ["edge"]).scan(
        boundaries, before=previous("edge")
    )
    return with_previous.filter("starts_stretch AND edge > before.edge + 1").select(
        *_TOPIC_PARTITION,
        (F.col("before.edge") + 1).alias("first_missing"),
        (F.col("edge") - 1).alias("last_missing"),
        (F.col("edge") - F.col("before.edge") - 1).alias("missing_count"),
    )


def find_continuity_breaks(log: DataFrame) -> DataFrame:
    """Find changes inconsistent with their transaction's previous change, indicating a lost or corrupt event."""
    changes = log.withColumn(_KEY, image_field(_KEY)).dropna(
        subset=[_KEY, "source_ts_ms"]
    )
    deduplicated = first_per_key(
        changes, list(PARSED_COLUMNS), ["source_offset", "source_partition"]
    )
    before_state, after_state = (
        F.struct(*[f"{side}_image.{name}" for name in _CONTINUITY_FIELDS])
        for side in ("before", "after")
    )
    transitions = deduplicated.select(
        _KEY,
        *CHANGE_ORDER,
        "cdc_operation",
        before_state.alias("began"),
        F.when(F.isnotnull("after_image"), after_state).alias("ended"),
    )
    with_previous = SlicedGroups(changes, [_KEY], CHANGE_ORDER).scan(
        transitions, last=previous("ended", "source_ts_ms")
    )
    previous_state = F.col("last.ended")
    operation = F.col("cdc_operation")
    break_kind = (
        F.when((operation == CREATE) & previous_state.isNotNull(), "CREATE_OVER_LIVE")
        .when(
            operation.isin(UPDATE, DELETE) & previous_state.isNull(),
            "CHANGE_AFTER_DELETE",
        )
        .when(
            operation.isin(UPDATE, DELETE) & (previous_state != F.col("began")),
            "IMAGE_MISMATCH",
        )
    )
    return with_previous.select(
        *POSITION_COLUMNS,
        _KEY,
        "cdc_operation",
        "source_ts_ms",
        F.col("last.source_ts_ms").alias("previous_ts_ms"),
        break_kind.alias("break_kind"),
    ).dropna(subset=["previous_ts_ms", "break_kind"])


def compute_daily_lateness(
    log: DataFrame, late_threshold_ms: int = REFRESH_SECONDS * 1000
) -> DataFrame:
    """Compute ingestion lag per ingest date, and count changes ingested after a newer change for the same key."""
    changes = log.filter("source_ts_ms IS NOT NULL").select(
        image_field(_KEY).alias(_KEY), "ingested_at", *CHANGE_ORDER, "ingest_date"
    )
    # Changes in the same batch are sorted by event time, so only an earlier batch can make one out of order.
    key_groups = SlicedGroups(changes, [_KEY], ["ingested_at", *CHANGE_ORDER])
    lags = key_groups.scan(
        changes, newest_ms=running_max(F.col("source_ts_ms"))
    ).withColumn("lag_ms", F.unix_millis("ingested_at") - F.col("source_ts_ms"))
    out_of_order_count = F.count_if(
        F.isnotnull(_KEY) & (F.col("newest_ms") > F.col("source_ts_ms"))
    )
    return (
        rank_distinct_values(
            lags, ["ingest_date"], "lag_ms", out_of_order_count.alias("overtaken")
        )
        .groupBy("ingest_date")
        .agg(
            F.sum("frequency").alias("changes"),
            F.sum(
                F.when(
                    F.col("lag_ms") > late_threshold_ms, F.col("frequency")
                ).otherwise(0)
            ).alias("late_changes"),
            F.sum("overtaken").alias("out_of_order"),
            percentile("lag_ms", 50).alias("median_lag_ms"),
            percentile("lag_ms", 99).alias("p99_lag_ms"),
            F.max("lag_ms").alias("max_lag_ms"),
        )
    )


def detect_schema_drift(log: DataFrame, image_schema: StructType) -> DataFrame:
    """Compare every field name and JSON type observed in the raw after images with the declared schema."""
    payload_field = f"{STRING_MARKER}payload"
    after_field = f"{STRING_MARKER}after"
    message_ddl = f"`{payload_field}`: struct<`{after_field}`: map<string, string>>"
    parsed = with_parsed_json(
        log, "message", mark_strings(F.col("raw_json")), message_ddl
    )
    image = F.col("message")[payload_field][after_field]
    reversed_entries = parsed.select(
        F.reverse(F.map_keys(image)).alias("names"),
        F.reverse(F.map_values(image)).alias("values"),
        "ingest_date",
    )
    exploded = reversed_entries.select(
        "names", "ingest_date", F.posexplode("values").alias("place", "value")
    )
    field_name = F.get("names", "place")
    observed_fields = (
        exploded.filter(F.array_position("names", field_name) == F.col("place") + 1)
        .groupBy(
            strip_string_marker(field_name).alias("field_name"),
            infer_marked_json_type(F.col("value")).alias("json_type"),
        )
        .agg(
            F.count("*").alias("messages"),
            F.min("ingest_date").alias("first_seen"),
            F.max("ingest_date").alias("last_seen"),
        )
    )
    numeric_fields = [
        field.name for field in image_schema if isinstance(field.dataType, NumericType)
    ]
    declared_type = F.when(
        F.col("field_name").isin(numeric_fields), "number"
    ).otherwise("string")
    drift_status = (
        F.when(~F.col("field_name").isin(image_schema.names), "NEW_FIELD")
        .when(F.col("json_type").isin("null", declared_type), "EXPECTED")
        .otherwise("WRONG_TYPE")
    )
    return observed_fields.withColumn("verdict", drift_status)
