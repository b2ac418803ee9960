"""Alerts on transactions that stay pending for too long.

Spark's state store tracks each transaction's first and last pending and resolved timestamps, which is enough to
determine nearly every pending interval. Only when a transaction was resolved both before and after it first became
pending is the interval's end looked up in a narrow table of all resolutions.

Open and overdue intervals are stored, partitioned by start date, along with the event-time clock. The duration of an
open interval is computed at read time, so a micro-batch writes only the intervals it changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeledger.functions.compare import is_true
from changeledger.functions.times import DAY_MS
from changeledger.jobs.merging import get_partition_dates, delete_and_insert
from changeledger.operators.merge import semi_join
from changeledger.operators.quality import get_valid_changes
from changeledger.payments import PENDING
from changeledger.sources.scratch import staged
from changeledger.sources.tables import Table
from changeledger.streaming.days import build_daily_layout, read_date_ranges
from changeledger.streaming.runner import for_each_batch

_KEYS = ["transaction_id"]
_PENDING_INTERVAL_COLUMNS = [*_KEYS, "pending_since_ms", "resolved_ms"]


def start_pending_alerts(
    log: DataFrame,
    alerts: str,
    state: str,
    *,
    limit_ms: int = DAY_MS,
    drain: bool = False,
) -> StreamingQuery:
    """Maintain the intervals that ``read_alerts`` uses to find transactions pending for longer than ``limit_ms``.

    The clock is the latest event time seen, so an alert can fire without a new change to its transaction and does
    not depend on processing time. ``state`` stores the checkpoint and the resolutions table.
    """
    resolutions_path = f"{state}/resolutions"

    def process_batch(batch: DataFrame) -> None:
        spark = batch.sparkSession
        observation = Observation()
        intervals = Table(spark, alerts)
        resolutions = Table(spark, resolutions_path)
        with staged(
            batch.observe(observation, F.max("seen_ms").alias("newest")), "events"
        ) as events:
            if (max_event_ms := observation.get["newest"]) is None:
                return
            # A replayed batch appends duplicate resolutions, which is safe because only the minimum is used.
            resolutions.append(
                resolutions.gathered(events.select(*_KEYS, "resolved_ms").dropna())
            )
            pending_states = events.dropna(subset="pending_since_ms")
            is_resolved_in_time = is_true(
                F.col("resolved_ms") - F.col("pending_since_ms") <= limit_ms
            )
            # A stored interval always starts at one of its transaction's pending timestamps.
            existing = semi_join(
                read_date_ranges(
                    intervals, pending_states, "pending_since_ms", "last_pending_ms"
                ),
                pending_states,
                _KEYS,
            )
            marks = {
                "clock_ms": max(
                    max_event_ms, intervals.marks.get("clock_ms", max_event_ms)
                ),
                "limit_ms": limit_ms,
            }
            _write_interval_changes(
                intervals,
                existing,
                _join_first_resolution(pending_states, resolutions).filter(
                    ~is_resolved_in_time
                ),
                marks,
            )

    spark = log.sparkSession
    Table(spark, resolutions_path, build_daily_layout("resolved_ms")).declare(
        "transaction_id string, resolved_ms bigint"
    )
    Table(spark, alerts, build_daily_layout("pending_since_ms", _KEYS)).declare(
        "transaction_id string, pending_since_ms bigint, resolved_ms bigint"
    )
    return for_each_batch(
        _extract_events(log),
        process_batch,
        f"{state}/checkpoint",
        drain,
        [alerts, resolutions_path],
        "update",
    )


def read_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """Return transactions that exceeded the pending limit, measuring open intervals against the event-time clock."""
    intervals = Table(spark, alerts)
    duration_ms = F.coalesce(
        "resolved_ms", F.lit(intervals.marks.get("clock_ms"))
    ) - F.col("pending_since_ms")
    return (
        intervals.read()
        .withColumn("waited_ms", duration_ms)
        .filter(duration_ms > intervals.marks.get("limit_ms", 0))
    )


def _extract_events(log: DataFrame) -> DataFrame:
    """Return the aggregated state of each transaction in a micro-batch, unioned with that batch's resolutions."""
    changes = get_valid_changes(log).dropna(subset="source_ts_ms")
    event_time = F.col("source_ts_ms")
    # Null for a change with no status, which only advances the event-time clock.
    is_resolved = F.col("is_deleted") | (F.col("status") != PENDING)
    pending_ms = F.when(~is_resolved, event_time)
    resolved_ms = F.when(is_resolved, event_time)
    states = changes.groupBy(_KEYS).agg(
        F.min(pending_ms).alias("pending_since_ms"),
        F.max(pending_ms).alias("last_pending_ms"),
        F.min(resolved_ms).alias("first_resolved_ms"),
        F.max(resolved_ms).alias("last_resolved_ms"),
        F.max(event_time).alias("seen_ms"),
    )
    resolutions = changes.filter(is_resolved).select(
        *_KEYS, event_time.alias("resolved_ms")
    )
    return states.unionByName(resolutions, allowMissingColumns=True)


def _join_first_resolution(pending_states: DataFrame, resolutions: Table) -> DataFrame:
    """Join each pending interval to the first resolution at or after its start, if any."""
    start_ms = F.col("pending_since_ms")
    first_resolved_ms = F.col("first_resolved_ms")
    is_ambiguous = is_true(
        (first_resolved_ms < start_ms) & (start_ms <= F.col("last_resolved_ms"))
    )
    unambiguous = pending_states.filter(~is_ambiguous).withColumn(
        "resolved_ms", F.when(first_resolved_ms >= start_ms, first_resolved_ms)
    )
    ambiguous = pending_states.filter(is_ambiguous)
    lookup_results = (
        read_date_ranges(resolutions, ambiguous, "pending_since_ms", "last_resolved_ms")
        .join(ambiguous.select(*_KEYS, start_ms), _KEYS)
        .filter(F.col("resolved_ms") >= start_ms)
        .groupBy(*_KEYS, start_ms)
        .agg(F.min("resolved_ms").alias("resolved_ms"))
    )
    return unambiguous.select(_PENDING_INTERVAL_COLUMNS).unionByName(lookup_results)


def _write_interval_changes(
    intervals: Table, existing: DataFrame, updated: DataFrame, marks: dict[str, int]
) -> None:
    signed = existing.withColumn("sign", F.lit(-1)).unionByName(
        updated.withColumn("sign", F.lit(1))
    )
    with staged(
        signed.groupBy(_PENDING_INTERVAL_COLUMNS)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0"),
        "waits",
    ) as differences:
        deletes, inserts = (
            differences.filter(condition).drop("sign")
            for condition in ("sign < 0", "sign > 0")
        )
        delete_and_insert(
            intervals,
            get_partition_dates(intervals, deletes),
            deletes,
            inserts,
            marks=marks,
        )
