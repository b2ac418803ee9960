"""Matching of settlements to subsequent refunds, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeledger.functions.compare import is_true
from changeledger.functions.numbers import ceil_div, floor_div
from changeledger.functions.times import DAY_MS
from changeledger.jobs.merging import upsert
from changeledger.operators.capture import CREATE, UPDATE
from changeledger.operators.quality import get_valid_changes
from changeledger.operators.skew import salted_join
from changeledger.payments import REFUNDED, SETTLED
from changeledger.sources.scratch import staged
from changeledger.sources.tables import Table
from changeledger.streaming.days import build_daily_layout, read_date_ranges
from changeledger.streaming.runner import for_each_batch

WEEK_MS = 7 * DAY_MS

_EVENT_KEYS = ["transaction_id", "status", "source_ts_ms"]
_PAIRS_LAYOUT = build_daily_layout(
    "settled_ms", ["transaction_id", "settled_ms", "refunded_ms"]
)
_PAIRS_SCHEMA = (
    "transaction_id string, settled_ms bigint, refunded_ms bigint, settled_amount decimal(18,2), "
    "refunded_amount decimal(18,2)"
)
_BUCKET_KEYS = ["transaction_id", "period", "settlement_is_new"]
_PERIODS_PER_SPAN = 7
_EVENTS_PER_BLOCK = 500


def start_refund_matching(
    log: DataFrame,
    pairs: str,
    state: str,
    *,
    within_ms: int = WEEK_MS,
    drain: bool = False,
) -> StreamingQuery:
    """Maintain a table pairing each settlement with every refund of that transaction at most ``within_ms`` later.

    ``state`` stores the checkpoint and a date-partitioned history of settlements and refunds. Each micro-batch reads
    only the partitions within its events' match windows, and writes only the partitions of the pairs it affects.
    Pairs are upserted by key, so replaying a batch is idempotent.
    """
    history_path = f"{state}/seen"
    match_bounds = (
        f"source_ts_ms - if(status = '{REFUNDED}', {within_ms}, 0)",
        f"source_ts_ms + if(status = '{SETTLED}', {within_ms}, 0)",
    )

    def process_batch(batch: DataFrame) -> None:
        spark = batch.sparkSession
        max_amount = F.max("amount").alias("amount")
        history_table = Table(spark, history_path)
        with staged(
            batch.groupBy(_EVENT_KEYS).agg(max_amount), "arrived"
        ) as new_events:
            transaction_ids = new_events.select("transaction_id").distinct()
            past_events = salted_join(
                read_date_ranges(history_table, new_events, *match_bounds),
                transaction_ids,
                ["transaction_id"],
                _EVENT_KEYS,
                "left_semi",
            )
            combined = new_events.withColumn("is_new", F.lit(True)).unionByName(
                past_events, allowMissingColumns=True
            )
            with staged(
                combined.groupBy(_EVENT_KEYS).agg(
                    max_amount, F.max("is_new").alias("is_new")
                ),
                "events",
            ) as events:
                upsert(Table(spark, pairs), find_new_refund_pairs(events, within_ms))
            history_table.append(history_table.gathered(new_events))

    status = F.col("status")
    is_status_transition = status.isin(SETTLED, REFUNDED) & ~status.eqNullSafe(
        F.col("before_image.status")
    )
    transitions = get_valid_changes(log).filter(
        F.col("cdc_operation").isin(CREATE, UPDATE) & is_status_transition
    )
    events = transitions.select(*_EVENT_KEYS, "amount").dropna()
    Table(log.sparkSession, pairs, _PAIRS_LAYOUT).declare(_PAIRS_SCHEMA)
    Table(log.sparkSession, history_path, build_daily_layout("source_ts_ms")).declare(
        events.schema
    )
    return for_each_batch(
        events, process_batch, f"{state}/checkpoint", drain, [pairs, history_path]
    )


def find_new_refund_pairs(events: DataFrame, within_ms: int) -> DataFrame:
    """Return the settlement-refund pairs in deduplicated ``events`` where at least one side has ``is_new`` set.

    A transaction with many settlements and refunds produces far more pairs than events. To spread that work, each
    side of a bucket is hashed into blocks, and every combination of settlement and refund block gets its own join key.
    """
    event_time = F.col("source_ts_ms")
    is_refund = F.col("status") == REFUNDED
    bucketed = _assign_buckets(events, within_ms)
    block_counts = bucketed.groupBy(_BUCKET_KEYS).agg(
        ceil_div(F.count_if(~is_refund), _EVENTS_PER_BLOCK).alias("settled_blocks"),
        ceil_div(F.count_if(is_refund), _EVENTS_PER_BLOCK).alias("refunded_blocks"),
    )
    candidate_buckets = block_counts.filter(
        "settled_blocks > 0 AND refunded_blocks > 0"
    )
    candidates = salted_join(
        bucketed, candidate_buckets, _BUCKET_KEYS, ["source_ts_ms"], "inner"
    )
    join_keys = [*_BUCKET_KEYS, "settled_block", "refunded_block"]

    def build_join_side(status: str, other_status: str) -> DataFrame:
        prefix = status.lower()
        other_prefix = other_status.lower()
        replicated = candidates.filter(F.col("status") == status).select(
            *_BUCKET_KEYS,
            F.pmod(F.xxhash64(event_time), f"{prefix}_blocks").alias(f"{prefix}_block"),
            F.explode(F.sequence(F.lit(0), F.col(f"{other_prefix}_blocks") - 1)).alias(
                f"{other_prefix}_block"
            ),
            event_time.alias(f"{prefix}_ms"),
            F.col("amount").alias(f"{prefix}_amount"),
        )
        # Set the partition count explicitly, or Spark would coalesce these partitions based on their small input size.
        return replicated.repartition(
            int(events.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            *join_keys,
        )

    return (
        build_join_side(SETTLED, REFUNDED)
        .join(build_join_side(REFUNDED, SETTLED), join_keys)
        .filter((F.col("refunded_ms") - F.col("settled_ms")).between(0, within_ms))
        .select(*_PAIRS_LAYOUT.keys, "settled_amount", "refunded_amount")
    )


def _assign_buckets(events: DataFrame, within_ms: int) -> DataFrame:
    """Assign each settlement to one bucket, and replicate each refund to every bucket that could contain a match.

    A refund goes to the buckets in its lookback window. A previously seen refund only goes to those for new
    settlements.
    """
    period_ms = within_ms // _PERIODS_PER_SPAN + 1
    event_time = F.col("source_ts_ms")
    is_refund = F.col("status") == REFUNDED
    is_new = is_true("is_new")
    earliest_ms = F.when(is_refund, event_time - within_ms).otherwise(event_time)
    periods = F.sequence(
        floor_div(earliest_ms, period_ms), floor_div(event_time, period_ms)
    )
    is_new_flags = (
        F.when(~is_refund, F.array(is_new))
        .when(is_new, F.lit([True, False]))
        .otherwise(F.lit([True]))
    )
    return events.withColumn("period", F.explode(periods)).withColumn(
        "settlement_is_new", F.explode(is_new_flags)
    )
