"""End-to-end pipeline on catalog tables, with a configurable table format.

Prefer this for very large ledgers: formats that support ``MERGE INTO`` rewrite individual files or rows, whereas the
folder-based tables used by the other jobs rewrite entire date partitions. Every write is idempotent, so the next run
recovers from an interrupted one.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeledger import payments
from changeledger.jobs.quarantine import to_quarantine_rows, find_new_rejects
from changeledger.operators.checks import require_no_violations, violation_count_exprs
from changeledger.operators.envelope import to_raw_log
from changeledger.operators.merge import (
    LATER_IN_LOG_CONDITION,
    NOT_OLDER_CONDITION,
    anti_join,
)
from changeledger.operators.quality import (
    drop_superseded,
    validate_changes,
    prune_columns,
    filter_valid_rows,
)
from changeledger.operators.summary import build_merchant_daily_summary
from changeledger.payments import (
    LEDGER_CHECKS,
    LEDGER_COLUMNS,
    POSITION_COLUMNS,
    TRANSACTIONS,
    TRANSACTIONS_TOPIC,
)
from changeledger.sources.catalog import CatalogTable
from changeledger.sources.lease import exclusive_run
from changeledger.sources.scratch import staged
from changeledger.sources.streams import NO_FILE_EXPIRY_OPTIONS, read_message_stream
from changeledger.sources.tables import read_table
from changeledger.streaming.runner import for_each_batch

_LEDGER_SCHEMA = (
    f"{payments.LEDGER_SCHEMA}, source_partition bigint, source_offset bigint"
)
# Treat messages with a null partition as a separate partition.
_TOPIC_PARTITION = "coalesce(source_partition, -1)"


@dataclass(frozen=True)
class CatalogLayers:
    """Names of the four catalog tables and the format used to create any that are missing.

    The ledger has two extra columns, each change's source partition and offset, which break ties across batches.
    """

    raw_log: str
    quarantine: str
    ledger: str
    summary: str
    table_format: str = "parquet"

    @classmethod
    def within(cls, namespace: str, table_format: str = "parquet") -> CatalogLayers:
        table_names = (
            "raw_transactions",
            "quarantined_changes",
            "ledger_transactions",
            "merchant_daily_summary",
        )
        return cls(*(f"{namespace}.{name}" for name in table_names), table_format)

    def open_raw_log(self, spark: SparkSession) -> CatalogTable:
        return CatalogTable(
            spark,
            self.raw_log,
            payments.RAW_LOG_SCHEMA,
            self.table_format,
            "ingest_date",
        )

    def open_quarantine(self, spark: SparkSession) -> CatalogTable:
        return CatalogTable(
            spark, self.quarantine, payments.QUARANTINE_SCHEMA, self.table_format
        )

    def open_ledger(self, spark: SparkSession) -> CatalogTable:
        return CatalogTable(spark, self.ledger, _LEDGER_SCHEMA, self.table_format)

    def open_summary(self, spark: SparkSession) -> CatalogTable:
        return CatalogTable(
            spark,
            self.summary,
            payments.SUMMARY_SCHEMA,
            self.table_format,
            "transaction_date",
        )


def run_into_catalog(
    spark: SparkSession,
    source: str,
    layers: CatalogLayers,
    state: str,
    *,
    topic: str = TRANSACTIONS_TOPIC,
    accept_bare: bool = False,
    source_options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Ingest the available messages from ``source``, update the quarantine and ledger, and return the new summary.

    ``state`` is the directory for checkpoints and the lease. Set ``accept_bare`` to also parse messages without a
    ``payload`` wrapper.
    """
    with exclusive_run(spark, f"{state}/lease"):
        messages_df = read_message_stream(
            spark, source, [topic], **(source_options or {})
        )
        ingest_query = start_ingest_stream(
            messages_df,
            layers,
            f"{state}/landing",
            topic=topic,
            accept_bare=accept_bare,
            drain=True,
        )
        ingest_query.awaitTermination()
        start_merge_stream(
            spark, layers, f"{state}/merging", drain=True
        ).awaitTermination()
        return rebuild_summary(spark, layers)


def start_ingest_stream(
    messages_df: DataFrame,
    layers: CatalogLayers,
    checkpoint: str,
    *,
    topic: str = TRANSACTIONS_TOPIC,
    accept_bare: bool = False,
    drain: bool = False,
) -> StreamingQuery:
    """Start a stream that appends each message from ``topic`` to the raw log exactly once.

    Only the first micro-batch after startup can be a replay, so only that batch is deduplicated against the log.
    Every action on a batch recomputes its upstream transformations, so parsing is deferred to the write.
    """
    log, is_first_batch = layers.open_raw_log(messages_df.sparkSession), True

    def append_batch(batch_df: DataFrame) -> None:
        nonlocal is_first_batch
        parsed_df = to_raw_log(batch_df, topic, TRANSACTIONS.image_schema, accept_bare)
        if is_first_batch:
            parsed_df = anti_join(
                parsed_df,
                _filter_overlapping_offsets(log.read(), batch_df),
                [*POSITION_COLUMNS, "kafka_key", "raw_json"],
                nullable=True,
            )
        log.append(parsed_df)
        is_first_batch = False

    return for_each_batch(
        messages_df.filter(F.col("topic") == topic).drop("broker_ts"),
        append_batch,
        checkpoint,
        drain,
    )


def start_merge_stream(
    spark: SparkSession, layers: CatalogLayers, checkpoint: str, *, drain: bool = False
) -> StreamingQuery:
    """Stream the raw log into the quarantine and ledger, with the same result as one batch run over the full log."""
    log = layers.open_raw_log(spark)
    ledger = layers.open_ledger(spark)
    quarantine = layers.open_quarantine(spark)
    validated_df = prune_columns(
        validate_changes(
            spark.readStream.options(**NO_FILE_EXPIRY_OPTIONS).table(log.name)
        )
    )
    return for_each_batch(
        validated_df,
        lambda batch_df: _apply_changes(
            batch_df, ledger, quarantine, LATER_IN_LOG_CONDITION
        ),
        checkpoint,
        drain,
    )


def merge_log(
    spark: SparkSession,
    log: str,
    ledger: str,
    quarantine: str,
    table_format: str = "parquet",
) -> None:
    """Merge a file-based raw log into the ledger and quarantine catalog tables in a single batch."""
    validated_df = prune_columns(
        validate_changes(read_table(spark, log, payments.RAW_LOG_SCHEMA))
    )
    quarantine_table = CatalogTable(
        spark, quarantine, payments.QUARANTINE_SCHEMA, table_format
    )
    _apply_changes(
        validated_df,
        CatalogTable(spark, ledger, _LEDGER_SCHEMA, table_format),
        quarantine_table,
        NOT_OLDER_CONDITION,
    )


def rebuild_summary(spark: SparkSession, layers: CatalogLayers) -> DataFrame:
    """Recompute the summary from the ledger, overwrite the summary table and return its rows."""
    summary_table = layers.open_summary(spark)
    summary_df = build_merchant_daily_summary(layers.open_ledger(spark).read())
    summary_table.replace(summary_df)
    return summary_table.read().select(summary_df.columns)


def _filter_overlapping_offsets(log: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the log rows whose offsets may overlap ``batch_df``.

    If there is no overlap, Spark optimizes away any join with the result.
    """
    batch_ranges = _get_offset_ranges(batch_df)
    if not batch_ranges:
        return log.limit(0)
    min_offsets, max_offsets = zip(*batch_ranges.values())
    candidates_df = log.filter(
        F.col("source_offset").between(min(min_offsets), max(max_offsets))
    )
    max_logged_offsets = {
        partition: max_offset
        for partition, (_, max_offset) in _get_offset_ranges(candidates_df).items()
    }
    overlapping_partitions = [
        partition
        for partition, (min_offset, _) in batch_ranges.items()
        if partition in max_logged_offsets
        and min_offset <= max_logged_offsets[partition]
    ]
    return candidates_df.filter(F.expr(_TOPIC_PARTITION).isin(overlapping_partitions))


def _get_offset_ranges(df: DataFrame) -> dict[int, tuple[int, int]]:
    """Return the min and max offset per topic partition. The collected result is bounded by the partition count."""
    with_offsets_df = df.filter(F.isnotnull("source_offset"))
    ranges_df = with_offsets_df.groupBy(F.expr(_TOPIC_PARTITION)).agg(
        F.min("source_offset"), F.max("source_offset")
    )
    return {
        partition: (min_offset, max_offset)
        for partition, min_offset, max_offset in ranges_df.collect()
    }


def _apply_changes(
    validated_df: DataFrame,
    ledger: CatalogTable,
    quarantine: CatalogTable,
    update_condition: str,
) -> None:
    """Quarantine rejected changes and upsert valid ones into the ledger.

    Row counts and constraint violations are observed during staging, so only the two writes rescan the changes.
    """
    observation = Observation()
    is_valid = F.isnull("rejection_reason")
    valid_row_checks = {
        name: f"rejection_reason IS NOT NULL OR ({check})"
        for name, check in LEDGER_CHECKS.items()
    }
    observed_df = drop_superseded(validated_df, ["ingested_at"]).observe(
        observation,
        F.min(F.when(~is_valid, F.unix_micros("ingested_at"))).alias("earliest_reject"),
        F.count_if(is_valid).alias("valid_changes"),
        *violation_count_exprs(valid_row_checks),
    )
    with staged(observed_df, "changes") as changes_df:
        metrics = observation.get
        if (earliest_reject_micros := metrics["earliest_reject"]) is not None:
            quarantine.append(
                find_new_rejects(
                    to_quarantine_rows(changes_df),
                    quarantine.read(),
                    earliest_reject_micros,
                )
            )
        require_no_violations(LEDGER_CHECKS, metrics, metrics["valid_changes"])
        if metrics["valid_changes"]:
            ledger.merge(
                filter_valid_rows(changes_df).select(
                    *LEDGER_COLUMNS, *POSITION_COLUMNS
                ),
                TRANSACTIONS.key,
                update_condition,
            )
