"""Streams that incrementally update the ledger, the quarantine and the daily summary."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeledger.jobs.ledger import (
    apply_changes,
    to_stored_rows,
    create_ledger_if_not_exists,
    open_ledger,
)
from changeledger.jobs.merging import merge_into
from changeledger.jobs.summary import create_summary_if_not_exists, refresh_summary
from changeledger.operators.envelope import to_raw_log
from changeledger.operators.merge import LATER_IN_LOG_CONDITION
from changeledger.operators.quality import (
    validate_changes,
    get_latest_valid_changes,
    prune_columns,
)
from changeledger.payments import TRANSACTIONS, TRANSACTIONS_TOPIC
from changeledger.sources.scratch import staged
from changeledger.streaming.runner import for_each_batch


def start_merge_stream(
    logs: Sequence[DataFrame],
    ledger: str,
    quarantine: str,
    checkpoint: str,
    *,
    drain: bool = False,
) -> StreamingQuery:
    """Merge valid changes from one or more raw log streams into the ledger and quarantine invalid ones.

    Pass ``logs`` oldest first. The final ledger matches a single run over all changes, regardless of batch
    boundaries or arrival order.
    """

    def process_batch(batch: DataFrame) -> None:
        apply_changes(
            batch,
            open_ledger(batch.sparkSession, ledger),
            quarantine,
            LATER_IN_LOG_CONDITION,
            ["log_number"],
        )

    combined_log = reduce(
        DataFrame.unionByName,
        [log.withColumn("log_number", F.lit(n)) for n, log in enumerate(logs)],
    )
    create_ledger_if_not_exists(combined_log.sparkSession, ledger)
    return for_each_batch(
        prune_columns(validate_changes(combined_log), "log_number"),
        process_batch,
        checkpoint,
        drain,
        [ledger, quarantine],
    )


def start_summarising(
    messages: DataFrame,
    ledger: str,
    summary: str,
    checkpoint: str,
    *,
    topic: str = TRANSACTIONS_TOPIC,
    drain: bool = False,
) -> StreamingQuery:
    """Refresh the summary after each micro-batch of broker messages, bypassing the raw log and quarantine.

    ``ledger`` stores each transaction's current state, which an update or delete must retract from the summary.
    """

    def process_batch(batch: DataFrame) -> None:
        table = open_ledger(batch.sparkSession, ledger)
        with staged(get_latest_valid_changes(batch), "changes") as changes:
            merge_into(table, to_stored_rows(changes, table), LATER_IN_LOG_CONDITION)
        refresh_summary(batch.sparkSession, ledger, summary)

    create_summary_if_not_exists(messages.sparkSession, summary)
    validated = prune_columns(
        validate_changes(to_raw_log(messages, topic, TRANSACTIONS.image_schema))
    )
    return for_each_batch(
        validated, process_batch, checkpoint, drain, [ledger, summary]
    )
