"""Scheduler entry points that run the pipeline stages in order under an exclusive lease."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import TypeVar

from pyspark.sql import SparkSession

from changeledger.jobs.maintenance import MaintenanceReport, maintain_table
from changeledger.jobs.summary import refresh_summary
from changeledger.payments import RAW_LOG_SCHEMA, TRANSACTIONS_TOPIC
from changeledger.sources.files import TARGET_FILE_BYTES
from changeledger.sources.lease import exclusive_run
from changeledger.sources.streams import read_file_stream, read_message_stream
from changeledger.sources.tables import Table
from changeledger.streaming.landing import start_landing
from changeledger.streaming.ledger import start_merge_stream

logger = logging.getLogger(__name__)

HEALTHY_CONNECTOR_STATE = "RUNNING"
RETRY_DELAY_SECONDS = 60

Result = TypeVar("Result")


class FeedDownError(RuntimeError):
    """Raised when the source connector is not running, since a refresh would publish stale data."""


@dataclass(frozen=True)
class Locations:
    """Storage paths for each layer. ``state`` holds stream checkpoints and the lease."""

    raw_log: str
    ledger: str
    quarantine: str
    summary: str
    state: str

    @property
    def lease(self) -> str:
        return f"{self.state}/lease"

    @property
    def tables(self) -> tuple[str, ...]:
        """Paths of the published tables."""
        return self.ledger, self.quarantine, self.summary

    @classmethod
    def under(cls, root: str) -> Locations:
        return cls(
            raw_log=f"{root}/bronze/transactions",
            ledger=f"{root}/silver/transactions",
            quarantine=f"{root}/quarantine/transactions",
            summary=f"{root}/gold/merchant_daily_summary",
            state=f"{root}/state",
        )


def run_refresh(
    spark: SparkSession,
    locations: Locations,
    connector_state: str,
    retry_delay: float = RETRY_DELAY_SECONDS,
) -> Table:
    """Check connector health, merge changes ingested since the last run, and return the updated summary.

    A failed stage is retried once. The summary is updated only after the ledger stage succeeds.
    """
    if connector_state != HEALTHY_CONNECTOR_STATE:
        raise FeedDownError(
            f"The connector is {connector_state!r}; nothing was refreshed"
        )
    with exclusive_run(spark, locations.lease, locations.tables):
        return _update_tables(spark, [locations.raw_log], locations, retry_delay)


def run_end_to_end(
    spark: SparkSession,
    source: str,
    root: str,
    *,
    topic: str = TRANSACTIONS_TOPIC,
    accept_bare: bool = False,
    source_options: Mapping[str, object] | None = None,
    earlier_logs: Sequence[str] = (),
    retry_delay: float = RETRY_DELAY_SECONDS,
) -> Table:
    """Ingest pending messages from ``source``, update every layer under ``root``, and return the summary.

    ``accept_bare`` allows messages without a ``payload`` wrapper. ``source_options`` are passed to the Spark source.
    ``earlier_logs`` lists raw logs ingested elsewhere, oldest first, to merge along with the new one.
    Pass the same logs on every run.
    """
    locations = Locations.under(root)

    def ingest_messages() -> None:
        messages_df = read_message_stream(
            spark, source, [topic], **(source_options or {})
        )
        start_landing(
            messages_df,
            locations.raw_log,
            f"{locations.state}/landing",
            topic=topic,
            accept_bare=accept_bare,
            drain=True,
        ).awaitTermination()

    with exclusive_run(spark, locations.lease, locations.tables):
        _retry_once("landing", ingest_messages, retry_delay)
        return _update_tables(
            spark, [*earlier_logs, locations.raw_log], locations, retry_delay
        )


def run_maintenance(
    spark: SparkSession,
    locations: Locations,
    retention: timedelta,
    target_bytes: int = TARGET_FILE_BYTES,
) -> dict[str, MaintenanceReport]:
    """Compact and vacuum the ledger, quarantine and summary tables, and return a report for each location.

    Concurrent refreshes are excluded, since a commit conflict would fail a long compaction. The next refresh catches up.
    """
    with exclusive_run(spark, locations.lease, locations.tables):
        existing_locations = [
            location for location in locations.tables if Table(spark, location).exists
        ]
        return {
            location: maintain_table(spark, location, retention, target_bytes)
            for location in existing_locations
        }


def _update_tables(
    spark: SparkSession,
    log_paths: Sequence[str],
    locations: Locations,
    retry_delay: float,
) -> Table:
    def merge_logs() -> None:
        streams = [
            read_file_stream(spark, log_path, RAW_LOG_SCHEMA) for log_path in log_paths
        ]
        start_merge_stream(
            streams,
            locations.ledger,
            locations.quarantine,
            f"{locations.state}/merging",
            drain=True,
        ).awaitTermination()

    _retry_once("ledger", merge_logs, retry_delay)
    return _retry_once(
        "summary",
        lambda: refresh_summary(spark, locations.ledger, locations.summary),
        retry_delay,
    )


def _retry_once(
    stage_name: str, run_stage: Callable[[], Result], delay_seconds: float
) -> Result:
    try:
        return run_stage()
    except Exception:
        logger.exception(
            "The %s stage failed; retrying in %s seconds", stage_name, delay_seconds
        )
    time.sleep(delay_seconds)
    return run_stage()
