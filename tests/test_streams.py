"""Check that each stream's output matches its reference SQL regardless of batching, restarts and failures."""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from changeledger import payments
from changeledger.functions.times import DAY_MS
from changeledger.jobs.ledger import import_ledger
from changeledger.plans import (
    dimensions_sql,
    feed_sql,
    ledger_sql,
    monitoring_sql,
    quarantine_sql,
    summary_sql,
)
from changeledger.session import temporary_settings
from changeledger.sources.inputs import SCHEMAS, get_input_path, read_input
from changeledger.sources.streams import read_file_stream
from changeledger.sources.tables import read_table
from changeledger.streaming import landing, refunds, runner
from changeledger.streaming.enrichment import start_enriching
from changeledger.streaming.ledger import start_merge_stream, start_summarising
from changeledger.streaming.timeouts import read_alerts, start_pending_alerts
from changeledger.streaming.windows import start_merchant_velocity, start_reject_rates
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import add_file, make_change, make_message, write_tables
from tests.comparing import assert_same_rows, to_multiset, index_by_key, run_duckdb


class IncrementalFeed:
    """Test harness that writes the edge-case tables and delivers one incrementally, out of event-time order."""

    def __init__(self, spark, folder, table: str):
        tables = generate_edge_case_tables(seed=1)
        self.spark = spark
        self.table = table
        self.waiting = tables.pop(table)
        self.data_dir = write_tables(folder, **tables)
        self.source = get_input_path(self.data_dir, table)
        self.read = read_table

    def deliver(self, *chunk_indices: int) -> None:
        for chunk_index in chunk_indices:
            add_file(self.source, self.table, self.waiting[chunk_index::3])

    def drain(self, start_query: Callable) -> None:
        """Start or restart the streaming query and process each new file in its own micro-batch."""
        stream_df = read_file_stream(
            self.spark, self.source, SCHEMAS[self.table], maxFilesPerTrigger=1
        )
        start_query(stream_df, drain=True).awaitTermination()

    def assert_stored(self, location: str, sql: str) -> None:
        expected = run_duckdb(sql, self.data_dir)
        assert expected.num_rows
        assert_same_rows(
            self.read(self.spark, location).select(expected.column_names), expected
        )

    def check(
        self,
        start_query: Callable,
        location: str,
        sql: str,
        inject_failure: Callable | None = None,
    ) -> None:
        self.deliver(0)
        self.drain(start_query)
        self.assert_stored(location, sql)
        self.deliver(1, 2)
        if inject_failure:
            inject_failure()
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                self.drain(start_query)
        self.drain(start_query)
        self.assert_stored(location, sql)


@pytest.fixture
def messages(spark, tmp_path) -> IncrementalFeed:
    return IncrementalFeed(spark, tmp_path / "inputs", "cdc_messages")


@pytest.fixture
def log(spark, tmp_path) -> IncrementalFeed:
    return IncrementalFeed(spark, tmp_path / "inputs", "bronze_changes")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def test_ingestion_matches_sql(messages, output, at):
    messages.check(
        partial(landing.start_landing, log=output, checkpoint=at.state),
        output,
        feed_sql.PARSED_MESSAGES,
    )


def test_ingestion_runs_until_stopped(spark, tmp_path, output, at):
    source_path = add_file(tmp_path / "broker", "cdc_messages", [make_message("{}")])
    query = landing.start_landing(
        read_file_stream(spark, source_path, payments.MESSAGE_SCHEMA), output, at.state
    )
    try:
        while query.isActive and not query.lastProgress:
            time.sleep(0.1)
        assert not query.awaitTermination(1)
    finally:
        query.stop()
    (row,) = read_table(spark, output).collect()
    assert (tmp_path / "output" / f"ingest_date={row.ingest_date}").is_dir()


def test_routing_matches_sql(messages, output, at):
    routing_options = {
        "prefix": payments.TOPIC_PREFIX,
        "tables": [spec.name for spec in payments.CAPTURED_TABLES],
    }
    start_query = partial(
        landing.start_routing, folder=output, checkpoint=at.state, **routing_options
    )
    messages.check(start_query, output, feed_sql.ROUTED_MESSAGES)


def test_deduplicates_redelivered_messages(messages, output, at):
    start_query = partial(
        landing.start_dropping_redeliveries, folder=output, checkpoint=at.state
    )
    messages.check(start_query, output, feed_sql.DISTINCT_MESSAGES)


def test_merge_recovers_from_failure_between_quarantine_and_ledger_commits(
    spark, log, at, fail_commits
):
    def start_query(stream_df, drain):
        return start_merge_stream(
            [stream_df], at.ledger, at.quarantine, at.state, drain=drain
        )

    import_ledger(spark, get_input_path(log.data_dir, "silver_ledger"), at.ledger)
    log.check(
        start_query,
        at.ledger,
        ledger_sql.MERGED_LEDGER,
        lambda: fail_commits(at.ledger),
    )
    log.assert_stored(at.quarantine, quarantine_sql.REJECTED_CHANGES)


def test_summary_recovers_from_failure_between_ledger_and_summary_commits(
    messages, at, fail_commits
):
    start_query = partial(
        start_summarising, ledger=at.ledger, summary=at.summary, checkpoint=at.state
    )
    messages.check(
        start_query,
        at.summary,
        summary_sql.SUMMARY_FROM_MESSAGES,
        lambda: fail_commits(at.summary),
    )


def test_enrichment_matches_sql(spark, log, output, at, awkward_dir, tiny_slices):
    dimension_dfs = {
        name: read_input(spark, log.data_dir, name)
        for name in ("merchants", "accounts")
    }
    past_log_df = read_input(spark, awkward_dir, "bronze_changes")
    start_query = partial(
        start_enriching,
        past_log=past_log_df,
        folder=output,
        state=at.state,
        **dimension_dfs,
    )
    log.check(start_query, output, dimensions_sql.ENRICHED_CHANGES)


def test_reject_rates_match_sql(messages, output, at, fail_commits):
    start_query = partial(start_reject_rates, location=output, checkpoint=at.state)
    messages.check(
        start_query, output, monitoring_sql.REJECT_RATES, lambda: fail_commits(output)
    )


def test_merchant_velocity_matches_sql(log, output, at, fail_commits):
    start_query = partial(start_merchant_velocity, location=output, checkpoint=at.state)
    log.check(
        start_query,
        output,
        monitoring_sql.PAYMENTS_PER_SLIDING_HOUR,
        lambda: fail_commits(output),
    )


def test_windowed_aggregation_tolerates_out_of_range_timestamp(spark, log, output, at):
    add_file(
        log.source,
        "bronze_changes",
        [make_change("c", 1_775_000_000 * 10**9, "nanoseconds"), make_change("c", 0)],
    )
    log.drain(partial(start_merchant_velocity, location=output, checkpoint=at.state))
    assert read_table(spark, output).count() == 4


def test_pending_alerts_match_sql(log, output, at, fail_commits):
    start_query, log.read = (
        partial(start_pending_alerts, alerts=output, state=at.state),
        read_alerts,
    )
    log.check(
        start_query,
        output,
        monitoring_sql.OVERDUE_TRANSACTIONS,
        lambda: fail_commits(output),
    )


def test_alert_fires_as_event_time_advances_and_is_retracted_by_late_change(
    spark, log, output, at
):
    def process_and_get_alerts(*changes: dict) -> dict:
        add_file(log.source, "bronze_changes", changes)
        log.drain(
            partial(start_pending_alerts, alerts=output, state=at.state, limit_ms=10)
        )
        return index_by_key(read_alerts(spark, output), "transaction_id", "waited_ms")

    assert (
        process_and_get_alerts(
            make_change("c", 0, status="PENDING"), make_change("c", 10, "other")
        )
        == {}
    )
    assert process_and_get_alerts(make_change("c", 11, "other", status=None)) == {
        "t1": 11
    }
    assert process_and_get_alerts(make_change("d", 10)) == {}


def test_transaction_resolved_before_timeout_alerts_only_on_earlier_pending_event(
    spark, log, output, at, fail_commits
):
    start_query = partial(
        start_pending_alerts, alerts=output, state=at.state, limit_ms=10
    )

    def process_and_get_alerts(*changes: dict) -> dict:
        add_file(log.source, "bronze_changes", changes)
        log.drain(start_query)
        return index_by_key(
            read_alerts(spark, output),
            "transaction_id",
            "pending_since_ms",
            "resolved_ms",
        )

    assert (
        process_and_get_alerts(
            make_change("u", 50),
            make_change("u", 100, status="PENDING"),
            make_change("u", 105),
        )
        == {}
    )
    assert (
        process_and_get_alerts(
            make_change("u", 200, status="PENDING"),
            make_change("u", 300, status="PENDING"),
        )
        == {}
    )
    fail_commits(output)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        process_and_get_alerts(make_change("c", 20, status="PENDING"))
    assert process_and_get_alerts() == {"t1": (20, 50)}


def test_matches_refunds_across_multiple_blocks(
    log, output, at, fail_commits, monkeypatch
):
    monkeypatch.setattr(refunds, "_EVENTS_PER_BLOCK", 1)
    start_query = partial(refunds.start_refund_matching, pairs=output, state=at.state)
    log.check(
        start_query,
        output,
        monitoring_sql.SETTLEMENT_REFUND_PAIRS,
        lambda: fail_commits(f"{at.state}/seen"),
    )


def test_small_batch_does_not_rewrite_stored_alerts(spark, log, output, at):
    def process_and_list_files(*changes: dict) -> set[str]:
        add_file(log.source, "bronze_changes", changes)
        log.drain(
            partial(start_pending_alerts, alerts=output, state=at.state, limit_ms=10)
        )
        return set(read_table(spark, output).inputFiles())

    pending_changes = [
        make_change("c", n % 4 * DAY_MS, f"t{n}", status="PENDING")
        for n in range(100_000)
    ]
    initial_files = process_and_list_files(
        *pending_changes, make_change("c", 5 * DAY_MS, "clock")
    )
    assert initial_files < process_and_list_files(
        make_change("c", 1, "one more", status="PENDING"),
        make_change("u", 6 * DAY_MS, "clock"),
    )
    assert to_multiset(read_alerts(spark, output), "waited_ms")[6 * DAY_MS,] == 25_000
    assert [
        Path(path).parent.name
        for path in initial_files - process_and_list_files(make_change("u", 50, "t0"))
    ] == ["day=1970-01-01"]


def test_late_refund_reads_only_partitions_within_match_window(spark, log, output, at):
    start_query = partial(refunds.start_refund_matching, pairs=output, state=at.state)
    add_file(
        log.source,
        "bronze_changes",
        [make_change("c", days * DAY_MS, f"t{days}") for days in (0, 50, 100)],
    )
    log.drain(start_query)
    (out_of_window_file,) = Path(at.state).rglob("day=1970-02-20/*.parquet")
    out_of_window_file.write_text("corrupted on purpose, so that reading it would fail")
    late_refunds = [
        make_change("u", (days + 7) * DAY_MS, f"t{days}", status="REFUNDED")
        for days in (0, 100)
    ]
    add_file(log.source, "bronze_changes", late_refunds)
    log.drain(start_query)
    assert to_multiset(read_table(spark, output), "transaction_id") == {
        ("t0",): 1,
        ("t100",): 1,
    }


def test_stream_vacuums_superseded_folders(spark, log, output, at):
    for n in range(2):
        add_file(log.source, "bronze_changes", [make_change("c", DAY_MS // 2, f"t{n}")])
    with temporary_settings(
        spark, {runner.UPKEEP_BATCHES_SETTING: 1, runner.RETENTION_HOURS_SETTING: 0}
    ):
        log.drain(
            partial(start_merchant_velocity, location=output, checkpoint=at.state)
        )
    assert to_multiset(read_table(spark, output), "payments") == {(2,): 4}
    assert len(list(Path(output).rglob("*.parquet"))) == 1
