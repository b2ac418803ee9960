"""Tests for the daily summary table: metrics, incremental refresh, scheduled runs and SQL access."""

from __future__ import annotations

import os
import threading
import time
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from changeledger.jobs.backlog import backfill_ledger
from changeledger.jobs.ledger import create_ledger_if_not_exists, merge_log, read_ledger
from changeledger.jobs.maintenance import maintain_table, vacuum
from changeledger.jobs.open_tables import read_as_external_engine
from changeledger.jobs.quarantine import read_quarantine
from changeledger.jobs.refresh import (
    HEALTHY_CONNECTOR_STATE,
    FeedDownError,
    run_end_to_end,
    run_refresh,
    run_maintenance,
)
from changeledger.jobs.serving import LEDGER_VIEW, SUMMARY_VIEW, register_views, run_sql
from changeledger.jobs.summary import rebuild_summary, refresh_summary
from changeledger.operators.summary import (
    COUNT_COLUMNS,
    VOLUME_COLUMNS,
    build_merchant_daily_summary,
)
from changeledger.sources.lease import (
    AlreadyRunningError,
    LeaseLostError,
    exclusive_run,
)
from changeledger.sources.tables import Table
from tests.builders import (
    add_file,
    to_messages,
    make_change,
    day,
    create_df,
    ledger_row,
    make_message,
)
from tests.comparing import assert_same_rows, to_multiset, index_by_key

JSON_INJECTION_SUFFIXES = [
    '],"x":[1',
    '],"closed":true} junk',
    ',{}],"x":[1',
    ',{"end":true}],"closed":true}',
    '],"found":[{}',
]


def created_on(day_of_april: int) -> dict:
    return {"created_at": f"2026-04-{day_of_april:02}T00:00:00Z"}


def get_net_revenue_by_day(summary: Table) -> dict:
    return {
        txn_date and txn_date.day: net_revenue
        for txn_date, net_revenue in index_by_key(
            summary.read(), "transaction_date", "net_revenue"
        ).items()
    }


@pytest.fixture
def merge(spark, at, tmp_path_factory):
    """Return a function that merges only the given changes into the ledger."""

    def merge_changes(*changes: dict) -> None:
        merge_log(
            spark,
            add_file(tmp_path_factory.mktemp("log"), "bronze_changes", changes),
            at.ledger,
            at.quarantine,
        )

    return merge_changes


def test_summary_subtracts_refunds_and_only_counts_unsettled_transactions(spark):
    ledger_rows = [
        ledger_row("a", "30.00", merchant_id="mixed", is_deleted=None),
        ledger_row("b", "100.00", merchant_id="mixed", status="REFUNDED"),
        ledger_row("c", merchant_id="mixed", is_deleted=True),
        ledger_row("d", merchant_id=None, status="PENDING"),
        ledger_row("e", merchant_id=None, status=None),
        ledger_row("f", merchant_id="gone", is_deleted=True),
    ]
    summary_df = build_merchant_daily_summary(
        create_df(spark, "silver_ledger", ledger_rows)
    )
    assert index_by_key(summary_df, "merchant_id", *COUNT_COLUMNS, *VOLUME_COLUMNS) == {
        "mixed": (2, 1, 1, 30, 100, -70),
        None: (2, 0, 0, 0, 0, 0),
    }


def test_refresh_rewrites_only_affected_partitions_and_drops_empty_ones(
    spark, at, merge, fail_commits
):
    merge(
        *[make_change("c", 1, f"t{n}", **created_on(n)) for n in (1, 2, 3)],
        make_change("c", 1, "undated", created_at=None),
    )
    initial_folders = refresh_summary(spark, at.ledger, at.summary).folders
    merge(
        make_change("d", 2, "t2", **created_on(2)),
        make_change("u", 2, "undated", created_at=None, status="REFUNDED"),
    )
    merge(make_change("u", 2, "t3", amount=7.0, **created_on(4)))
    fail_commits(at.summary)
    with pytest.raises(OSError):
        refresh_summary(spark, at.ledger, at.summary)

    summary = refresh_summary(spark, at.ledger, at.summary)
    assert get_net_revenue_by_day(summary) == {1: 100, 4: 7, None: -100}
    assert [
        folder[-10:] for folder in summary.folders if folder in initial_folders
    ] == ["2026-04-01"]
    assert (
        refresh_summary(spark, at.ledger, at.summary, retention=timedelta(0)).version
        == summary.version
    )
    assert not list(Path(at.summary).rglob("transaction_date=2026-04-02"))


def test_refresh_tracks_row_across_merges_without_reading_unaffected_partitions(
    spark, at, merge
):
    merge(
        make_change("c", 1),
        make_change("c", 1, "other", amount=1.0),
        make_change("c", 1, "apart", **created_on(9)),
    )
    refresh_summary(spark, at.ledger, at.summary)
    merge(make_change("u", 2, amount=7.0, **created_on(2)))
    backlog = [
        make_change("u", 3, amount=8.0),
        make_change("u", 4, amount=9.0, landed=day(1), **created_on(3)),
    ]
    add_file(at.raw_log, "bronze_changes", backlog)
    backfill_ledger(
        spark,
        at.raw_log,
        at.ledger,
        at.quarantine,
        f"{at.state}/runs",
        through=date.max,
    )
    (unaffected_file,) = Path(at.ledger).rglob("created_on=2026-04-09/*.parquet")
    unaffected_file.write_text("corrupted on purpose, so that reading it would fail")
    assert get_net_revenue_by_day(refresh_summary(spark, at.ledger, at.summary)) == {
        1: 1,
        3: 9,
        9: 100,
    }


def test_refresh_does_not_depend_on_vacuumed_folders(spark, at, merge):
    merge(make_change("c", 1))
    refresh_summary(spark, at.ledger, at.summary)
    merge(make_change("u", 2, amount=5.0))
    maintain_table(spark, at.ledger, timedelta(0))
    assert get_net_revenue_by_day(refresh_summary(spark, at.ledger, at.summary)) == {
        1: 5
    }


def test_refresh_detects_ledger_recreated_at_same_path(spark, at, merge, tmp_path):
    merge(make_change("c", 1, "before"))
    refresh_summary(spark, at.ledger, at.summary)
    Path(at.ledger).rename(tmp_path / "earlier ledger")
    merge(make_change("c", 1, "after", amount=5.0))
    assert get_net_revenue_by_day(refresh_summary(spark, at.ledger, at.summary)) == {
        1: 5
    }


def test_sql_reflects_rebuild_and_distinguishes_empty_currency_from_null(
    spark, at, merge
):
    statement = f"SELECT currency FROM {SUMMARY_VIEW} WHERE transaction_date >= :first"

    def rebuild_and_query_currencies():
        rebuild_summary(spark, at.ledger, at.summary)
        return to_multiset(
            run_sql(
                spark, statement, {SUMMARY_VIEW: at.summary}, first=date(2026, 4, 1)
            )
        )

    merge(
        make_change("c", 1, "a", currency="", **created_on(1)),
        make_change("c", 1, "b", currency=None, **created_on(2)),
    )
    assert rebuild_and_query_currencies() == {("",): 1, (None,): 1}
    merge(make_change("d", 2, "a"))
    assert rebuild_and_query_currencies() == {(None,): 1}


def test_existing_views_and_external_readers_stay_current_after_rebuild_and_vacuum(
    spark, at, merge
):
    merge(make_change("c", 1))
    rebuild_summary(spark, at.ledger, at.summary)
    register_views(spark, {SUMMARY_VIEW: at.summary, LEDGER_VIEW: at.ledger})
    merge(make_change("u", 2, amount=7.0))
    assert vacuum(rebuild_summary(spark, at.ledger, at.summary), timedelta(0)) == (1, 0)
    assert to_multiset(spark.sql(f"SELECT net_revenue FROM {SUMMARY_VIEW}")) == {
        (7,): 1
    }
    assert to_multiset(spark.sql(f"SELECT amount FROM {LEDGER_VIEW}")) == {(7,): 1}
    assert to_multiset(
        read_as_external_engine(spark, at.summary), "transaction_date", "net_revenue"
    ) == {(date(2026, 4, 1), 7): 1}


def test_refresh_merges_new_file_with_month_old_modification_time(spark, at):
    add_file(at.raw_log, "bronze_changes", [make_change("c", 1, "fresh")])
    os.utime(next(Path(at.raw_log).iterdir()))
    run_refresh(spark, at, HEALTHY_CONNECTOR_STATE)
    add_file(
        at.raw_log, "bronze_changes", [make_change("c", 1, "restored", **created_on(2))]
    )
    os.utime(
        max(Path(at.raw_log).iterdir()),
        (0, time.time() - timedelta(days=31).total_seconds()),
    )
    assert get_net_revenue_by_day(run_refresh(spark, at, HEALTHY_CONNECTOR_STATE)) == {
        1: 100,
        2: 100,
    }


def test_pipeline_accepts_unwrapped_messages_when_enabled_and_rejects_trailing_data(
    spark, at, tmp_path
):
    # Deliberately malformed messages with suffixes that mimic the end of a JSON array.
    malformed_messages = [
        make_message(make_change("c", 1, f"t{n}")["raw_json"] + suffix)
        for n, suffix in enumerate(JSON_INJECTION_SUFFIXES)
    ]
    unwrapped_message = make_message(
        make_change("c", 1, "bare", amount=5.0)["raw_json"].removeprefix('{"payload":')[
            :-1
        ]
    )
    broker_path = add_file(
        add_file(tmp_path / "broker", "cdc_messages", malformed_messages),
        "cdc_messages",
        [unwrapped_message],
    )
    summary = run_end_to_end(
        spark,
        broker_path,
        str(tmp_path),
        accept_bare=True,
        source_options={"maxFilesPerTrigger": 1},
    )
    assert get_net_revenue_by_day(summary) == {1: 5}
    assert to_multiset(read_quarantine(spark, at.quarantine), "rejection_reason") == {
        ("NULL_TRANSACTION_ID",): len(malformed_messages)
    }
    assert Path(at.state, "landing", "commits", "1").exists()


def test_refresh_writes_nothing_when_connector_is_not_running(spark, at, tmp_path):
    with pytest.raises(FeedDownError, match="PAUSED"):
        run_refresh(spark, at, "PAUSED")
    assert not list(tmp_path.iterdir())


def test_lease_prevents_concurrent_runs(spark, at):
    with exclusive_run(spark, at.lease):
        with pytest.raises(AlreadyRunningError):
            run_refresh(spark, at, HEALTHY_CONNECTOR_STATE)
        with pytest.raises(AlreadyRunningError):
            run_maintenance(spark, at, timedelta(0))
    assert not Path(at.ledger).exists()


def test_maintenance_between_refreshes_does_not_force_rebuild(spark, at, merge):
    create_ledger_if_not_exists(spark, at.ledger)
    assert list(run_maintenance(spark, at, timedelta(hours=1))) == [at.ledger]
    merge(make_change("c", 1, "t1", **created_on(1)))
    merge(make_change("c", 1, "t2", **created_on(2)))
    unaffected_folder, _ = refresh_summary(spark, at.ledger, at.summary).folders
    assert run_maintenance(spark, at, timedelta(hours=1))[at.ledger].after.files == 2
    merge(make_change("d", 2, "t2", **created_on(2)))
    assert refresh_summary(spark, at.ledger, at.summary).folders == [unaffected_folder]


def test_lease_of_crashed_run_expires(spark, tmp_path):
    (tmp_path / "0000000000").write_text("a run that died")
    with pytest.raises(AlreadyRunningError), exclusive_run(spark, str(tmp_path)):
        pass
    os.utime(tmp_path / "0000000000", (1, 1))
    with exclusive_run(spark, str(tmp_path)):
        assert (tmp_path / "0000000001").exists()
    assert [path.name for path in tmp_path.iterdir()] == ["0000000000"]


def test_lease_renewal_continues_after_transient_storage_failure(
    spark, tmp_path, monkeypatch
):
    failures = [OSError("stopped on purpose")]
    renewed = threading.Event()

    def write_or_fail(*_) -> None:
        if failures:
            raise failures.pop()
        renewed.set()

    with exclusive_run(spark, str(tmp_path), lease_seconds=0.5):
        monkeypatch.setattr("changeledger.sources.files.write_text", write_or_fail)
        assert renewed.wait(10)


def test_run_with_expired_lease_cannot_commit(spark, at, monkeypatch):
    def fail_write(*_) -> None:
        raise OSError("stopped on purpose")

    with exclusive_run(spark, at.lease, at.tables, lease_seconds=0.2):
        with monkeypatch.context() as outage_patch:
            outage_patch.setattr("changeledger.sources.files.write_text", fail_write)
            time.sleep(0.5)
        with pytest.raises(LeaseLostError):
            create_ledger_if_not_exists(spark, at.ledger)
    assert not Table(spark, at.ledger).exists


def test_failed_stage_is_retried_once_and_ledger_failure_blocks_summary(
    spark, at, fail_commits
):
    add_file(at.raw_log, "bronze_changes", [make_change("c", 1)])
    fail_commits(at.summary)
    assert get_net_revenue_by_day(
        run_refresh(spark, at, HEALTHY_CONNECTOR_STATE, retry_delay=0)
    ) == {1: 100}

    add_file(
        at.raw_log,
        "bronze_changes",
        [make_change("u", 2, status="REFUNDED"), make_change("c", 2, None)],
    )
    fail_commits(at.ledger, times=2)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        run_refresh(spark, at, HEALTHY_CONNECTOR_STATE, retry_delay=0)
    assert get_net_revenue_by_day(Table(spark, at.summary)) == {1: 100}

    assert get_net_revenue_by_day(run_refresh(spark, at, HEALTHY_CONNECTOR_STATE)) == {
        1: -100
    }
    assert get_net_revenue_by_day(run_refresh(spark, at, HEALTHY_CONNECTOR_STATE)) == {
        1: -100
    }
    assert read_quarantine(spark, at.quarantine).count() == 1


def test_end_to_end_pipeline_resumes_after_failure(spark, at, tmp_path, fail_commits):
    earlier_logs = [
        add_file(
            tmp_path / "earlier",
            "bronze_changes",
            [make_change("u", 1, "tied", offset=-1, amount=1.0)],
        )
    ]
    initial_messages = to_messages(
        make_change("u", 1, "tied", offset=-1, amount=2.0),
        make_change("u", 5, "late", **created_on(2)),
    )
    broker_path = add_file(
        tmp_path / "broker", "cdc_messages", [*initial_messages, make_message(None)]
    )
    fail_commits(at.summary, times=2)
    with pytest.raises(OSError):
        run_end_to_end(
            spark, broker_path, str(tmp_path), earlier_logs=earlier_logs, retry_delay=0
        )

    add_file(
        broker_path,
        "cdc_messages",
        to_messages(
            make_change("d", 4, "late"), make_change("c", 6, "new", **created_on(3))
        ),
    )
    summary = run_end_to_end(
        spark, broker_path, str(tmp_path), earlier_logs=earlier_logs
    )
    assert get_net_revenue_by_day(summary) == {1: 2, 2: 100, 3: 100}
    assert_same_rows(
        summary.read(), build_merchant_daily_summary(read_ledger(spark, at.ledger))
    )
    assert (
        spark.read.parquet(at.raw_log).count(),
        read_quarantine(spark, at.quarantine).count(),
    ) == (5, 1)
