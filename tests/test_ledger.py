"""Tests for the ledger jobs: merge semantics, failure recovery and idempotency."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest
from pyspark import TaskContext

from changeledger.jobs.backlog import backfill_ledger
from changeledger.jobs.ledger import (
    apply_changes,
    archive_deleted,
    to_stored_rows,
    import_ledger,
    merge_log,
    open_ledger,
    read_ledger,
    reconstruct_as_of,
    replay_quarantine,
)
from changeledger.jobs.maintenance import get_latest_commits
from changeledger.jobs.merging import merge_into
from changeledger.jobs.quarantine import read_quarantine, split_by_rules
from changeledger.operators.checks import CheckViolation
from changeledger.operators.merge import LATER_IN_LOG_CONDITION
from changeledger.operators.quality import validate_changes, prune_columns
from changeledger.sources.tables import Table
from tests.builders import add_file, make_change, day, create_df, ledger_row
from tests.comparing import assert_same_rows, to_multiset, index_by_key, collect_records


@pytest.fixture
def merge(spark, at):
    """Provide a function that appends changes to the raw log and merges the full log into the ledger."""
    return lambda *changes: merge_log(
        spark, add_file(at.raw_log, "bronze_changes", changes), at.ledger, at.quarantine
    )


@pytest.fixture
def start_with(spark, at, tmp_path):
    return lambda *rows: import_ledger(
        spark, add_file(tmp_path / "opening", "silver_ledger", rows), at.ledger
    )


def read_ledger_states(spark, ledger: str) -> dict:
    return index_by_key(
        read_ledger(spark, ledger),
        "transaction_id",
        "source_ts_ms",
        "status",
        "is_deleted",
    )


def test_initial_merge_keeps_latest_valid_change_per_transaction(spark, at, merge):
    merge(
        *[make_change("u", 2, "late"), make_change("c", 1, "late", status="PENDING")],
        *[make_change("c", 1, "deleted"), make_change("d", 2, "deleted")],
        *[
            make_change("c", 1, "revived"),
            make_change("d", 2, "revived"),
            make_change("c", 3, "revived"),
        ],
        *[
            make_change("c", 1, "stuck"),
            make_change("u", 2, "stuck", amount=-5.0),
            make_change("d", 3, "stuck", amount=-5.0),
        ],
        *[
            make_change("u", 5, "tied", offset=-1, status="REFUNDED"),
            make_change("u", 5, "tied", offset=-2, partition=9),
        ],
        *[
            make_change("c", 0, "untimed"),
            make_change("u", None, "untimed", status="REFUNDED"),
        ],
    )
    assert read_ledger_states(spark, at.ledger) == {
        "late": (2, "SETTLED", False),
        "deleted": (2, "SETTLED", True),
        "revived": (3, "SETTLED", False),
        "stuck": (1, "SETTLED", False),
        "tied": (5, "REFUNDED", False),
        "untimed": (0, "SETTLED", False),
    }
    assert to_multiset(read_quarantine(spark, at.quarantine), "rejection_reason") == {
        ("INVALID_AMOUNT",): 2
    }


def test_merge_updates_rows_that_are_not_newer_and_records_metrics(
    spark, at, merge, start_with
):
    existing_rows = [
        ledger_row(key) for key in ("older", "same", "untimed change", "untouched")
    ]
    start_with(
        *existing_rows,
        ledger_row("untimed row", source_ts_ms=None),
        ledger_row("gone", is_deleted=True),
    )
    merge(
        make_change("u", 9, "older", status="REFUNDED"),
        make_change("u", 10, "same", status="REFUNDED"),
        make_change("u", None, "untimed change", status="REFUNDED"),
        make_change("u", 99, "untimed row", status="REFUNDED"),
        make_change("c", 11, "gone"),
        make_change("d", 1, "never seen"),
    )
    assert read_ledger_states(spark, at.ledger) == {
        **dict.fromkeys(
            ["older", "untimed change", "untouched"], (10, "SETTLED", False)
        ),
        "same": (10, "REFUNDED", False),
        "untimed row": (None, "SETTLED", False),
        "gone": (11, "SETTLED", False),
        "never seen": (1, "SETTLED", True),
    }
    commit = collect_records(get_latest_commits(spark, at.ledger))[0]
    assert (
        commit["table_version"],
        commit["operation"],
        commit["rows_inserted"],
        commit["rows_updated"],
    ) == (1, "MERGE", 1, 2)
    assert commit["committed_at"] is not None


def test_merge_result_is_independent_of_batching(spark, at, start_with):
    timestamps = (None, 1, 2)
    batches = [[], [], []]
    initial_rows = []
    expected = {}
    cases = product(
        ("absent", *timestamps),
        product(timestamps, repeat=3),
        product(batches, repeat=3),
    )
    for case_index, (stored_ts, change_timestamps, assigned_batches) in enumerate(
        cases
    ):
        key = f"t{case_index}"
        for offset, (ts_ms, batch) in enumerate(
            zip(change_timestamps, assigned_batches)
        ):
            batch.append(
                make_change(
                    "u",
                    ts_ms,
                    key,
                    offset=offset,
                    partition=case_index,
                    currency=f"change {offset}",
                )
            )
        latest_offset = max(
            range(3), key=lambda offset: (change_timestamps[offset] or 0, offset)
        )
        expected[key] = f"change {latest_offset}"
        if stored_ts != "absent":
            initial_rows.append(
                ledger_row(key, source_ts_ms=stored_ts, currency="stored")
            )
            if (
                None in (stored_ts, change_timestamps[latest_offset])
                or change_timestamps[latest_offset] < stored_ts
            ):
                expected[key] = "stored"

    ledger = start_with(*initial_rows)
    for batch in batches:
        apply_changes(
            prune_columns(validate_changes(create_df(spark, "bronze_changes", batch))),
            ledger,
            at.quarantine,
            LATER_IN_LOG_CONDITION,
        )
    assert index_by_key(ledger.read(), "transaction_id", "currency") == expected


def test_merge_rewrites_only_partitions_of_updated_rows(spark, at, merge, start_with):
    created_at_by_id = {
        "moves": day(0),
        "neighbour": day(0),
        "gains": day(1),
        "stale": day(2),
        "undated": None,
    }
    files_before = (
        start_with(
            *(
                ledger_row(key, created_at=created_at)
                for key, created_at in created_at_by_id.items()
            )
        )
        .read()
        .inputFiles()
    )
    ledger = merge(
        make_change("u", 11, "moves", created_at="2026-04-02T00:00:00Z"),
        make_change("u", 9, "stale"),
    )
    (rewritten_file,) = set(files_before) - set(ledger.read().inputFiles())
    assert Path(rewritten_file).parent.name == "created_on=2026-04-01"
    parquet_df = spark.read.parquet(*map(ledger.path, ledger.folders))
    assert index_by_key(
        parquet_df, "transaction_id", "created_at"
    ) == created_at_by_id | {"moves": day(1)}


def test_readers_have_snapshot_isolation(spark, at, merge):
    merge(make_change("c", 1))
    snapshot_df = read_ledger(spark, at.ledger)
    merge(make_change("d", 2), make_change("c", 2, "t2"))
    assert index_by_key(snapshot_df, "transaction_id", "is_deleted") == {"t1": False}


def test_failed_first_write_leaves_no_ledger_and_retry_does_not_duplicate_rejects(
    spark, at, merge, fail_commits
):
    invalid_change = make_change("c", 1, None)
    fail_commits(at.ledger)
    with pytest.raises(OSError):
        merge(
            make_change("c", 1),
            invalid_change,
            {**invalid_change, "source_partition": 1},
        )
    assert not open_ledger(spark, at.ledger).exists
    merge()
    assert read_ledger_states(spark, at.ledger) == {"t1": (1, "SETTLED", False)}
    assert to_multiset(read_quarantine(spark, at.quarantine), "raw_json") == {
        (invalid_change["raw_json"],): 2
    }


def test_task_retries_do_not_double_count_rows(spark, at, start_with):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    def inject_task_failure(df):
        return df.mapInArrow(fail_first_attempt, df.schema)

    ledger = start_with(ledger_row("t0"))
    raw_log_df = create_df(
        spark,
        "bronze_changes",
        [make_change("c", 20, f"t{n}", amount=float(n % 4 != 1)) for n in range(20)],
    )
    apply_changes(
        inject_task_failure(prune_columns(validate_changes(raw_log_df))),
        ledger,
        at.quarantine,
    )
    ledger.replace(inject_task_failure(ledger.read()))
    replace_commit, merge_commit = collect_records(
        get_latest_commits(spark, at.ledger, 2)
    )
    assert (merge_commit["rows_inserted"], merge_commit["rows_updated"]) == (14, 1)
    assert replace_commit["operation_metrics"] == '{"numOutputRows": "15"}'
    assert (ledger.read().count(), read_quarantine(spark, at.quarantine).count()) == (
        15,
        5,
    )


def test_quarantine_is_not_written_without_rejects(spark, at, merge):
    merge(make_change("c", 1))
    assert not Path(at.quarantine).exists()
    assert read_quarantine(spark, at.quarantine).isEmpty()


def test_constraint_violation_rejects_entire_write(spark, at, start_with):
    ledger = start_with(ledger_row())
    incoming_df = create_df(
        spark,
        "silver_ledger",
        [ledger_row("sound"), ledger_row("free", "0.00"), ledger_row(None, "-1")],
    )
    for write in (Table.append, merge_into):
        with pytest.raises(
            CheckViolation, match="2 break valid_amount, 1 break valid_transaction_id"
        ):
            write(ledger, to_stored_rows(incoming_df, ledger))
    assert list(read_ledger_states(spark, at.ledger)) == ["t1"]
    assert open_ledger(spark, at.ledger).version == 0


def test_archived_tombstones_block_stale_changes_even_when_ledger_is_empty(
    spark, at, tmp_path, merge, start_with
):
    archive_path = str(tmp_path / "archive")
    start_with(
        ledger_row("stays", is_deleted=True), ledger_row("returns", is_deleted=True)
    )
    archive_deleted(spark, at.ledger, archive_path, cutoff_ms=11)
    merge(make_change("c", 9, "stays"), make_change("c", 10, "returns"))
    assert read_ledger_states(spark, at.ledger) == {"returns": (10, "SETTLED", False)}
    assert read_ledger_states(spark, archive_path) == {"stays": (10, "SETTLED", True)}


def test_interrupted_archive_does_not_lose_or_duplicate_rows(
    spark, at, tmp_path, merge, start_with, fail_commits
):
    archive_path = str(tmp_path / "archive")
    start_with(
        ledger_row("old", is_deleted=True),
        ledger_row("revived meanwhile", is_deleted=True),
    )
    fail_commits(at.ledger)
    with pytest.raises(OSError):
        archive_deleted(spark, at.ledger, archive_path, cutoff_ms=11)
    merge(make_change("c", 12, "revived meanwhile"))
    archive_deleted(spark, at.ledger, archive_path, cutoff_ms=11)
    assert (
        list(read_ledger_states(spark, at.ledger)),
        list(read_ledger_states(spark, archive_path)),
    ) == (["revived meanwhile"], ["old"])


def test_replay_repairs_statuses_idempotently_and_preserves_quarantine(
    spark, at, merge
):
    merge(
        make_change("c", 1, status="PENDING"),
        make_change("u", 2, status=" settled"),
        make_change("u", 3, status="FAILED"),
    )
    for _ in range(2):
        replay_quarantine(spark, at.quarantine, at.ledger)
        assert read_ledger_states(spark, at.ledger) == {"t1": (2, "SETTLED", False)}
    assert read_quarantine(spark, at.quarantine).count() == 2


def test_point_in_time_reconstruction_uses_ingestion_time(spark, at, tmp_path):
    initial_ledger_path = add_file(
        tmp_path / "opening", "silver_ledger", [ledger_row("t1"), ledger_row("t2")]
    )
    add_file(
        at.raw_log,
        "bronze_changes",
        [
            make_change("d", 11, "t1", landed=day(1)),
            make_change("d", 11, "t2", landed=day(2)),
        ],
    )
    reconstruct_as_of(spark, initial_ledger_path, at.raw_log, at.ledger, day(1))
    assert list(read_ledger_states(spark, at.ledger)) == ["t2"]
    assert len(read_ledger_states(spark, initial_ledger_path)) == 2


def test_backfill_matches_daily_runs_and_resumes_after_failure(
    spark, at, tmp_path, fail_commits
):
    daily_batches = [
        [
            make_change("c", 5, "a", landed=day(0)),
            make_change("c", None, "untimed", landed=day(0)),
        ],
        [
            make_change("u", 4, "a", landed=day(1)),
            make_change("u", 9, "untimed", landed=day(1)),
        ],
        [
            make_change("u", 5, "a", landed=day(2), amount=7.0),
            make_change("c", 1, None, landed=day(2)),
        ],
    ]
    daily_ledger_path = str(tmp_path / "daily")
    runs_path = str(tmp_path / "runs")
    for day_index, changes in enumerate(daily_batches):
        add_file(at.raw_log, "bronze_changes", changes)
        merge_log(
            spark,
            add_file(tmp_path / f"day{day_index}", "bronze_changes", changes),
            daily_ledger_path,
            f"{tmp_path}/q",
        )

    backfill_ledger(
        spark, at.raw_log, at.ledger, at.quarantine, runs_path, through=date(2026, 4, 1)
    )
    fail_commits(at.ledger)
    with pytest.raises(OSError):
        backfill_ledger(
            spark, at.raw_log, at.ledger, at.quarantine, runs_path, through=date.max
        )
    runs_df = backfill_ledger(
        spark, at.raw_log, at.ledger, at.quarantine, runs_path, through=date.max
    ).read()

    counts = index_by_key(
        runs_df,
        "run_number",
        "rejected_rows",
        "rows_inserted",
        "rows_updated",
        "rows_ignored",
    )
    assert counts == {1: (0, 2, 0, 0), 2: (0, 0, 0, 2), 3: (1, 0, 1, 0)}
    assert_same_rows(
        read_ledger(spark, at.ledger), read_ledger(spark, daily_ledger_path)
    )
    assert read_quarantine(spark, at.quarantine).count() == 1


@pytest.mark.parametrize(
    ("reject_null", "reject_unknown", "reasons"),
    [
        (False, False, {}),
        (True, False, {"null": "NULL_MERCHANT_ID"}),
        (False, True, {"unknown": "UNKNOWN_MERCHANT"}),
    ],
)
def test_merchant_rules_can_be_enabled_independently(
    spark, at, reject_null, reject_unknown, reasons
):
    merchant_by_txn = {"known": "m1", "unknown": "m2", "null": None}
    raw_log_path = add_file(
        at.raw_log,
        "bronze_changes",
        [make_change("c", 1, key, merchant_id=m) for key, m in merchant_by_txn.items()],
    )
    merchants_df = (
        create_df(spark, "merchants", [{"merchant_id": "m1"}])
        if reject_unknown
        else None
    )
    accepted_table = split_by_rules(
        spark,
        raw_log_path,
        at.ledger,
        at.quarantine,
        reject_null_merchant=reject_null,
        known_merchants=merchants_df,
    )
    assert (
        index_by_key(
            read_quarantine(spark, at.quarantine), "transaction_id", "rejection_reason"
        )
        == reasons
    )
    assert index_by_key(
        accepted_table.read(), "transaction_id", "amount"
    ) == dict.fromkeys(merchant_by_txn.keys() - reasons, Decimal(100))
