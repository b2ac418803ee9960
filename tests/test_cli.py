"""End-to-end tests that run CLI commands in the order an operator would."""

from __future__ import annotations

from decimal import Decimal

import pytest

from changeledger import cli
from changeledger.plans.catalog import all_queries
from changeledger.sources.tables import read_table
from tests.builders import (
    add_file,
    to_messages,
    make_change,
    day,
    to_epoch_ms,
    create_df,
    ledger_row,
    uuid_of,
    write_tables,
)
from tests.comparing import to_multiset, index_by_key


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_command(*arguments: object) -> str:
        cli.main([str(argument) for argument in arguments])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def broker(tmp_path) -> str:
    changes = [
        make_change("c", 20, "paid", amount=12.5),
        make_change("c", 20, "refused", amount=-1.0),
    ]
    return add_file(tmp_path / "broker", "cdc_messages", to_messages(*changes))


def test_runs_pipeline_as_individual_jobs(spark, run, broker, at, tmp_path):
    run("land", broker, at.raw_log, tmp_path / "landing", "--drain")
    verify_output = run("verify", at.raw_log)
    assert "|    |-- amount: double" in verify_output and "refused" in verify_output

    create_df(spark, "silver_ledger", [ledger_row("inherited")]).write.orc(
        str(tmp_path / "existing")
    )
    run("import-ledger", tmp_path / "existing", at.ledger, "--format", "orc")
    assert "MERGE" in run("merge", at.raw_log, at.ledger, at.quarantine)
    run(
        "follow",
        at.raw_log,
        at.ledger,
        at.quarantine,
        tmp_path / "following",
        "--drain",
    )
    run("summarise", at.ledger, at.summary)
    assert "112.50" in run(
        "sql", tmp_path, "SELECT net_revenue FROM merchant_daily_summary"
    )

    run(
        "merge",
        add_file(tmp_path / "later", "bronze_changes", [make_change("c", 1, "added")]),
        at.ledger,
        at.quarantine,
    )
    assert "REMOVED" in run("unused", at.ledger, "--retention-hours", 0)
    assert "-> 1 files" in run("maintain", at.ledger, "--retention-hours", 0)
    assert "OPTIMIZE" in run("history", at.ledger, "--count", 1)
    assert "-> 1 files" in run("compact-log", at.raw_log, tmp_path / "compacted")


def test_runs_all_layers_in_one_command(spark, run, broker, at, tmp_path):
    run("run", broker, tmp_path)
    assert (
        run("upkeep", tmp_path, "--retention-hours", 168).count("0 folders purged") == 3
    )
    run("refresh", tmp_path, "--connector-state", "RUNNING")
    run(
        "publish-tables", at.ledger, tmp_path / "open ledger", tmp_path / "open summary"
    )
    assert to_multiset(
        read_table(spark, str(tmp_path / "open summary")), "net_revenue"
    ) == {(Decimal("12.50"),): 1}
    assert "INVALID_AMOUNT" in run(
        "sql", tmp_path, "SELECT rejection_reason FROM quarantined_changes"
    )


def test_writes_all_layers_as_catalog_tables(spark, run, broker, tmp_path):
    run(
        "run-catalog",
        broker,
        "cli_log",
        "cli_rejects",
        "cli_ledger",
        "cli_summary",
        tmp_path,
        "--format",
        "orc",
    )
    assert to_multiset(spark.table("cli_summary"), "net_revenue") == {
        (Decimal("12.50"),): 1
    }


def test_audit_fails_only_for_overdue_changes(run, broker, at, tmp_path):
    run("run", broker, tmp_path)
    add_file(broker, "cdc_messages", to_messages(make_change("d", 21, "paid")))
    run("land", broker, at.raw_log, f"{at.state}/landing", "--drain")
    assert run("audit", tmp_path).count(" 0 violations") == 6
    with pytest.raises(SystemExit, match="failed: changes_merged$"):
        run("audit", tmp_path, "--grace-hours", 0)


def test_published_exports_are_merged_into_ledger(spark, run, at, tmp_path):
    old_export = add_file(
        tmp_path / "old", "txn_export_old", [ledger_row("kept"), ledger_row("gone")]
    )
    new_export = add_file(
        tmp_path / "new", "txn_export_new", [ledger_row("kept"), ledger_row("added")]
    )
    run("publish", old_export, tmp_path / "broker", "--exported-ms", 1)
    run(
        "publish",
        new_export,
        tmp_path / "broker",
        "--exported-ms",
        2,
        "--previous",
        old_export,
    )
    run("run", tmp_path / "broker", tmp_path)
    operations = index_by_key(
        read_table(spark, at.ledger), "transaction_id", "cdc_operation"
    )
    assert operations == {"kept": "r", "gone": "d", "added": "c"}
    assert "WRITE" in run(
        "reparse", at.raw_log, tmp_path / "wider", "--fields", "memo string"
    )


@pytest.mark.parametrize(
    ("command", "column", "values"),
    [("deduplicate", "source_partition", [0, 0]), ("watch-rejects", "messages", [3])],
)
def test_streaming_commands_process_broker_messages(
    spark, run, broker, tmp_path, command, column, values
):
    add_file(
        broker, "cdc_messages", to_messages(make_change("c", 20, "paid", amount=12.5))
    )
    run(command, broker, tmp_path / "result", tmp_path / "state", "--drain")
    assert [
        row[column] for row in read_table(spark, str(tmp_path / "result")).collect()
    ] == values


@pytest.mark.parametrize(
    ("monitor", "rows"), [("velocity", 4), ("pending", 1), ("refunds", 1)]
)
def test_monitors_process_raw_log(spark, run, at, tmp_path, monitor, rows):
    transitions = [("c", 0, "PENDING"), ("u", 2, "SETTLED"), ("u", 3, "REFUNDED")]
    add_file(
        at.raw_log,
        "bronze_changes",
        [
            make_change(op, to_epoch_ms(day(n)), status=status)
            for op, n, status in transitions
        ],
    )
    run(
        "watch",
        at.raw_log,
        tmp_path / "result",
        at.state,
        "--monitor",
        monitor,
        "--drain",
    )
    assert read_table(spark, str(tmp_path / "result")).count() == rows
    if monitor == "pending":
        assert "172800000" in run("alerts", tmp_path / "result")


def test_syncs_merchants_and_loads_transactions(spark, run, tmp_path):
    merchant = {
        "merchant_id": uuid_of(1),
        "name": "old",
        "fee_percentage": Decimal("0.02"),
        "updated_at": day(0),
    }
    merchant_export = add_file(tmp_path / "exported", "merchants", [merchant])
    renamed_export = add_file(
        tmp_path / "renamed", "merchants", [{**merchant, "name": "new"}]
    )
    run(
        "publish",
        renamed_export,
        tmp_path / "broker",
        "--table",
        "merchants",
        "--exported-ms",
        to_epoch_ms(day(1)),
    )
    run("sync-merchants", tmp_path / "broker", merchant_export, tmp_path / "merchants")
    assert to_multiset(read_table(spark, str(tmp_path / "merchants")), "name") == {
        ("new",): 1
    }

    staged_rows = [
        ledger_row(uuid_of(n), merchant_id=uuid_of(n), line_id=n, omitted_columns=[])
        for n in (1, 2)
    ]
    staging_path = add_file(tmp_path / "lines", "staged_txns", staged_rows)
    txn_export = add_file(tmp_path / "export", "txn_export_new", [])
    for _ in range(2):
        load_output = run(
            "load",
            staging_path,
            merchant_export,
            txn_export,
            tmp_path / "loaded",
            tmp_path / "refused",
            "--load-id",
            "first",
        )
        assert "LOADED" in load_output and "UNKNOWN_MERCHANT" in load_output
    assert to_multiset(
        read_table(spark, str(tmp_path / "loaded")), "transaction_id"
    ) == {(uuid_of(1),): 1}


def test_backfills_and_repairs_ledger(run, at, tmp_path):
    add_file(
        at.raw_log,
        "bronze_changes",
        [
            make_change("c", 1, "vanished"),
            make_change("c", 1, "misspelt", status="settled"),
        ],
    )
    txn_export = add_file(
        tmp_path / "export",
        "txn_export_new",
        [ledger_row("misspelt"), ledger_row("lost")],
    )

    def query_transaction_ids() -> str:
        return run(
            "sql",
            tmp_path,
            "SELECT sort_array(collect_list(transaction_id)) FROM ledger_transactions",
        )

    assert "2026-04-01" in run(
        "catch-up", at.raw_log, at.ledger, at.quarantine, tmp_path / "runs"
    )
    run("replay", at.quarantine, at.ledger)
    assert "[misspelt, vanished]" in query_transaction_ids()
    run("repair", txn_export, at.ledger, "--exported-at", "2026-05-01")
    run("archive", at.ledger, tmp_path / "archive", "--cutoff-ms", 2 * 10**12)
    assert "[lost, misspelt]" in query_transaction_ids()


def test_route_passes_options_to_source(run, broker, tmp_path):
    add_file(broker, "cdc_messages", to_messages(make_change("d", 21, "paid")))
    run(
        "route",
        broker,
        tmp_path / "logs",
        tmp_path / "routing",
        "--drain",
        "--option",
        "maxFilesPerTrigger=1",
    )
    assert (tmp_path / "routing" / "commits" / "1").exists()
    assert (tmp_path / "logs" / "table_name=transactions").is_dir()


def test_exports_builtin_query_result(spark, run, sample_dir, tmp_path):
    run(
        "query",
        "history_recent",
        sample_dir,
        "--output",
        tmp_path / "commits",
        "--format",
        "csv",
    )
    assert spark.read.csv(str(tmp_path / "commits"), header=True).count() == 5


def test_lists_all_builtin_queries(run):
    assert [line.split()[0] for line in run("list").splitlines()] == list(all_queries())


def test_query_parameters_can_be_overridden(run, tmp_path):
    data_dir = write_tables(tmp_path, silver_ledger=[ledger_row(status="PENDING")])
    assert "OVER_30" in run(
        "query", "pending_aging", data_dir, "--set", "reporting_date=2026-06-01"
    )
    with pytest.raises(SystemExit, match="reporting_date"):
        run("query", "pending_aging", data_dir, "--set", "date=2026-06-01")


def test_rejected_refresh_exits_with_reason(run, tmp_path):
    with pytest.raises(SystemExit, match="FAILED"):
        run("refresh", tmp_path, "--connector-state", "FAILED")
