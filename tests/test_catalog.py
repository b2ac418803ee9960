"""End-to-end pipeline tests on catalog tables: output rows, storage formats and failure recovery at each stage."""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Callable

import pytest
from pyspark.errors import StreamingQueryException, UnsupportedOperationException

from changeledger.jobs.catalog import (
    CatalogLayers,
    merge_log,
    run_into_catalog,
    start_ingest_stream,
)
from changeledger.operators.checks import CheckViolation
from changeledger.payments import LEDGER_CHECKS, TRANSACTIONS_TOPIC
from changeledger.session import temporary_settings
from changeledger.sources import catalog
from changeledger.sources.streams import read_message_stream
from tests.builders import (
    add_file,
    to_messages,
    make_change,
    create_df,
    ledger_row,
    make_message,
)
from tests.comparing import to_multiset, index_by_key


@pytest.fixture
def layers(spark) -> CatalogLayers:
    database = f"layers_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database}")
    return CatalogLayers.within(database)


def get_net_revenue_by_day(spark, layers: CatalogLayers) -> dict:
    revenue_by_date = index_by_key(
        spark.sql(f"SELECT * FROM {layers.summary}"), "transaction_date", "net_revenue"
    )
    return {
        date and date.day: net_revenue for date, net_revenue in revenue_by_date.items()
    }


def land_messages(spark, broker: str, layers: CatalogLayers, checkpoint: str) -> None:
    start_ingest_stream(
        read_message_stream(spark, broker, [TRANSACTIONS_TOPIC]),
        layers,
        checkpoint,
        drain=True,
    ).awaitTermination()


def capture_physical_plans(spark, action: Callable[[], object]) -> list[str]:
    def iter_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        reverse_iterator = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .reverseIterator()
        )
        while reverse_iterator.hasNext():
            yield reverse_iterator.next()

    last_execution_id = next(
        (execution.executionId() for execution in iter_executions()), -1
    )
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        action()
    return [
        execution.physicalPlanDescription()
        for execution in iter_executions()
        if execution.executionId() > last_execution_id
    ]


def test_incremental_runs_update_existing_ledger_and_preserve_its_format(
    spark, layers, at, tmp_path
):
    initial_df = create_df(
        spark,
        "silver_ledger",
        [ledger_row("old"), ledger_row("undated", created_at=None)],
    )
    initial_df.write.saveAsTable(layers.ledger, "orc", partitionBy="currency")
    day_two_fields = {"created_at": "2026-04-02T00:00:00Z"}
    initial_messages = to_messages(
        make_change("u", 20, "tied", offset=9, amount=9.0, **day_two_fields),
        make_change("c", None, "untimed"),
    )
    broker = add_file(tmp_path / "broker", "cdc_messages", initial_messages)
    run_into_catalog(spark, broker, layers, at.state)
    assert get_net_revenue_by_day(spark, layers) == {1: 200, 2: 9, None: 100}

    later_changes = [
        make_change("u", 20, "tied", offset=8),
        make_change("d", 1, "untimed"),
        make_change("d", 11, "old"),
    ]
    add_file(
        broker,
        "cdc_messages",
        to_messages(
            *later_changes, make_change("u", 11, "undated", amount=3.0, created_at=None)
        ),
    )
    run_into_catalog(spark, broker, layers, at.state)
    assert get_net_revenue_by_day(spark, layers) == {2: 9, None: 3}
    assert spark.sql(f"SHOW PARTITIONS {layers.summary}").count() == 2
    assert {
        path.rpartition(".")[2] for path in spark.table(layers.ledger).inputFiles()
    } == {"orc"}


def test_recovers_from_failure_after_any_write_without_loss_or_duplicates(
    spark, layers, at, tmp_path, monkeypatch
):
    write_counts = Counter()

    def fail_after_first_write(write):
        def wrapper(table, df) -> None:
            write(table, df)
            write_counts[table.name] += 1
            if write_counts[table.name] == 1:
                raise OSError("stopped on purpose")

        return wrapper

    for name in ("append", "replace"):
        monkeypatch.setattr(
            catalog.CatalogTable,
            name,
            fail_after_first_write(getattr(catalog.CatalogTable, name)),
        )
    broker = add_file(
        tmp_path / "broker",
        "cdc_messages",
        [*to_messages(make_change("c", 1)), make_message(None)],
    )
    for _ in range(4):
        with pytest.raises(
            (OSError, StreamingQueryException), match="stopped on purpose"
        ):
            run_into_catalog(spark, broker, layers, at.state)
    run_into_catalog(spark, broker, layers, at.state)
    assert [
        spark.table(name).count()
        for name in (layers.raw_log, layers.quarantine, layers.ledger)
    ] == [2, 1, 1]
    assert get_net_revenue_by_day(spark, layers) == {1: 100}


def test_merge_into_resolves_and_is_delegated_to_table_format(
    spark, layers, at, monkeypatch
):
    create_df(spark, "silver_ledger", [ledger_row()]).write.saveAsTable(
        layers.ledger, "orc"
    )
    monkeypatch.setattr(catalog, "FILE_FORMATS", {"parquet"})
    add_file(
        at.raw_log,
        "bronze_changes",
        [make_change("u", 11), make_change("u", 12, amount=0.0)],
    )
    with pytest.raises(UnsupportedOperationException, match="MERGE INTO"):
        merge_log(spark, at.raw_log, layers.ledger, layers.quarantine)
    assert to_multiset(spark.table(layers.quarantine), "rejection_reason") == {
        ("INVALID_AMOUNT",): 1
    }


def test_only_ledger_and_quarantine_writes_scan_staged_changes(spark, layers, at):
    add_file(
        at.raw_log,
        "bronze_changes",
        [make_change("c", 1), make_change("c", 2, "t2", amount=0.0)],
    )
    plans = capture_physical_plans(
        spark, lambda: merge_log(spark, at.raw_log, layers.ledger, layers.quarantine)
    )
    assert sum(bool(re.search(r"Location: .*/changes-", plan)) for plan in plans) == 2


@pytest.mark.parametrize(
    ("changes", "n_ledger", "n_quarantined"),
    [
        ([], 0, 0),
        (2 * [make_change("c", None)], 1, 0),
        (
            [
                *2 * [make_change("c", 1, None)],
                make_change("c", 1, None),
                make_change("c", 1, amount=None),
            ],
            0,
            3,
        ),
        (
            [
                make_change("c", 1),
                make_change("u", 2),
                make_change("u", 3, amount=-1.0),
            ],
            1,
            1,
        ),
    ],
    ids=["empty", "only valid", "only rejected", "both"],
)
def test_merge_is_idempotent_for_edge_case_logs(
    spark, layers, at, changes, n_ledger, n_quarantined
):
    add_file(at.raw_log, "bronze_changes", changes)
    for _ in range(2):
        merge_log(spark, at.raw_log, layers.ledger, layers.quarantine)
        assert [
            spark.table(name).count() for name in (layers.ledger, layers.quarantine)
        ] == [n_ledger, n_quarantined]


def test_merge_fails_when_valid_change_violates_ledger_constraint(
    spark, layers, at, monkeypatch
):
    monkeypatch.setitem(LEDGER_CHECKS, "valid_amount", "amount > 5")
    amounts = {"large": 9.0, "small": 1.0, "rejected": 0.0}
    add_file(
        at.raw_log,
        "bronze_changes",
        [make_change("c", 1, key, amount=amount) for key, amount in amounts.items()],
    )
    with pytest.raises(CheckViolation) as exc_info:
        merge_log(spark, at.raw_log, layers.ledger, layers.quarantine)
    assert (exc_info.value.violations, exc_info.value.rows_checked) == (
        {"valid_amount": 1},
        2,
    )
    assert [
        spark.table(name).count() for name in (layers.ledger, layers.quarantine)
    ] == [0, 1]


def test_new_messages_are_parsed_only_on_write_and_ingested_without_join(
    spark, layers, at, tmp_path
):
    # Partition 1 is ahead, so its last ingested offset falls within the new offset range of partition 0.
    existing_changes = [
        make_change("c", 1, partition=0, offset=1),
        make_change("c", 1, partition=1, offset=5),
    ]
    layers.open_raw_log(spark).append(
        create_df(spark, "bronze_changes", existing_changes)
    )
    new_messages = [
        make_message(
            existing_changes[0]["raw_json"], source_partition=p, source_offset=n
        )
        for p, n in ((0, 2), (0, 9), (1, 6))
    ]
    broker = add_file(tmp_path / "broker", "cdc_messages", new_messages)
    plans = capture_physical_plans(
        spark, lambda: land_messages(spark, broker, layers, at.state)
    )
    assert ["InsertInto" in plan for plan in plans if "from_json" in plan] == [True]
    assert not any("Join" in plan for plan in plans)
    assert layers.open_raw_log(spark).read().count() == 5


@pytest.mark.parametrize("partition", [0, None])
def test_new_checkpoint_skips_already_ingested_messages(
    spark, layers, tmp_path, partition
):
    def make_message_at(offset: int | None, value: str | None) -> dict:
        return make_message(value, source_partition=partition, source_offset=offset)

    initial_messages = [make_message_at(1, "{}"), make_message_at(2, None)]
    batches = [
        [make_message("{}", topic="another")],
        initial_messages,
        [*initial_messages, make_message_at(1, "[]"), *2 * [make_message_at(3, "{}")]],
        [make_message_at(3, "{}")],
        [make_message_at(None, "{}")],
    ]
    for n, batch in enumerate(batches):
        land_messages(
            spark,
            add_file(tmp_path / f"broker{n}", "cdc_messages", batch),
            layers,
            str(tmp_path / f"state{n}"),
        )
    ingested_counts = to_multiset(
        layers.open_raw_log(spark).read(), "source_offset", "raw_json"
    )
    assert ingested_counts == {
        (1, "{}"): 1,
        (2, None): 1,
        (1, "[]"): 1,
        (3, "{}"): 2,
        (None, "{}"): 1,
    }


@pytest.mark.parametrize("partition_by", [None, "currency"])
def test_merged_ledger_is_rebalanced_only_when_partitioned(
    spark, layers, at, partition_by
):
    create_df(spark, "silver_ledger", [ledger_row("old")]).write.saveAsTable(
        layers.ledger, partitionBy=partition_by
    )
    add_file(at.raw_log, "bronze_changes", [make_change("c", 1, "new", currency=None)])
    plans = capture_physical_plans(
        spark, lambda: merge_log(spark, at.raw_log, layers.ledger, layers.quarantine)
    )
    assert any("REBALANCE" in plan for plan in plans) == bool(partition_by)
    assert index_by_key(spark.table(layers.ledger), "transaction_id", "currency") == {
        "old": "USD",
        "new": None,
    }


def test_replace_preserves_partition_column_order(spark, layers):
    schema = "id bigint, note string DEFAULT 'none', day int, region string"
    table = catalog.CatalogTable(
        spark, layers.summary, schema, "parquet", "region, day"
    )
    table.replace(
        spark.sql("SELECT 1L AS id, 'first' AS note, 2 AS day, 'north' AS region")
    )
    assert to_multiset(table.read(), "id", "note", "day", "region") == {
        (1, "first", 2, "north"): 1
    }
    assert ["/region=north/day=2/" in path for path in table.read().inputFiles()] == [
        True
    ]
