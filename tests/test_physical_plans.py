"""Tests for the physical plan properties that queries need to scale to large tables."""

from __future__ import annotations

import re

import pytest

from changeledger.jobs.summary import rebuild_summary
from changeledger.operators.dimensions import parse_table_changes
from changeledger.operators.quality import (
    drop_superseded,
    validate_changes,
    prune_columns,
)
from changeledger.payments import MERCHANTS
from changeledger.plans import (
    feed,
    finance,
    history,
    ledger,
    monitoring,
    quarantine,
    staging,
    summary,
    upkeep,
)
from changeledger.plans.common import daily_summary
from changeledger.session import temporary_settings
from changeledger.sources.inputs import get_input_path, read_input
from tests.comparing import get_query_plan

EXPECTED_SHUFFLE_COUNTS = {
    feed.cdc_initial_snapshot: 0,
    history.field_change_log: 0,
    upkeep.history_recent: 0,
    daily_summary: 1,
    finance.double_charges: 1,
    history.transaction_versions: 1,
    quarantine.source_checksums: 1,
    monitoring.commit_order_conflicts: 1,
    monitoring.redelivery_report: 2,
    feed.cdc_snapshot_diff: 2,
    finance.payout_schedule: 2,
    summary.daily_volume_outliers: 2,
    summary.gold_trailing_kpis: 2,
    finance.account_balances: 3,
}


@pytest.mark.parametrize("query", EXPECTED_SHUFFLE_COUNTS)
def test_no_unnecessary_shuffles(spark, sample_dir, query):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_query_plan(query(spark, sample_dir))
    assert plan.count("Exchange") == EXPECTED_SHUFFLE_COUNTS[query]
    assert not re.search("Cartesian|NestedLoop|EvalPython|SinglePartition", plan)


@pytest.mark.parametrize(
    ("query", "large_table"),
    [
        (ledger.ledger_change_feed, "silver_ledger"),
        (finance.revenue_journal, "silver_ledger"),
        (quarantine.ledger_blocked_by_rejects, "silver_ledger"),
        (staging.audit_primary_keys, "txn_export_new"),
    ],
)
def test_large_table_is_semi_joined_to_batch_keys_before_shuffle(
    spark, sample_dir, query, large_table
):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        above_scan, scan, _ = get_query_plan(query(spark, sample_dir)).partition(
            large_table
        )
    assert scan and re.findall("Exchange|LeftSemi", above_scan)[-1] == "LeftSemi"


def test_superseded_changes_are_dropped_before_shuffle(spark, sample_dir):
    plan = get_query_plan(
        drop_superseded(
            prune_columns(
                validate_changes(read_input(spark, sample_dir, "bronze_changes"))
            )
        )
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_raw_log_reports_prune_unused_columns(spark, sample_dir):
    for query in (
        quarantine.quality_summary,
        history.transaction_versions,
        finance.revenue_journal,
    ):
        assert not re.search(
            "raw_json|updated_at", get_query_plan(query(spark, sample_dir), "formatted")
        )


def test_topic_filter_is_pushed_down_and_json_is_parsed_once(spark, sample_dir):
    plan = get_query_plan(
        parse_table_changes(read_input(spark, sample_dir, "cdc_messages"), MERCHANTS),
        "formatted",
    )
    assert "EqualTo(topic,pay.public.merchants)" in plan
    assert plan.count("from_json(StructField(found") == 1


def test_date_filter_prunes_summary_partitions(spark, sample_dir, at):
    summary_df = rebuild_summary(
        spark, get_input_path(sample_dir, "silver_ledger"), at.summary
    ).read()
    plan = get_query_plan(
        summary_df.filter("transaction_date = DATE '2026-03-01'"), "formatted"
    )
    assert re.search(r"PartitionFilters: .*transaction_date#\d+ = 2026-03-01", plan)
