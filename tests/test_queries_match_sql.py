"""Check that every deterministic query returns exactly the same rows as its reference SQL.

Results are compared on the sample, empty and edge-case tables. The edge-case tables run with settings that simulate
large inputs: most keys are treated as hot keys, and broadcast joins are disabled.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from changeledger.plans import (
    dimensions,
    dimensions_sql,
    feed,
    feed_sql,
    finance,
    finance_sql,
    history,
    history_sql,
    ledger,
    ledger_sql,
    monitoring,
    monitoring_sql,
    quarantine,
    quarantine_sql,
    staging,
    staging_sql,
    summary,
    summary_sql,
    upkeep,
    upkeep_sql,
)
from changeledger.session import temporary_settings
from tests.comparing import assert_same_rows, run_duckdb
from tests.conftest import TINY_SLICE_SETTINGS

REFERENCE_SQL = {
    feed.bronze_ingest: feed_sql.PARSED_MESSAGES,
    feed.stream_drop_redeliveries: feed_sql.DISTINCT_MESSAGES,
    feed.bronze_verify: feed_sql.AFTER_IMAGE_FIELDS,
    feed.bronze_reparse: feed_sql.REPARSED_LOG,
    feed.cdc_snapshot_diff: feed_sql.EXPORT_DIFFERENCES,
    feed.cdc_initial_snapshot: feed_sql.SNAPSHOT_EVENTS,
    feed.cdc_route_topics: feed_sql.ROUTED_MESSAGES,
    ledger.silver_bootstrap: ledger_sql.NEWEST_VALID_CHANGES,
    ledger.silver_upsert: ledger_sql.MERGED_LEDGER,
    ledger.stream_silver_merge: ledger_sql.MERGED_LEDGER,
    ledger.merge_run_history: ledger_sql.DAILY_RUN_COUNTS,
    ledger.ledger_as_of: ledger_sql.LEDGER_AS_OF_AUDIT,
    ledger.ledger_change_feed: ledger_sql.NET_ROW_CHANGES,
    ledger.soft_delete_archive: ledger_sql.LEDGER_AND_ARCHIVE,
    ledger.ledger_write_checks: ledger_sql.WRITE_CHECK_OUTCOMES,
    ledger.serve_ledger_sql: ledger_sql.WHOLE_LEDGER,
    quarantine.quarantine_append: quarantine_sql.REJECTED_CHANGES,
    quarantine.quality_summary: quarantine_sql.DAILY_OUTCOMES,
    quarantine.strict_merchant_gate: quarantine_sql.STRICT_VALIDATION_RESULTS,
    quarantine.quarantine_dedupe: quarantine_sql.DEDUPLICATED_QUARANTINE,
    quarantine.quarantine_replay: quarantine_sql.LEDGER_AFTER_REPLAY,
    quarantine.quarantine_triage: quarantine_sql.QUARANTINE_STATUSES,
    quarantine.ledger_blocked_by_rejects: quarantine_sql.BLOCKED_ROWS,
    quarantine.source_reconciliation: quarantine_sql.SOURCE_MISMATCHES,
    quarantine.source_checksums: quarantine_sql.DAILY_RECONCILIATION,
    quarantine.ledger_repair: quarantine_sql.REPAIRED_LEDGER,
    summary.gold_merchant_daily: summary_sql.DAILY_SUMMARY,
    summary.scheduled_refresh: summary_sql.SUMMARY_AFTER_MERGE,
    summary.broker_to_gold: summary_sql.SUMMARY_AFTER_LANDING_AND_MERGE,
    summary.broker_to_catalog: summary_sql.SUMMARY_WITH_UNWRAPPED_MESSAGES,
    summary.publish_open_tables: summary_sql.PUBLISHED_TOTALS,
    summary.gold_incremental_refresh: summary_sql.SUMMARY_WITH_REWRITTEN_DATES,
    summary.stream_gold_summary: summary_sql.SUMMARY_FROM_MESSAGES,
    summary.serve_gold_sql: summary_sql.DAILY_SUMMARY,
    summary.gold_restatements: summary_sql.RESTATEMENTS,
    summary.restatement_horizon: summary_sql.RESTATED_DATE_AGES,
    summary.layer_audit: summary_sql.CHECKS_AFTER_REFRESH,
    summary.gold_rollup: summary_sql.SUBTOTALS,
    summary.gold_trailing_kpis: summary_sql.ROLLING_METRICS,
    summary.top_merchants: summary_sql.TOP_MERCHANTS,
    summary.daily_volume_outliers: summary_sql.DAILY_OUTLIERS,
    upkeep.history_recent: upkeep_sql.LATEST_COMMITS,
    upkeep.vacuum_candidates: upkeep_sql.UNREFERENCED_LEDGER_FILES,
    upkeep.ledger_file_growth: upkeep_sql.ACTIVE_FILES_BY_DAY,
    upkeep.small_file_report: upkeep_sql.SMALL_FILES_BY_FOLDER,
    staging.audit_not_null: staging_sql.NULL_COUNTS,
    staging.audit_primary_keys: staging_sql.KEY_CONFLICTS,
    staging.audit_domains: staging_sql.CONSTRAINT_VIOLATIONS,
    staging.audit_foreign_keys: staging_sql.ORPHANED_ROWS,
    staging.audit_restricted_deletes: staging_sql.RESTRICTED_DELETES,
    staging.ledger_profile: staging_sql.COLUMN_PROFILES,
    staging.merchant_insert_if_absent: staging_sql.MERCHANTS_AFTER_INSERTS,
    staging.staged_bulk_load: staging_sql.LOAD_VALIDATION_RESULTS,
    dimensions.merchants_sync: dimensions_sql.CURRENT_MERCHANTS,
    dimensions.account_directory_sync: dimensions_sql.ACCOUNT_DIRECTORY,
    dimensions.merchant_versions: dimensions_sql.MERCHANT_VERSIONS,
    dimensions.stream_merchant_enrich: dimensions_sql.ENRICHED_CHANGES,
    history.transaction_versions: history_sql.TRANSACTION_VERSIONS,
    history.field_change_log: history_sql.CHANGED_FIELDS,
    history.status_transitions: history_sql.TRANSITION_TIMES,
    history.rekey_lineage: history_sql.CURRENT_IDS,
    monitoring.feed_freshness: monitoring_sql.PARTITION_FRESHNESS,
    monitoring.capture_latency: monitoring_sql.DELIVERY_LATENCY,
    monitoring.keys_across_partitions: monitoring_sql.MULTI_PARTITION_KEYS,
    monitoring.redelivery_report: monitoring_sql.DAILY_REDELIVERIES,
    monitoring.commit_order_conflicts: monitoring_sql.ORDER_CONFLICTS,
    monitoring.offset_gaps: monitoring_sql.MISSING_OFFSETS,
    monitoring.change_chain_breaks: monitoring_sql.CONTINUITY_BREAKS,
    monitoring.late_change_report: monitoring_sql.DAILY_LATENESS,
    monitoring.schema_drift_report: monitoring_sql.SCHEMA_DRIFT,
    monitoring.stream_reject_rate: monitoring_sql.REJECT_RATES,
    monitoring.stream_merchant_velocity: monitoring_sql.PAYMENTS_PER_SLIDING_HOUR,
    monitoring.stream_pending_timeouts: monitoring_sql.OVERDUE_TRANSACTIONS,
    monitoring.stream_refund_matches: monitoring_sql.SETTLEMENT_REFUND_PAIRS,
    finance.merchant_fees: finance_sql.MONTHLY_FEES,
    finance.account_balances: finance_sql.RUNNING_BALANCES,
    finance.payout_schedule: finance_sql.DAILY_PAYOUTS,
    finance.revenue_journal: finance_sql.JOURNAL_MOVEMENTS,
    finance.pending_aging: finance_sql.PENDING_BY_AGE,
    finance.double_charges: finance_sql.REPEATED_PAYMENTS,
    finance.inactive_merchant_payments: finance_sql.PAYMENTS_WHILE_INACTIVE,
    finance.audit_sample: finance_sql.MONETARY_UNIT_SAMPLE,
}

# Columns that vary between runs and are omitted from the reference SQL.
NONDETERMINISTIC_COLUMNS = {
    feed.bronze_ingest: ["ingested_at", "ingest_date"],
    feed.stream_drop_redeliveries: ["source_partition", "source_offset"],
    quarantine.quarantine_append: ["quarantined_at"],
}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request, spark):
    with temporary_settings(
        spark, TINY_SLICE_SETTINGS if request.param == "awkward_dir" else {}
    ):
        yield request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently, since query planning dominates the runtime on such small inputs."""

    def run_query(query):
        return (
            query(spark, data_dir)
            .drop(*NONDETERMINISTIC_COLUMNS.get(query, []))
            .toArrow()
        )

    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            query: pool.submit(run_query, query)
            for query in dict.fromkeys(selected_queries)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(query, data_dir, results):
    assert_same_rows(
        results[query].result(), run_duckdb(REFERENCE_SQL[query], data_dir)
    )
