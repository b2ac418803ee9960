"""DuckDB SQL equivalents of the summary queries."""

from changeledger.plans.common_sql import (
    DAILY_SUMMARY_ROWS,
    NON_NULL_KEY_SUMMARY_ROWS,
    LANDED_MESSAGES,
    LATEST_CHANGES,
    MERGE_RESULT,
    NEWEST_FIRST,
    REJECTED_ROWS,
    VALID_CHANGES,
    accepted_changes_sql,
    instant,
    raw_log_sql,
    latest,
    merged_ledger_sql,
    daily_summary_sql,
    utc_date,
)

DAILY_SUMMARY = f"SELECT * FROM {DAILY_SUMMARY_ROWS}"

SUMMARY_AFTER_MERGE = f"SELECT * FROM {daily_summary_sql(MERGE_RESULT)}"

SUMMARY_FROM_MESSAGES = f"SELECT * FROM {daily_summary_sql(latest(LANDED_MESSAGES))}"


def _build_summary_after_landing_sql(messages: str) -> str:
    combined_logs = f"""(
        SELECT *, false AS just_landed FROM bronze_changes
        UNION ALL BY NAME SELECT *, true AS just_landed FROM {messages})"""
    return f"SELECT * FROM {daily_summary_sql(merged_ledger_sql(latest(combined_logs, NEWEST_FIRST + ', just_landed DESC')))}"


def _build_control_totals_sql(publication: int, ledger: str) -> str:
    return f"""
    SELECT {publication} AS publication, 'ledger_transactions' AS table_name,
           {utc_date("created_at")} AS transaction_date, currency, count(*) AS row_count,
           count(*) FILTER (is_deleted IS NOT TRUE) AS live_transactions,
           sum(CASE WHEN is_deleted THEN 0 WHEN status = 'SETTLED' THEN amount WHEN status = 'REFUNDED' THEN -amount
                    ELSE 0 END)::DECIMAL(28,2) AS net_revenue
    FROM {ledger} GROUP BY 3, 4
    UNION ALL
    SELECT {publication}, 'merchant_daily_summary', transaction_date, currency, count(*),
           sum(total_transactions)::BIGINT, sum(net_revenue)::DECIMAL(28,2)
    FROM {daily_summary_sql(ledger)} GROUP BY 3, 4"""


SUMMARY_AFTER_LANDING_AND_MERGE = _build_summary_after_landing_sql(LANDED_MESSAGES)

_PARSED_JSON = "CAST(CASE WHEN json_valid(raw_json) THEN raw_json END AS JSON)"
_NORMALIZED_PAYLOAD = f"""CASE WHEN json_type(payload) = 'OBJECT' THEN payload
    WHEN 'OBJECT' IN (json_type({_PARSED_JSON}->'before'), json_type({_PARSED_JSON}->'after')) THEN {_PARSED_JSON} END"""

SUMMARY_WITH_UNWRAPPED_MESSAGES = _build_summary_after_landing_sql(
    raw_log_sql(_NORMALIZED_PAYLOAD)
)

PUBLISHED_TOTALS = f"{_build_control_totals_sql(1, 'silver_ledger')} UNION ALL {_build_control_totals_sql(2, MERGE_RESULT)}"

SUMMARY_WITH_REWRITTEN_DATES = f"""
WITH written AS {accepted_changes_sql(LATEST_CHANGES)},
     touched AS (
         SELECT created_at FROM written
         UNION ALL SELECT created_at FROM silver_ledger SEMI JOIN written USING (transaction_id))
SELECT *, EXISTS (FROM touched WHERE {utc_date("created_at")} IS NOT DISTINCT FROM s.transaction_date)
          AS date_rewritten
FROM {daily_summary_sql(MERGE_RESULT)} s"""

RESTATEMENTS = f"""
WITH earlier AS {DAILY_SUMMARY_ROWS}, later AS {daily_summary_sql(MERGE_RESULT)},
     differing AS (
         SELECT *, false AS is_new FROM (FROM earlier EXCEPT FROM later)
         UNION ALL SELECT *, true FROM (FROM later EXCEPT FROM earlier))
SELECT merchant_id, transaction_date, currency,
       CASE WHEN count(*) = 2 THEN 'CHANGED' WHEN bool_or(is_new) THEN 'ADDED' ELSE 'REMOVED' END AS kind,
       coalesce(max(total_transactions) FILTER (NOT is_new), 0) AS old_transactions,
       coalesce(max(total_transactions) FILTER (is_new), 0) AS new_transactions,
       coalesce(max(net_revenue) FILTER (NOT is_new), 0)::DECIMAL(28,2) AS old_net_revenue,
       coalesce(max(net_revenue) FILTER (is_new), 0)::DECIMAL(28,2) AS new_net_revenue,
       (new_net_revenue - old_net_revenue)::DECIMAL(28,2) AS net_revenue_change
FROM differing WHERE transaction_date <= DATE '2026-03-31' GROUP BY 1, 2, 3"""

SUBTOTALS = f"""
SELECT ['MERCHANT_MONTH', 'MERCHANT', 'MONTH', 'CURRENCY'][1 + grouping(merchant_id, report_month)]
           AS rollup_level,
       currency, merchant_id, report_month,
       sum(total_transactions)::BIGINT AS total_transactions, sum(settled_count)::BIGINT AS settled_count,
       sum(refunded_count)::BIGINT AS refunded_count,
       sum(total_settled_volume)::DECIMAL(28,2) AS total_settled_volume,
       sum(total_refunded_volume)::DECIMAL(28,2) AS total_refunded_volume,
       sum(net_revenue)::DECIMAL(28,2) AS net_revenue
FROM (SELECT *, date_trunc('month', transaction_date)::DATE AS report_month FROM {DAILY_SUMMARY_ROWS})
GROUP BY currency, CUBE (merchant_id, report_month)"""

ROLLING_METRICS = f"""
WITH days AS (SELECT * FROM {DAILY_SUMMARY_ROWS} WHERE transaction_date IS NOT NULL),
     pairs AS (
         SELECT d.transaction_date, d.transaction_date - p.transaction_date AS age,
                p.* EXCLUDE (transaction_date)
         FROM days d JOIN days p
           ON d.merchant_id IS NOT DISTINCT FROM p.merchant_id AND d.currency IS NOT DISTINCT FROM p.currency
          AND d.transaction_date - p.transaction_date BETWEEN 0 AND 29)
SELECT merchant_id, transaction_date, currency,
       (sum(net_revenue) FILTER (age <= 6))::DECIMAL(28,2) AS net_7d,
       coalesce(sum(net_revenue) FILTER (age BETWEEN 7 AND 13), 0)::DECIMAL(28,2) AS net_previous_7d,
       sum(total_transactions)::BIGINT AS transactions_30d,
       sum(refunded_count) / nullif(sum(settled_count + refunded_count), 0) AS refund_rate_30d
FROM pairs GROUP BY 1, 2, 3"""

TOP_MERCHANTS = f"""
WITH monthly AS (
    SELECT currency, date_trunc('month', transaction_date)::DATE AS report_month, merchant_id,
           sum(net_revenue)::DECIMAL(28,2) AS net_revenue,
           sum(total_settled_volume)::DECIMAL(28,2) AS total_settled_volume
    FROM {NON_NULL_KEY_SUMMARY_ROWS} GROUP BY 1, 2, 3)
SELECT currency, report_month, (row_number() OVER (market ORDER BY net_revenue DESC, merchant_id))::INT AS place,
       merchant_id, name AS merchant_name, net_revenue, total_settled_volume,
       total_settled_volume::DOUBLE / nullif(sum(total_settled_volume) OVER market, 0)::DOUBLE AS settled_share
FROM monthly LEFT JOIN merchants USING (merchant_id)
WINDOW market AS (PARTITION BY currency, report_month)
QUALIFY place <= 10"""

DAILY_OUTLIERS = f"""
WITH centred AS (
    SELECT *, median(total_settled_volume::DECIMAL(34,4)) OVER series AS centre
    FROM {NON_NULL_KEY_SUMMARY_ROWS} WHERE settled_count > 0
    WINDOW series AS (PARTITION BY merchant_id, currency)
    QUALIFY count(*) OVER series >= 7
), spread AS (
    SELECT *, total_settled_volume - centre AS distance,
           median(abs(total_settled_volume - centre)) OVER (PARTITION BY merchant_id, currency) AS deviation
    FROM centred
)
SELECT merchant_id, transaction_date, currency, total_settled_volume, centre::DOUBLE AS median_volume,
       deviation::DOUBLE AS median_deviation, distance::DOUBLE / deviation::DOUBLE AS score
FROM spread WHERE deviation > 0 AND abs(distance) > 5 * deviation"""

CHECKS_AFTER_REFRESH = f"""
WITH ledger AS {MERGE_RESULT}
SELECT 'unique_transaction_id' AS check_name, count(*) AS rows_checked,
       count(*) - count(DISTINCT transaction_id) AS violations FROM ledger
UNION ALL SELECT 'valid_amount', count(*), count(*) FILTER (amount IS NULL OR amount <= 0) FROM ledger
UNION ALL SELECT 'valid_transaction_id', count(*), count(*) FILTER (transaction_id IS NULL) FROM ledger
UNION ALL SELECT 'changes_merged', count(*), 0 FROM {LATEST_CHANGES}
UNION ALL SELECT 'rejects_quarantined_once', count(*), 0 FROM {REJECTED_ROWS}
UNION ALL SELECT 'summary_equals_rebuild', count(*), 0 FROM {daily_summary_sql("ledger")}"""

RESTATED_DATE_AGES = f"""
WITH dates AS (
    SELECT source_partition, source_offset, ingest_date, {utc_date("created_at")} AS restated FROM {VALID_CHANGES}
    UNION
    SELECT source_partition, source_offset, ingest_date, {utc_date(instant("before_image.created_at"))} FROM {VALID_CHANGES}
), ages AS (SELECT ingest_date, (ingest_date - restated)::INTEGER AS age FROM dates WHERE restated IS NOT NULL)
SELECT ingest_date, count(*) AS restatements, count(DISTINCT age) AS dates_touched,
       list(age ORDER BY age)[(count(*) * 50 + 99) // 100] AS median_age_days,
       list(age ORDER BY age)[(count(*) * 99 + 99) // 100] AS p99_age_days, max(age) AS max_age_days
FROM ages GROUP BY 1"""
