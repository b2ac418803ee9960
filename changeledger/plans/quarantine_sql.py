"""DuckDB reference SQL for the expected results of the quarantine queries."""

from changeledger.plans.common_sql import (
    TAGGED_CHANGES,
    LEDGER_COLUMNS,
    LIVE_LEDGER_ROWS,
    MERGE_RESULT,
    REJECTED_ROWS,
    TRANSACTION_COLUMNS,
    live_rows_sql,
    merged_ledger_sql,
    utc_date,
)

DAILY_OUTCOMES = f"""
SELECT ingest_date, coalesce(rejection_reason, 'VALID') AS outcome, count(*) AS changes,
       count(DISTINCT transaction_id) AS distinct_transactions,
       count(*) / sum(count(*)) OVER (PARTITION BY ingest_date) AS share
FROM {TAGGED_CHANGES} GROUP BY 1, 2"""

STRICT_VALIDATION_RESULTS = f"""
SELECT source_partition, source_offset, transaction_id, merchant_id, amount, status,
       CASE WHEN rejection_reason IS NOT NULL THEN rejection_reason
            WHEN merchant_id IS NULL THEN 'NULL_MERCHANT_ID'
            WHEN merchant_id NOT IN (SELECT merchant_id FROM merchants) THEN 'UNKNOWN_MERCHANT'
       END AS rejection_reason
FROM {TAGGED_CHANGES}"""

DEDUPLICATED_QUARANTINE = f"""
SELECT {LEDGER_COLUMNS}, rejection_reason, count(*) AS copies,
       min(quarantined_at) AS first_quarantined_at, max(quarantined_at) AS last_quarantined_at
FROM quarantine_log GROUP BY ALL"""

_REPAIRED = f"""(
    SELECT {LEDGER_COLUMNS}
    FROM (SELECT * REPLACE (upper(trim(status, ' ')) AS status) FROM quarantine_log)
    WHERE rejection_reason = 'INVALID_STATUS' AND transaction_id IS NOT NULL AND amount > 0
      AND status IN ('SETTLED', 'PENDING', 'REFUNDED')
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY source_ts_ms DESC, ingested_at DESC, merchant_id DESC, amount DESC, currency DESC,
                 status DESC, created_at DESC, updated_at DESC, cdc_operation DESC, is_deleted DESC) = 1)"""

LEDGER_AFTER_REPLAY = (
    f"SELECT {LEDGER_COLUMNS}, written AS replayed FROM {merged_ledger_sql(_REPAIRED)}"
)

BLOCKED_ROWS = f"""
SELECT transaction_id, l.merchant_id, l.amount, l.currency, l.status,
       count(*) OVER (PARTITION BY transaction_id) AS newer_rejects,
       r.source_ts_ms AS last_reject_ts_ms, r.rejection_reason AS last_reason, r.is_deleted AS delete_missed
FROM {live_rows_sql(MERGE_RESULT)} l JOIN {REJECTED_ROWS} r USING (transaction_id)
WHERE r.source_ts_ms > l.source_ts_ms
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY r.source_ts_ms DESC, source_offset DESC, source_partition DESC) = 1"""

SOURCE_MISMATCHES = f"""
WITH pairs AS (
    SELECT transaction_id, s.amount AS source_amount, l.amount AS ledger_amount,
           concat_ws(',', CASE WHEN s.merchant_id IS DISTINCT FROM l.merchant_id THEN 'merchant_id' END,
                          CASE WHEN round(s.amount, 2) IS DISTINCT FROM l.amount THEN 'amount' END,
                          CASE WHEN s.currency IS DISTINCT FROM l.currency THEN 'currency' END,
                          CASE WHEN s.status IS DISTINCT FROM l.status THEN 'status' END,
                          CASE WHEN s.created_at IS DISTINCT FROM l.created_at THEN 'created_at' END) AS fields,
           CASE WHEN l.transaction_id IS NULL THEN 'MISSING_IN_LEDGER'
                WHEN s.transaction_id IS NULL THEN 'EXTRA_IN_LEDGER'
                WHEN fields != '' THEN 'MISMATCH' END AS finding
    FROM txn_export_old s FULL JOIN {LIVE_LEDGER_ROWS} l USING (transaction_id)
)
SELECT transaction_id, finding, CASE WHEN finding = 'MISMATCH' THEN fields END AS differing_fields,
       source_amount, ledger_amount,
       EXISTS (FROM quarantine_log q WHERE q.transaction_id = pairs.transaction_id) AS was_quarantined
FROM pairs WHERE finding IS NOT NULL"""

# Excludes the run timestamp.
REJECTED_CHANGES = f"SELECT source_partition, source_offset, {LEDGER_COLUMNS}, rejection_reason FROM {REJECTED_ROWS}"

QUARANTINE_STATUSES = f"""
WITH rejects AS (
    SELECT {LEDGER_COLUMNS}, rejection_reason, min(quarantined_at) AS quarantined_at FROM quarantine_log GROUP BY ALL)
SELECT rejection_reason,
       CASE WHEN q.transaction_id IS NULL THEN 'UNIDENTIFIED' WHEN l.transaction_id IS NULL THEN 'NEVER_LOADED'
            WHEN l.source_ts_ms >= q.source_ts_ms THEN 'SUPERSEDED' ELSE 'OUTSTANDING' END AS standing,
       count(DISTINCT q.transaction_id) AS transactions, count(*) AS rejected_changes,
       min(quarantined_at) AS first_quarantined_at
FROM rejects q LEFT JOIN silver_ledger l ON q.transaction_id = l.transaction_id GROUP BY 1, 2"""

_VALID_EXPORT = """(
    SELECT * REPLACE (round(amount, 2)::DECIMAL(18,2) AS amount) FROM txn_export_old
    WHERE round(amount, 2) > 0 AND status IN ('SETTLED', 'PENDING', 'REFUNDED'))"""


def _aggregate_by_day(relation: str) -> str:
    return f"""(
    SELECT {utc_date("created_at")} AS day, currency, count(*) AS row_count, sum(amount) AS total,
           list((transaction_id, merchant_id, amount, status, created_at) ORDER BY transaction_id) AS listed
    FROM {relation} GROUP BY 1, 2)"""


DAILY_RECONCILIATION = f"""
SELECT coalesce(s.day, l.day) AS transaction_date, coalesce(s.currency, l.currency) AS currency,
       coalesce(s.row_count, 0) AS source_rows, coalesce(l.row_count, 0) AS ledger_rows,
       coalesce(s.total, 0)::DECIMAL(28,2) AS source_amount, coalesce(l.total, 0)::DECIMAL(28,2) AS ledger_amount,
       s.listed IS NOT DISTINCT FROM l.listed AS agrees
FROM {_aggregate_by_day(_VALID_EXPORT)} s FULL JOIN {_aggregate_by_day(LIVE_LEDGER_ROWS)} l
  ON s.day IS NOT DISTINCT FROM l.day AND s.currency IS NOT DISTINCT FROM l.currency"""

REPAIRED_LEDGER = f"""
WITH differing AS (
    SELECT *, 'r' AS cdc_operation
    FROM (SELECT {TRANSACTION_COLUMNS} FROM {_VALID_EXPORT} EXCEPT SELECT {TRANSACTION_COLUMNS} FROM {LIVE_LEDGER_ROWS})
    UNION ALL SELECT {TRANSACTION_COLUMNS}, 'd' FROM {LIVE_LEDGER_ROWS} ANTI JOIN txn_export_old USING (transaction_id)
), written AS (
    SELECT *, 1775001600000 AS source_ts_ms, cdc_operation = 'd' AS is_deleted,
           TIMESTAMPTZ '2026-04-01 00:00:00+00' AS ingested_at
    FROM differing ANTI JOIN (FROM silver_ledger WHERE source_ts_ms > 1775001600000) USING (transaction_id)
)
SELECT *, true AS repaired FROM written
UNION ALL SELECT {LEDGER_COLUMNS}, false FROM silver_ledger ANTI JOIN written USING (transaction_id)"""
