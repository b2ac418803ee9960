"""DuckDB reference SQL for the expected results of the ledger queries."""

from changeledger.plans.common_sql import (
    TAGGED_CHANGES,
    LATEST_CHANGES,
    LEDGER_COLUMNS,
    LIVE_LEDGER_ROWS,
    MERGE_RESULT,
    TRANSACTION_COLUMNS,
    VALID_CHANGES,
    latest,
    live_rows_sql,
    merged_ledger_sql,
)

NEWEST_VALID_CHANGES = f"SELECT * FROM {LATEST_CHANGES}"

MERGED_LEDGER = f"SELECT {LEDGER_COLUMNS} FROM {MERGE_RESULT}"

WHOLE_LEDGER = f"SELECT {LEDGER_COLUMNS} FROM silver_ledger"

_CHANGES_AS_OF_AUDIT = "(SELECT * FROM bronze_changes WHERE ingested_at <= TIMESTAMPTZ '2026-04-15 00:00:00+00')"

LEDGER_AS_OF_AUDIT = f"SELECT {LEDGER_COLUMNS} FROM {live_rows_sql(merged_ledger_sql(latest(_CHANGES_AS_OF_AUDIT)))}"

DAILY_RUN_COUNTS = f"""
WITH RECURSIVE offers AS (
    SELECT transaction_id, ingest_date, max(source_ts_ms) AS ms,
           row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_date) AS step
    FROM {VALID_CHANGES} GROUP BY 1, 2
), steps AS (
    SELECT transaction_id, ingest_date, step,
           CASE WHEN l.transaction_id IS NULL THEN 'insert'
                WHEN ms >= l.source_ts_ms THEN 'update' ELSE 'ignore' END AS outcome,
           CASE WHEN outcome = 'ignore' THEN l.source_ts_ms ELSE ms END AS held_ms
    FROM offers LEFT JOIN silver_ledger l USING (transaction_id) WHERE step = 1
    UNION ALL
    SELECT o.transaction_id, o.ingest_date, o.step,
           CASE WHEN o.ms >= s.held_ms THEN 'update' ELSE 'ignore' END,
           CASE WHEN o.ms >= s.held_ms THEN o.ms ELSE s.held_ms END
    FROM steps s JOIN offers o ON o.transaction_id = s.transaction_id AND o.step = s.step + 1
), inputs AS (
    SELECT ingest_date, count(*) AS input_rows, count(rejection_reason) AS rejected_rows
    FROM {TAGGED_CHANGES} GROUP BY 1
), runs AS (
    SELECT ingest_date, input_rows, rejected_rows, count(outcome) AS source_rows,
           count(*) FILTER (outcome = 'insert') AS rows_inserted,
           count(*) FILTER (outcome = 'update') AS rows_updated,
           count(*) FILTER (outcome = 'ignore') AS rows_ignored
    FROM inputs LEFT JOIN steps USING (ingest_date) GROUP BY ALL
)
SELECT ingest_date, (row_number() OVER days)::INTEGER AS run_number, * EXCLUDE (ingest_date),
       ((SELECT count(*) FROM silver_ledger) + sum(rows_inserted) OVER days)::BIGINT AS ledger_rows
FROM runs WINDOW days AS (ORDER BY ingest_date)"""

NET_ROW_CHANGES = f"""
WITH earlier AS (SELECT {TRANSACTION_COLUMNS} FROM {LIVE_LEDGER_ROWS}),
     later AS (SELECT {TRANSACTION_COLUMNS} FROM {live_rows_sql(MERGE_RESULT)})
SELECT CASE WHEN transaction_id IN (SELECT transaction_id FROM later) THEN 'update_preimage'
            ELSE 'delete' END AS change_type, *
FROM (FROM earlier EXCEPT FROM later)
UNION ALL
SELECT CASE WHEN transaction_id IN (SELECT transaction_id FROM earlier) THEN 'update_postimage'
            ELSE 'insert' END, *
FROM (FROM later EXCEPT FROM earlier)"""

LEDGER_AND_ARCHIVE = f"""
SELECT {LEDGER_COLUMNS},
       CASE WHEN NOT written AND is_deleted AND source_ts_ms < 1774396800000 THEN 'archive'
            ELSE 'ledger' END AS stored_in
FROM {MERGE_RESULT}"""

WRITE_CHECK_OUTCOMES = f"""
WITH candidates AS (
    SELECT 'ungated' AS candidate, count(*) AS n, count(*) FILTER ((amount > 0) IS NOT TRUE) AS bad_amounts,
           count(*) - count(transaction_id) AS bad_ids
    FROM {TAGGED_CHANGES}
    UNION ALL
    SELECT 'gated', count(*), count(*) FILTER ((amount > 0) IS NOT TRUE), count(*) - count(transaction_id)
    FROM {LATEST_CHANGES}
)
SELECT candidate, unnest(['valid_amount', 'valid_transaction_id']) AS check_name, n AS rows_checked,
       unnest([bad_amounts, bad_ids]) AS violations, bad_amounts + bad_ids = 0 AS write_accepted,
       CASE WHEN bad_amounts + bad_ids = 0 THEN n ELSE 0 END AS rows_stored
FROM candidates"""
