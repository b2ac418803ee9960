"""DuckDB SQL equivalents of the table maintenance queries."""

from changeledger.plans.common_sql import utc_date

LATEST_COMMITS = r"""
SELECT table_version, committed_at, operation, operation_metrics,
       TRY_CAST(regexp_extract(metrics->>'numTargetRowsInserted', '^[+-]?\d+$') AS BIGINT) AS rows_inserted,
       TRY_CAST(regexp_extract(metrics->>'numTargetRowsUpdated', '^[+-]?\d+$') AS BIGINT) AS rows_updated
FROM (SELECT *, CASE WHEN json_valid(operation_metrics) THEN operation_metrics END AS metrics
      FROM ledger_commits)
ORDER BY table_version DESC LIMIT 5"""

_IS_VISIBLE_FILE = (
    "NOT contains('/' || file_path, '/_') AND NOT contains('/' || file_path, '/.')"
)

UNREFERENCED_LEDGER_FILES = f"""
WITH mentions AS (
    SELECT unnest(added_files || removed_files) AS file_path, table_version, committed_at, added_files
    FROM ledger_commits
), last_mentions AS (
    SELECT * FROM mentions QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY table_version DESC) = 1
)
SELECT file_path, size_bytes, CASE WHEN table_version IS NULL THEN 'ORPHAN' ELSE 'REMOVED' END AS reason,
       coalesce(committed_at, modified_at) AS unused_since
FROM storage_files LEFT JOIN last_mentions USING (file_path)
WHERE starts_with(file_path, 'silver/transactions/') AND {_IS_VISIBLE_FILE}
  AND list_contains(added_files, file_path) IS NOT TRUE
  AND unused_since < TIMESTAMPTZ '2026-04-01 00:00:00+00'"""

SMALL_FILES_BY_FOLDER = f"""
SELECT coalesce(array_to_string(string_split(file_path, '/')[:-2], '/'), '') AS folder,
       count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes,
       count(*) FILTER (size_bytes < 134217728) AS small_files,
       coalesce(sum(size_bytes) FILTER (size_bytes < 134217728), 0)::BIGINT AS small_bytes,
       file_count - small_files + (small_bytes + 134217727) // 134217728 AS files_after
FROM storage_files WHERE ends_with(file_path, '.parquet') AND {_IS_VISIBLE_FILE} GROUP BY 1"""

ACTIVE_FILES_BY_DAY = f"""
WITH mentions AS (
    SELECT unnest(added_files || removed_files) AS file_path, {utc_date("committed_at")} AS day, *
    FROM ledger_commits
), states AS (
    SELECT commit_date, file_path,
           arg_max(list_contains(added_files, file_path), (day, table_version)) AS at_end,
           arg_max(list_contains(added_files, file_path), (day, table_version)) FILTER (day < commit_date) AS at_start
    FROM (SELECT DISTINCT day AS commit_date FROM mentions) JOIN mentions ON day <= commit_date GROUP BY 1, 2
)
SELECT commit_date, count(*) FILTER (at_end AND at_start IS NOT TRUE) AS files_added,
       count(*) FILTER (at_start AND NOT at_end) AS files_removed, count(*) FILTER (at_end) AS files_in_use
FROM states GROUP BY 1"""
