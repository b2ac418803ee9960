"""DuckDB reference SQL for the expected results of the audit-trail queries."""

from changeledger.plans.common_sql import (
    OLDEST_FIRST,
    VALID_CHANGES,
    image_field,
    json_integer,
    version_history_sql,
)

_TRACKED = "merchant_id, amount, currency, status, is_deleted"

TRANSACTION_VERSIONS = (
    f"SELECT * FROM {version_history_sql(VALID_CHANGES, 'transaction_id', _TRACKED)}"
)


def _fields_as_text(image: str) -> str:
    amount = f"TRY_CAST({image}.amount::VARCHAR AS DECIMAL(18,4))::VARCHAR"
    return f"[{image}.merchant_id, {amount}, {image}.currency, {image}.status, {image}.created_at]"


CHANGED_FIELDS = f"""
SELECT * FROM (
    SELECT source_partition, source_offset,
           unnest(['merchant_id', 'amount', 'currency', 'status', 'created_at']) AS field_name,
           {image_field("transaction_id")} AS transaction_id, source_ts_ms,
           unnest({_fields_as_text("before_image")}) AS old_value, unnest({_fields_as_text("after_image")}) AS new_value
    FROM bronze_changes WHERE cdc_operation = 'u' AND before_image IS NOT NULL AND after_image IS NOT NULL)
WHERE old_value IS DISTINCT FROM new_value"""

TRANSITION_TIMES = f"""
WITH states AS (
    SELECT *, CASE WHEN is_deleted THEN 'DELETED' ELSE status END AS state FROM {VALID_CHANGES}
    WHERE state IS NOT NULL AND source_ts_ms IS NOT NULL
), entered AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY transaction_id ORDER BY {OLDEST_FIRST})
), moves AS (
    SELECT merchant_id, lag(state) OVER timeline AS from_state, state AS to_state,
           source_ts_ms - lag(source_ts_ms) OVER timeline AS ms
    FROM entered WINDOW timeline AS (PARTITION BY transaction_id ORDER BY {OLDEST_FIRST})
)
SELECT merchant_id, from_state, to_state, count(*) AS transitions,
       list(ms ORDER BY ms)[(count(*) * 50 + 99) // 100] AS median_ms,
       list(ms ORDER BY ms)[(count(*) * 95 + 99) // 100] AS p95_ms, max(ms) AS max_ms
FROM moves WHERE from_state IS NOT NULL GROUP BY 1, 2, 3"""

CURRENT_IDS = f"""
WITH RECURSIVE positioned AS (
    SELECT *, json_extract(CASE WHEN json_valid(raw_json) THEN raw_json END, '$.payload.source.lsn') AS found
    FROM bronze_changes
), ends AS (
    SELECT {json_integer("found")} AS lsn,
           CASE WHEN cdc_operation = 'd' THEN before_image.transaction_id END AS old_id,
           CASE WHEN cdc_operation = 'c' THEN after_image.transaction_id END AS new_id
    FROM positioned
), links AS (
    SELECT old_id, arg_max(new_id, lsn) AS new_id
    FROM (SELECT lsn, min(old_id) AS old_id, min(new_id) AS new_id FROM ends WHERE lsn IS NOT NULL
          GROUP BY 1 HAVING count(DISTINCT old_id) = 1 AND count(DISTINCT new_id) = 1)
    WHERE old_id != new_id GROUP BY 1
), walks AS (
    SELECT old_id AS origin, new_id AS reached, [old_id] AS visited FROM links
    UNION ALL
    SELECT origin, new_id, list_append(visited, reached)
    FROM walks JOIN links ON reached = old_id WHERE NOT list_contains(visited, reached)
)
SELECT old_id AS transaction_id, new_id AS next_id, reached AS current_id, len(visited)::INTEGER AS hops
FROM links LEFT JOIN (FROM walks WHERE reached NOT IN (SELECT old_id FROM links)) ON origin = old_id"""
