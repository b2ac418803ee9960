"""DuckDB reference SQL for the expected results of the monitoring queries."""

from changeledger.plans.common_sql import (
    DECODED_MESSAGES,
    LANDED_MESSAGES,
    NEWEST_FIRST,
    OLDEST_FIRST,
    TRANSACTION_COLUMNS,
    VALID_CHANGES,
    image_field,
    json_integer,
    validate_changes_sql,
    utc_date,
)

PARTITION_FRESHNESS = f"""
SELECT topic, source_partition, count(*) AS messages, max(source_offset) AS last_offset,
       max(broker_ts) AS last_broker_ts, max({json_integer("(payload->'ts_ms')")}) AS newest_change_ms,
       floor((epoch_us(TIMESTAMPTZ '2026-05-15 00:00:00+00') - epoch_us(last_broker_ts)) / 1e6)::BIGINT
           AS lag_seconds,
       lag_seconds > 600 AS is_stale
FROM {DECODED_MESSAGES} GROUP BY 1, 2"""

DELIVERY_LATENCY = f"""
WITH stamps AS (
    SELECT topic, broker_ts, {json_integer("(payload->'$.source.ts_ms')")} AS committed_ms,
           {json_integer("(payload->'ts_ms')")} AS captured_ms
    FROM {DECODED_MESSAGES}
), legs AS (
    SELECT topic, broker_ts, 'CAPTURE' AS leg, captured_ms - committed_ms AS ms FROM stamps
    UNION ALL SELECT topic, broker_ts, 'DELIVERY', epoch_us(broker_ts) // 1000 - captured_ms FROM stamps
)
SELECT topic, {utc_date("broker_ts")} AS broker_date, leg, count(*) AS messages,
       list(ms ORDER BY ms)[(count(*) * 50 + 99) // 100] AS median_ms,
       list(ms ORDER BY ms)[(count(*) * 99 + 99) // 100] AS p99_ms, max(ms) AS max_ms
FROM legs WHERE ms IS NOT NULL GROUP BY 1, 2, 3"""

MULTI_PARTITION_KEYS = """
SELECT topic, decode(message_key) AS message_key, count(DISTINCT source_partition) AS partitions,
       count(*) AS messages, min(broker_ts) AS first_broker_ts, max(broker_ts) AS last_broker_ts
FROM cdc_messages WHERE message_key IS NOT NULL GROUP BY 1, 2 HAVING min(source_partition) < max(source_partition)"""

MISSING_OFFSETS = """
SELECT topic, source_partition,
       lag(source_offset) OVER (PARTITION BY topic, source_partition ORDER BY source_offset) + 1
           AS first_missing,
       source_offset - 1 AS last_missing, source_offset - first_missing AS missing_count
FROM (SELECT topic, source_partition, source_offset FROM cdc_messages
      UNION SELECT 'pay.public.transactions', source_partition, source_offset FROM bronze_changes)
QUALIFY missing_count > 0"""

_TIMESTAMPED_CHANGES = f"""(
    SELECT *, {image_field("transaction_id")} AS transaction_id FROM bronze_changes
    WHERE source_ts_ms IS NOT NULL)"""

CONTINUITY_BREAKS = f"""
WITH once AS (
    SELECT * FROM {_TIMESTAMPED_CHANGES} WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY source_ts_ms, cdc_operation, before_image, after_image ORDER BY {OLDEST_FIRST}) = 1
), chained AS (
    SELECT *, lag(source_ts_ms) OVER timeline AS previous_ts_ms, lag(after_image) OVER timeline AS earlier
    FROM once WINDOW timeline AS (PARTITION BY transaction_id ORDER BY {OLDEST_FIRST})
)
SELECT source_partition, source_offset, transaction_id, cdc_operation, source_ts_ms, previous_ts_ms,
       CASE WHEN cdc_operation = 'c' AND earlier IS NOT NULL THEN 'CREATE_OVER_LIVE'
            WHEN cdc_operation IN ('u', 'd') AND earlier IS NULL THEN 'CHANGE_AFTER_DELETE'
            WHEN cdc_operation IN ('u', 'd') AND (
                earlier.merchant_id IS DISTINCT FROM before_image.merchant_id
                OR earlier.amount IS DISTINCT FROM before_image.amount
                OR earlier.currency IS DISTINCT FROM before_image.currency
                OR earlier.status IS DISTINCT FROM before_image.status) THEN 'IMAGE_MISMATCH'
       END AS break_kind
FROM chained WHERE previous_ts_ms IS NOT NULL AND break_kind IS NOT NULL"""

DAILY_LATENESS = f"""
WITH timed AS {_TIMESTAMPED_CHANGES}, lags AS (
    SELECT ingest_date, epoch_us(ingested_at) // 1000 - source_ts_ms AS ms,
           EXISTS (FROM timed o WHERE o.transaction_id = c.transaction_id AND o.ingested_at < c.ingested_at
                                  AND o.source_ts_ms > c.source_ts_ms) AS overtaken
    FROM timed c
)
SELECT ingest_date, count(*) AS changes, count(*) FILTER (ms > 600000) AS late_changes,
       count(*) FILTER (overtaken) AS out_of_order,
       list(ms ORDER BY ms)[(count(*) * 50 + 99) // 100] AS median_lag_ms,
       list(ms ORDER BY ms)[(count(*) * 99 + 99) // 100] AS p99_lag_ms, max(ms) AS max_lag_ms
FROM lags GROUP BY 1"""

SCHEMA_DRIFT = f"""
WITH images AS (
    SELECT *, json_extract(CASE WHEN json_valid(raw_json) THEN raw_json END, '$.payload.after') AS image
    FROM bronze_changes
), members AS (
    SELECT ingest_date, member.key AS field_name,
           CASE WHEN member.type = 'VARCHAR' THEN 'string'
                WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(member.type) END AS json_type
    FROM (FROM images WHERE json_type(image) = 'OBJECT'), json_each(image) AS member
    QUALIFY member.id = max(member.id) OVER (PARTITION BY source_partition, source_offset, member.key)
)
SELECT field_name, json_type, count(*) AS messages, min(ingest_date) AS first_seen,
       max(ingest_date) AS last_seen,
       CASE WHEN field_name NOT IN {tuple(TRANSACTION_COLUMNS.split(", "))} THEN 'NEW_FIELD'
            WHEN json_type IN ('null', CASE field_name WHEN 'amount' THEN 'number' ELSE 'string' END)
                THEN 'EXPECTED'
            ELSE 'WRONG_TYPE' END AS verdict
FROM members GROUP BY 1, 2"""

REJECT_RATES = f"""
SELECT timezone('UTC', time_bucket(INTERVAL 10 MINUTE, timezone('UTC', broker_ts))) AS window_start,
       count(*) AS messages, count(*) FILTER (rejection_reason = 'NULL_TRANSACTION_ID') AS null_id_count,
       count(*) FILTER (rejection_reason = 'INVALID_AMOUNT') AS invalid_amount_count,
       count(*) FILTER (rejection_reason = 'INVALID_STATUS') AS invalid_status_count,
       count(rejection_reason) / count(*) AS reject_rate
FROM {validate_changes_sql(LANDED_MESSAGES)} GROUP BY 1"""

PAYMENTS_PER_SLIDING_HOUR = f"""
WITH creates AS (
    SELECT DISTINCT transaction_id, source_ts_ms, merchant_id, currency, amount FROM {VALID_CHANGES}
    WHERE cdc_operation = 'c' AND source_ts_ms IS NOT NULL
), windowed AS (
    SELECT *, (floor(source_ts_ms / 900000)::BIGINT - unnest([0, 1, 2, 3])) * 900000 AS start_ms FROM creates
)
SELECT merchant_id, currency, timezone('UTC', epoch_ms(start_ms)) AS window_start, count(*) AS payments,
       sum(amount)::DECIMAL(28,2) AS total_amount, max(amount) AS max_amount
FROM windowed GROUP BY 1, 2, 3"""

OVERDUE_TRANSACTIONS = f"""
WITH kept AS (SELECT * FROM {VALID_CHANGES} WHERE source_ts_ms IS NOT NULL),
starts AS (
    SELECT transaction_id, min(source_ts_ms) AS pending_since_ms FROM kept
    WHERE status = 'PENDING' AND NOT is_deleted GROUP BY 1
), waits AS (
    SELECT *, (SELECT min(source_ts_ms) FROM kept k
               WHERE k.transaction_id = starts.transaction_id AND source_ts_ms >= pending_since_ms
                 AND (is_deleted OR status IN ('SETTLED', 'REFUNDED'))) AS resolved_ms,
           (SELECT max(source_ts_ms) FROM kept) AS clock_ms
    FROM starts
)
SELECT * EXCLUDE (clock_ms), coalesce(resolved_ms, clock_ms) - pending_since_ms AS waited_ms
FROM waits WHERE waited_ms > 86400000"""

SETTLEMENT_REFUND_PAIRS = f"""
WITH moves AS (
    SELECT * FROM {VALID_CHANGES} WHERE cdc_operation IN ('c', 'u') AND status IS DISTINCT FROM before_image.status)
SELECT transaction_id, s.source_ts_ms AS settled_ms, r.source_ts_ms AS refunded_ms,
       max(s.amount) AS settled_amount, max(r.amount) AS refunded_amount
FROM moves s JOIN moves r USING (transaction_id)
WHERE s.status = 'SETTLED' AND r.status = 'REFUNDED'
  AND r.source_ts_ms - s.source_ts_ms BETWEEN 0 AND 604800000
GROUP BY 1, 2, 3"""

DAILY_REDELIVERIES = f"""
WITH changes AS (
    SELECT topic, count(*) AS copies, min(broker_ts) AS first_at, max(broker_ts) AS last_at
    FROM cdc_messages WHERE message_value IS NOT NULL GROUP BY topic, message_key, message_value)
SELECT topic, {utc_date("first_at")} AS broker_date, count(*) AS changes,
       count(*) FILTER (copies > 1) AS redelivered_changes, sum(copies - 1)::BIGINT AS extra_copies,
       max(epoch_us(last_at) // 1000 - epoch_us(first_at) // 1000) AS longest_gap_ms
FROM changes GROUP BY 1, 2"""

_LSN = json_integer(
    "json_extract(CASE WHEN json_valid(raw_json) THEN raw_json END, '$.payload.source.lsn')"
)

ORDER_CONFLICTS = f"""
WITH changes AS (SELECT *, {_LSN} AS lsn FROM {VALID_CHANGES}),
     k AS (FROM changes QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY {NEWEST_FIRST}) = 1),
     c AS (FROM changes
           QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY lsn DESC NULLS LAST, {NEWEST_FIRST}) = 1)
SELECT transaction_id, k.lsn AS kept_lsn, k.source_ts_ms AS kept_ts_ms,
       c.lsn AS committed_lsn, c.source_ts_ms AS committed_ts_ms,
       concat_ws(',', CASE WHEN k.merchant_id IS DISTINCT FROM c.merchant_id THEN 'merchant_id' END,
                      CASE WHEN k.amount IS DISTINCT FROM c.amount THEN 'amount' END,
                      CASE WHEN k.currency IS DISTINCT FROM c.currency THEN 'currency' END,
                      CASE WHEN k.status IS DISTINCT FROM c.status THEN 'status' END,
                      CASE WHEN k.is_deleted != c.is_deleted THEN 'is_deleted' END) AS differing_fields
FROM k JOIN c USING (transaction_id) WHERE k.lsn < c.lsn AND differing_fields != ''"""
