"""DuckDB reference SQL for the CDC feed queries."""

from changeledger.plans.common_sql import (
    DECODED_MESSAGES,
    LANDED_MESSAGES,
    TRANSACTION_COLUMNS,
    image_field,
    json_integer,
    json_number,
)

AFTER_IMAGE_FIELDS = """
SELECT source_partition, source_offset, cdc_operation, after_image.transaction_id AS transaction_id,
       after_image.amount AS amount, after_image.status AS status, ingest_date
FROM bronze_changes"""

REPARSED_LOG = f"""
WITH documents AS (
    SELECT *, CAST(CASE WHEN json_valid(raw_json) THEN raw_json END AS JSON) AS doc FROM bronze_changes
), bodies AS (
    SELECT source_partition, source_offset, {image_field("transaction_id")} AS stored_id,
           CASE WHEN json_type(doc->'payload') = 'OBJECT' THEN 'WRAPPED'
                WHEN 'OBJECT' IN (json_type(doc->'before'), json_type(doc->'after')) THEN 'BARE'
                ELSE 'UNREADABLE' END AS envelope,
           CASE envelope WHEN 'WRAPPED' THEN (doc->'payload') WHEN 'BARE' THEN doc END AS body
    FROM documents
)
SELECT source_partition, source_offset, envelope, (body->>'op') AS cdc_operation,
       {json_integer("(body->'ts_ms')")} AS source_ts_ms,
       coalesce(body->>'$.after.transaction_id', body->>'$.before.transaction_id') AS transaction_id,
       coalesce({json_number("(body->'$.after.amount')")}, {json_number("(body->'$.before.amount')")}) AS amount,
       coalesce(body->>'$.after.status', body->>'$.before.status') AS status,
       coalesce(body->>'$.after.channel', body->>'$.before.channel') AS channel,
       coalesce(body->>'$.after.memo', body->>'$.before.memo') AS memo,
       transaction_id IS NOT NULL AND stored_id IS NULL AS recovered
FROM bodies"""

EXPORT_DIFFERENCES = f"""
WITH older AS (SELECT transaction_id, struct_pack({TRANSACTION_COLUMNS}) AS before_image FROM txn_export_old),
     newer AS (SELECT transaction_id, struct_pack({TRANSACTION_COLUMNS}) AS after_image FROM txn_export_new)
SELECT transaction_id,
       CASE WHEN before_image IS NULL THEN 'c' WHEN after_image IS NULL THEN 'd' ELSE 'u' END AS cdc_operation,
       1777593600000 AS source_ts_ms, before_image, after_image
FROM older FULL JOIN newer USING (transaction_id)
WHERE before_image IS DISTINCT FROM after_image"""

SNAPSHOT_EVENTS = f"""
SELECT topic, row_id, 'r' AS cdc_operation, 1777593600000 AS source_ts_ms,
       merchant_image, account_image, transaction_image
FROM (
    SELECT 'pay.public.merchants' AS topic, merchant_id AS row_id,
           struct_pack(merchant_id, name, fee_percentage, status, created_at, updated_at) AS merchant_image
    FROM merchants
    UNION ALL BY NAME
    SELECT 'pay.public.accounts' AS topic, account_id AS row_id,
           struct_pack(account_id, merchant_id, currency, created_at) AS account_image
    FROM accounts
    UNION ALL BY NAME
    SELECT 'pay.public.transactions' AS topic, transaction_id AS row_id,
           struct_pack({TRANSACTION_COLUMNS}) AS transaction_image
    FROM txn_export_new)"""

ROUTED_MESSAGES = f"""
SELECT split_part(topic, '.', 3) AS table_name, source_partition, source_offset, kafka_key, raw_json, broker_ts
FROM {DECODED_MESSAGES}
WHERE topic IN ('pay.public.merchants', 'pay.public.accounts', 'pay.public.transactions')
  AND raw_json IS NOT NULL"""

# Excludes the two ingestion time columns.
PARSED_MESSAGES = f"""
SELECT source_partition, source_offset, kafka_key, cdc_operation, source_ts_ms, before_image, after_image, raw_json
FROM {LANDED_MESSAGES}"""

# Excludes partition and offset, because deduplication may keep any of the duplicates.
DISTINCT_MESSAGES = f"SELECT DISTINCT topic, kafka_key, raw_json FROM {DECODED_MESSAGES} WHERE raw_json IS NOT NULL"
