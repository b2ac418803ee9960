"""DuckDB reference SQL for the merchant and account queries."""

from changeledger.plans.common_sql import (
    DECODED_MESSAGES,
    NEWEST_FIRST,
    VALID_CHANGES,
    instant,
    json_integer,
    version_history_sql,
)


def _image_field(name: str) -> str:
    return f"coalesce(payload->>'$.after.{name}', payload->>'$.before.{name}')"


def _table_changes_sql(table: str, key: str, columns: str) -> str:
    return f"""(
    SELECT {_image_field(key)} AS {key}, {columns}, (payload->>'op') IS NOT DISTINCT FROM 'd' AS is_deleted,
           {json_integer("(payload->'ts_ms')")} AS source_ts_ms, source_offset, source_partition
    FROM {DECODED_MESSAGES}
    WHERE topic = 'pay.public.{table}' AND {key} IS NOT NULL AND source_ts_ms IS NOT NULL)"""


_MERCHANT_CHANGES = _table_changes_sql(
    "merchants",
    "merchant_id",
    f"""{_image_field("name")} AS name, TRY_CAST({_image_field("fee_percentage")} AS DECIMAL(5,4)) AS fee_percentage,
        {_image_field("status")} AS status, {instant(_image_field("created_at"))} AS created_at,
        {instant(_image_field("updated_at"))} AS updated_at""",
)
_ACCOUNT_CHANGES = _table_changes_sql(
    "accounts",
    "account_id",
    f"{_image_field('merchant_id')} AS merchant_id, {_image_field('currency')} AS currency",
)

CURRENT_MERCHANTS = f"""
WITH newest AS (
    SELECT * EXCLUDE (source_offset, source_partition) FROM {_MERCHANT_CHANGES}
    QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY {NEWEST_FIRST}) = 1
), applied AS (
    SELECT c.* FROM newest c LEFT JOIN merchants m USING (merchant_id)
    WHERE m.merchant_id IS NULL OR c.source_ts_ms >= epoch_us(m.updated_at) // 1000
)
SELECT * FROM applied
UNION ALL SELECT *, false, NULL FROM merchants ANTI JOIN applied USING (merchant_id)"""

ACCOUNT_DIRECTORY = f"""
WITH deciding AS (
    SELECT * FROM {_ACCOUNT_CHANGES} WHERE source_ts_ms >= 1777593600000
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY {NEWEST_FIRST}) = 1
), surviving AS (
    SELECT account_id, merchant_id, currency FROM deciding WHERE NOT is_deleted
    UNION ALL SELECT account_id, merchant_id, currency FROM accounts ANTI JOIN deciding USING (account_id)
)
SELECT a.*, m.name AS merchant_name, m.status AS merchant_status
FROM surviving a LEFT JOIN ({CURRENT_MERCHANTS}) m ON a.merchant_id = m.merchant_id AND NOT m.is_deleted"""

MERCHANT_VERSIONS = f"""
SELECT * EXCLUDE (valid_from_ms, valid_to_ms),
       timezone('UTC', epoch_ms(valid_from_ms)) AS valid_from, timezone('UTC', epoch_ms(valid_to_ms)) AS valid_to
FROM {version_history_sql(_MERCHANT_CHANGES, "merchant_id", "name, fee_percentage, status, is_deleted")}"""

ENRICHED_CHANGES = f"""
SELECT source_partition, source_offset, transaction_id, merchant_id, amount, currency, c.status, is_deleted,
       m.name AS merchant_name, m.status AS merchant_status, fee_percentage,
       EXISTS (FROM accounts a WHERE a.merchant_id = c.merchant_id AND a.currency = c.currency) AS has_account
FROM {VALID_CHANGES} c LEFT JOIN merchants m USING (merchant_id)"""
