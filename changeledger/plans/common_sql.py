"""DuckDB SQL expressions and subqueries shared by the reference queries."""

TRANSACTION_COLUMNS = (
    "transaction_id, merchant_id, amount, currency, status, created_at, updated_at"
)
LEDGER_COLUMNS = (
    f"{TRANSACTION_COLUMNS}, cdc_operation, source_ts_ms, is_deleted, ingested_at"
)
OLDEST_FIRST = "source_ts_ms NULLS FIRST, source_offset, source_partition"
NEWEST_FIRST = "source_ts_ms DESC NULLS LAST, source_offset DESC, source_partition DESC"


def utc_date(timestamp: str) -> str:
    return f"CAST(timezone('UTC', {timestamp}) AS DATE)"


def instant(expr: str) -> str:
    return rf"""CASE
        WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
            THEN TRY_CAST({expr} AS TIMESTAMPTZ)
        WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d([T ][\d:.]+)?')
            THEN timezone('UTC', TRY_CAST({expr} AS TIMESTAMP)) END"""


def image_field(name: str) -> str:
    return f"coalesce(after_image.{name}, before_image.{name})"


def json_integer(expr: str) -> str:
    return f"CASE WHEN json_type({expr}) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({expr} AS BIGINT) END"


def json_number(expr: str) -> str:
    return f"CASE WHEN json_type({expr}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST({expr} AS DOUBLE) END"


def _json_image(image: str) -> str:
    return f"""CASE WHEN json_type({image}) = 'OBJECT' THEN struct_pack(
        transaction_id := ({image}->>'transaction_id'), merchant_id := ({image}->>'merchant_id'),
        amount := {json_number(f"({image}->'amount')")},
        currency := ({image}->>'currency'), status := ({image}->>'status'),
        created_at := ({image}->>'created_at'), updated_at := ({image}->>'updated_at')) END"""


DECODED_MESSAGES = """(
    SELECT topic, source_partition, source_offset, broker_ts,
           decode(message_key) AS kafka_key, decode(message_value) AS raw_json,
           json_extract(CASE WHEN json_valid(raw_json) THEN raw_json END, '$.payload') AS payload
    FROM cdc_messages)"""


def raw_log_sql(payload_expr: str) -> str:
    """Return SQL that parses the transactions topic into raw log rows, reading the JSON from ``payload_expr``."""
    return f"""(
    SELECT source_offset, source_partition, kafka_key, (body->>'op') AS cdc_operation,
           {json_integer("(body->'ts_ms')")} AS source_ts_ms,
           {_json_image("(body->'before')")} AS before_image,
           {_json_image("(body->'after')")} AS after_image,
           raw_json, now() AS ingested_at, broker_ts
    FROM (SELECT *, {payload_expr} AS body FROM {DECODED_MESSAGES} WHERE topic = 'pay.public.transactions'))"""


def validate_changes_sql(log: str) -> str:
    return f"""(
    SELECT *, CASE WHEN transaction_id IS NULL THEN 'NULL_TRANSACTION_ID'
                   WHEN amount IS NULL OR amount <= 0 THEN 'INVALID_AMOUNT'
                   WHEN status NOT IN ('SETTLED', 'PENDING', 'REFUNDED') THEN 'INVALID_STATUS'
              END AS rejection_reason
    FROM (SELECT *, {image_field("transaction_id")} AS transaction_id,
                 {image_field("merchant_id")} AS merchant_id,
                 TRY_CAST(CAST({image_field("amount")} AS VARCHAR) AS DECIMAL(18,2)) AS amount,
                 {image_field("currency")} AS currency, {image_field("status")} AS status,
                 {instant(image_field("created_at"))} AS created_at,
                 {instant(image_field("updated_at"))} AS updated_at,
                 cdc_operation IS NOT DISTINCT FROM 'd' AS is_deleted
          FROM {log}))"""


def latest(log: str, order_by: str = NEWEST_FIRST) -> str:
    return f"""(
    SELECT {LEDGER_COLUMNS} FROM {validate_changes_sql(log)} WHERE rejection_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY {order_by}) = 1)"""


def accepted_changes_sql(changes: str) -> str:
    """Return SQL for the changes that a merge upserts into ``silver_ledger``. Expects one change per id."""
    return f"""(
    SELECT c.* FROM {changes} c LEFT JOIN silver_ledger l USING (transaction_id)
    WHERE l.transaction_id IS NULL OR c.source_ts_ms >= l.source_ts_ms)"""


def merged_ledger_sql(changes: str) -> str:
    """Return SQL for ``silver_ledger`` after the merge, with ``written`` set to true for upserted rows."""
    return f"""(
    WITH winners AS {accepted_changes_sql(changes)}
    SELECT {LEDGER_COLUMNS}, true AS written FROM winners
    UNION ALL
    SELECT {LEDGER_COLUMNS}, false FROM silver_ledger ANTI JOIN winners USING (transaction_id))"""


def live_rows_sql(ledger: str) -> str:
    return f"(SELECT * FROM {ledger} WHERE is_deleted IS NOT TRUE)"


def daily_summary_sql(ledger: str) -> str:
    return f"""(
    SELECT merchant_id, {utc_date("created_at")} AS transaction_date, currency,
           count(*) AS total_transactions,
           count(*) FILTER (status = 'SETTLED') AS settled_count,
           count(*) FILTER (status = 'REFUNDED') AS refunded_count,
           coalesce(sum(amount) FILTER (status = 'SETTLED'), 0)::DECIMAL(28,2) AS total_settled_volume,
           coalesce(sum(amount) FILTER (status = 'REFUNDED'), 0)::DECIMAL(28,2) AS total_refunded_volume,
           (total_settled_volume - total_refunded_volume)::DECIMAL(28,2) AS net_revenue
    FROM {live_rows_sql(ledger)} GROUP BY 1, 2, 3)"""


def version_history_sql(changes: str, key: str, tracked_columns: str) -> str:
    return f"""(
    WITH lasting AS (
        SELECT * FROM {changes} WHERE source_ts_ms IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {key}, source_ts_ms ORDER BY {NEWEST_FIRST}) = 1
    ), opening AS (
        SELECT * FROM lasting
        QUALIFY struct_pack({tracked_columns})
            IS DISTINCT FROM lag(struct_pack({tracked_columns})) OVER (PARTITION BY {key} ORDER BY source_ts_ms)
    )
    SELECT {key}, (row_number() OVER timeline)::INTEGER AS version_number, {tracked_columns},
           source_ts_ms AS valid_from_ms, lead(source_ts_ms) OVER timeline AS valid_to_ms
    FROM opening WINDOW timeline AS (PARTITION BY {key} ORDER BY source_ts_ms))"""


LANDED_MESSAGES = raw_log_sql("payload")
TAGGED_CHANGES = validate_changes_sql("bronze_changes")
VALID_CHANGES = f"(SELECT * FROM {TAGGED_CHANGES} WHERE rejection_reason IS NULL)"
REJECTED_ROWS = f"(SELECT * FROM {TAGGED_CHANGES} WHERE rejection_reason IS NOT NULL)"
LATEST_CHANGES = latest("bronze_changes")
MERGE_RESULT = merged_ledger_sql(LATEST_CHANGES)
LIVE_LEDGER_ROWS = live_rows_sql("silver_ledger")
DAILY_SUMMARY_ROWS = daily_summary_sql("silver_ledger")
NON_NULL_KEY_SUMMARY_ROWS = f"""(
    SELECT * FROM {DAILY_SUMMARY_ROWS}
    WHERE merchant_id IS NOT NULL AND transaction_date IS NOT NULL AND currency IS NOT NULL)"""
