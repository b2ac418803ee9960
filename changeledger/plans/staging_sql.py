"""DuckDB SQL equivalents of the staging audit and load queries."""

from changeledger.plans.common_sql import (
    DECODED_MESSAGES,
    LEDGER_COLUMNS,
    TRANSACTION_COLUMNS,
    json_integer,
)

_NOW = "TIMESTAMPTZ '2026-05-15 00:00:00+00'"
_UUID_PATTERN = "'(?i)[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}'"


def _is_omitted(column: str) -> str:
    return f"({column} IS NULL AND list_contains(omitted_columns, '{column}') IS TRUE)"


def _build_null_count_sql(table: str, column: str) -> str:
    has_default = table == "staged_txns" and column not in ("merchant_id", "amount")
    uses_default_sql = _is_omitted(column) if has_default else "false"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows_checked,
       count(*) FILTER ({column} IS NULL AND NOT {uses_default_sql}) AS violations FROM {table}"""


_REQUIRED_COLUMNS = {
    "staged_txns": TRANSACTION_COLUMNS,
    "silver_ledger": TRANSACTION_COLUMNS,
    "staged_merchants": "merchant_id, name, fee_percentage, created_at",
}

NULL_COUNTS = " UNION ALL".join(
    _build_null_count_sql(table, column)
    for table, columns in _REQUIRED_COLUMNS.items()
    for column in columns.split(", ")
)

KEY_CONFLICTS = f"""
SELECT table_name, key_value, count(*) AS line_count, min(line_id) AS first_line_id,
       max(line_id) AS last_line_id, bool_or(taken IS TRUE) AS in_target
FROM (SELECT 'staged_txns' AS table_name, lower(transaction_id) AS key_value, line_id,
             lower(transaction_id) IN (SELECT lower(transaction_id) FROM txn_export_new) AS taken
      FROM staged_txns WHERE NOT {_is_omitted("transaction_id")}
      UNION ALL
      SELECT 'staged_merchants', lower(merchant_id), line_id,
             lower(merchant_id) IN (SELECT lower(merchant_id) FROM merchants)
      FROM staged_merchants)
GROUP BY 1, 2 HAVING key_value IS NULL OR line_count > 1 OR in_target"""

_CONSTRAINT_CHECKS = [
    (
        "staged_txns",
        "transaction_id",
        "BAD_UUID",
        f"NOT regexp_full_match(transaction_id, {_UUID_PATTERN})",
    ),
    (
        "staged_txns",
        "merchant_id",
        "BAD_UUID",
        f"NOT regexp_full_match(merchant_id, {_UUID_PATTERN})",
    ),
    ("staged_txns", "amount", "OVERFLOW", "abs(round(amount, 4)) >= 100000000000000"),
    ("staged_txns", "currency", "TOO_LONG", "length(currency) > 3"),
    ("staged_txns", "status", "TOO_LONG", "length(status) > 32"),
    (
        "staged_merchants",
        "merchant_id",
        "BAD_UUID",
        f"NOT regexp_full_match(merchant_id, {_UUID_PATTERN})",
    ),
    ("staged_merchants", "name", "TOO_LONG", "length(name) > 255"),
    (
        "staged_merchants",
        "fee_percentage",
        "OVERFLOW",
        "abs(round(fee_percentage, 4)) >= 10",
    ),
    (
        "staged_merchants",
        "fee_percentage",
        "NEGATIVE_FEE",
        "round(fee_percentage, 4) BETWEEN -9.9999 AND -0.0001",
    ),
]

CONSTRAINT_VIOLATIONS = " UNION ALL".join(
    f"""
SELECT '{table}' AS table_name, line_id, '{column}' AS column_name, '{violation}' AS violation
FROM {table} WHERE {condition}"""
    for table, column, violation, condition in _CONSTRAINT_CHECKS
)

ORPHANED_ROWS = """
SELECT * FROM (
    SELECT 'accounts' AS table_name, account_id AS row_id, merchant_id FROM accounts
    UNION ALL SELECT 'txn_export_new', transaction_id, merchant_id FROM txn_export_new
    UNION ALL SELECT 'silver_ledger', transaction_id, merchant_id FROM silver_ledger)
WHERE merchant_id IS NOT NULL AND merchant_id NOT IN (SELECT merchant_id FROM merchants)"""

RESTRICTED_DELETES = f"""
WITH deletes AS (
    SELECT (payload->>'$.before.merchant_id') AS merchant_id,
           max({json_integer("(payload->'ts_ms')")}) AS deleted_ts_ms
    FROM {DECODED_MESSAGES} WHERE topic = 'pay.public.merchants' AND (payload->>'op') = 'd' GROUP BY 1
), counted AS (
    SELECT *, (SELECT count(*) FROM accounts a WHERE a.merchant_id = d.merchant_id) AS account_count,
           (SELECT count(*) FROM txn_export_new t WHERE t.merchant_id = d.merchant_id) AS transaction_count
    FROM deletes d
)
SELECT * FROM counted WHERE account_count + transaction_count > 0"""

COLUMN_PROFILES = " UNION ALL".join(
    f"""
SELECT '{column}' AS column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER ({column} IS NULL), 0)::BIGINT AS null_count, count({column}) AS distinct_count,
       coalesce(max(n) FILTER ({column} IS NOT NULL), 0) AS top_count
FROM (SELECT {column}, count(*) AS n FROM silver_ledger GROUP BY 1)"""
    for column in LEDGER_COLUMNS.split(", ")
)

MERCHANTS_AFTER_INSERTS = f"""
SELECT *, false AS is_new FROM merchants
UNION ALL
SELECT lower(merchant_id), name, round(fee_percentage, 4)::DECIMAL(5,4), 'ACTIVE', created_at, {_NOW}, true
FROM staged_merchants
WHERE COLUMNS(*) IS NOT NULL
  AND line_id NOT IN (SELECT line_id FROM ({CONSTRAINT_VIOLATIONS}) WHERE table_name = 'staged_merchants')
  AND lower(merchant_id) NOT IN (SELECT lower(merchant_id) FROM merchants)
QUALIFY row_number() OVER (PARTITION BY lower(merchant_id) ORDER BY line_id) = 1"""

_NULL_AFTER_DEFAULTS = " OR ".join(
    f"({column} IS NULL AND NOT {_is_omitted(column)})"
    for column in ("transaction_id", "currency", "status", "created_at", "updated_at")
)

LOAD_VALIDATION_RESULTS = f"""
WITH judged AS (
    SELECT line_id, lower(transaction_id) AS id,
           CASE WHEN merchant_id IS NULL OR amount IS NULL OR {_NULL_AFTER_DEFAULTS} THEN 'NULL_VALUE'
                WHEN line_id IN (SELECT line_id FROM ({CONSTRAINT_VIOLATIONS}) WHERE table_name = 'staged_txns')
                    THEN 'BAD_VALUE'
                WHEN lower(merchant_id) NOT IN (SELECT lower(merchant_id) FROM merchants)
                    THEN 'UNKNOWN_MERCHANT'
                WHEN lower(transaction_id) IN (SELECT lower(transaction_id) FROM txn_export_new)
                    THEN 'KEY_EXISTS' END AS fault
    FROM staged_txns
), compared AS (
    SELECT *, (SELECT min(e.line_id) FROM judged e
               WHERE e.id = j.id AND e.line_id < j.line_id AND e.fault IS NULL AND j.fault IS NULL) AS earlier
    FROM judged j
)
SELECT line_id, coalesce(fault, CASE WHEN earlier IS NULL THEN 'LOADED' ELSE 'KEY_REPEATED' END) AS outcome,
       earlier AS conflicts_with
FROM compared"""
