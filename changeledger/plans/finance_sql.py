"""DuckDB reference SQL for the finance queries."""

from changeledger.plans.common_sql import (
    NON_NULL_KEY_SUMMARY_ROWS,
    LIVE_LEDGER_ROWS,
    OLDEST_FIRST,
    VALID_CHANGES,
    utc_date,
)
from changeledger.plans.dimensions_sql import MERCHANT_VERSIONS

MONTHLY_FEES = f"""
SELECT t.merchant_id, date_trunc('month', {utc_date("created_at")})::DATE AS billing_month, currency,
       count(*) AS settled_count, sum(amount)::DECIMAL(28,2) AS settled_volume,
       count(*) - count(fee_percentage) AS unpriced_count,
       coalesce(sum(round(amount::DECIMAL(28,2) * fee_percentage, 2)), 0)::DECIMAL(28,2) AS total_fees
FROM {LIVE_LEDGER_ROWS} t LEFT JOIN (FROM ({MERCHANT_VERSIONS}) WHERE NOT is_deleted) v
  ON t.merchant_id = v.merchant_id AND valid_from <= created_at
 AND created_at < coalesce(valid_to, TIMESTAMPTZ 'infinity')
WHERE t.status = 'SETTLED' GROUP BY 1, 2, 3"""

RUNNING_BALANCES = f"""
SELECT merchant_id, transaction_date, currency,
       (SELECT account_id FROM accounts a WHERE a.merchant_id = d.merchant_id AND a.currency = d.currency
        ORDER BY created_at, account_id LIMIT 1) AS account_id,
       (sum(net_revenue) OVER series - net_revenue)::DECIMAL(28,2) AS opening_balance, net_revenue,
       (sum(net_revenue) OVER series)::DECIMAL(28,2) AS closing_balance
FROM {NON_NULL_KEY_SUMMARY_ROWS} d WINDOW series AS (PARTITION BY merchant_id, currency ORDER BY transaction_date)"""

DAILY_PAYOUTS = f"""
WITH RECURSIVE days AS (
    SELECT merchant_id, transaction_date, currency, net_revenue,
           row_number() OVER (PARTITION BY merchant_id, currency ORDER BY transaction_date) AS step
    FROM {NON_NULL_KEY_SUMMARY_ROWS}
), carried AS (
    SELECT *, 0::DECIMAL(28,2) AS carried_in FROM days WHERE step = 1
    UNION ALL
    SELECT d.*, CASE WHEN c.carried_in + c.net_revenue >= 100 THEN 0 ELSE c.carried_in + c.net_revenue END
    FROM carried c JOIN days d
      ON d.merchant_id = c.merchant_id AND d.currency = c.currency AND d.step = c.step + 1
)
SELECT * EXCLUDE (step),
       (CASE WHEN carried_in + net_revenue >= 100 THEN carried_in + net_revenue ELSE 0 END)::DECIMAL(28,2)
           AS payout,
       (carried_in + net_revenue - payout)::DECIMAL(28,2) AS carried_out
FROM carried"""

JOURNAL_MOVEMENTS = f"""
WITH states AS (
    SELECT *, false AS is_change FROM silver_ledger
    UNION ALL BY NAME
    SELECT c.*, true AS is_change FROM {VALID_CHANGES} c LEFT JOIN silver_ledger l USING (transaction_id)
    WHERE c.source_ts_ms IS NOT NULL AND (c.source_ts_ms < l.source_ts_ms) IS NOT TRUE
), valued AS (
    SELECT *, CASE WHEN is_deleted THEN 0 WHEN status = 'SETTLED' THEN amount
                   WHEN status = 'REFUNDED' THEN -amount ELSE 0 END AS worth,
           lead(source_ts_ms) OVER (PARTITION BY transaction_id ORDER BY is_change, {OLDEST_FIRST}) AS ended_ms
    FROM states
), bookings AS (
    SELECT merchant_id, source_ts_ms AS ms, currency, worth FROM valued WHERE is_change
    UNION ALL SELECT merchant_id, ended_ms, currency, -worth FROM valued WHERE ended_ms IS NOT NULL
)
SELECT merchant_id, epoch_ms(ms)::DATE AS posting_date, currency, sum(worth)::DECIMAL(28,2) AS net_movement
FROM bookings GROUP BY 1, 2, 3 HAVING net_movement != 0"""

PENDING_BY_AGE = f"""
SELECT merchant_id, currency,
       CASE WHEN age IS NULL THEN 'UNKNOWN' WHEN age > 30 THEN 'OVER_30' WHEN age > 7 THEN '8_TO_30'
            WHEN age > 2 THEN '3_TO_7' ELSE 'UP_TO_2' END AS age_bucket,
       count(*) AS pending_count, sum(amount)::DECIMAL(28,2) AS pending_amount,
       min(created_at) AS oldest_created_at
FROM (SELECT *, DATE '2026-04-01' - {utc_date("created_at")} AS age FROM {LIVE_LEDGER_ROWS} WHERE status = 'PENDING')
GROUP BY 1, 2, 3"""

REPEATED_PAYMENTS = f"""
WITH marked AS (
    SELECT *, (epoch_us(created_at) - lag(epoch_us(created_at)) OVER alike <= 60000000) IS NOT TRUE AS begins
    FROM {LIVE_LEDGER_ROWS} WHERE merchant_id IS NOT NULL AND currency IS NOT NULL AND created_at IS NOT NULL
    WINDOW alike AS (PARTITION BY merchant_id, currency, amount ORDER BY created_at, transaction_id)
), numbered AS (
    SELECT *, sum(begins::INTEGER) OVER alike AS run FROM marked
    WINDOW alike AS (PARTITION BY merchant_id, currency, amount ORDER BY created_at, transaction_id)
)
SELECT transaction_id, merchant_id, currency, amount, status, created_at,
       first_value(transaction_id) OVER (one_run ORDER BY created_at, transaction_id) AS first_transaction_id,
       count(*) OVER one_run AS group_size,
       row_number() OVER (one_run ORDER BY created_at, transaction_id) AS attempt_number
FROM numbered WINDOW one_run AS (PARTITION BY merchant_id, currency, amount, run)
QUALIFY group_size > 1"""

MONETARY_UNIT_SAMPLE = f"""
WITH summed AS (
    SELECT transaction_id, merchant_id, currency, amount,
           (sum(amount) OVER (PARTITION BY currency ORDER BY transaction_id))::DECIMAL(28,2) AS running_total
    FROM {LIVE_LEDGER_ROWS} WHERE amount > 0)
SELECT *, (((running_total + 4500) * 100)::HUGEINT // 500000
           - ((running_total - amount + 4500) * 100)::HUGEINT // 500000)::BIGINT AS hits
FROM summed WHERE hits > 0"""

PAYMENTS_WHILE_INACTIVE = f"""
SELECT transaction_id, l.merchant_id, currency, amount, created_at, valid_from, valid_to,
       CASE WHEN v.is_deleted THEN 'DELETED' ELSE v.status END AS merchant_state
FROM {LIVE_LEDGER_ROWS} l JOIN ({MERCHANT_VERSIONS}) v
  ON l.merchant_id = v.merchant_id AND valid_from <= created_at AND (valid_to IS NULL OR created_at < valid_to)
WHERE merchant_state != 'ACTIVE'"""
