"""Payments domain definitions: the three source tables, data quality rules and the schema of each layer."""

from __future__ import annotations

from pyspark.sql.types import DecimalType, DoubleType, TimestampType

from changeledger.spec import ColumnSpec, GeneratedDefault, ValidationRule, TableSpec

TOPIC_PREFIX = "pay.public"
REFRESH_SECONDS = 600

# Valid transaction statuses. Matching is case- and whitespace-sensitive.
SETTLED, PENDING, REFUNDED = STATUSES = ("SETTLED", "PENDING", "REFUNDED")

# The status of a merchant that is allowed to accept payments.
ACTIVE = "ACTIVE"

# Validation rules that send a change to quarantine. A null status is allowed.
NULL_TRANSACTION_ID = ValidationRule("NULL_TRANSACTION_ID", "transaction_id IS NULL")
INVALID_AMOUNT = ValidationRule("INVALID_AMOUNT", "amount IS NULL OR amount <= 0")
INVALID_STATUS = ValidationRule("INVALID_STATUS", f"status NOT IN {STATUSES}")

# CHECK constraints on every row written to the ledger, keyed by constraint name.
LEDGER_CHECKS = {
    "valid_amount": "amount > 0",
    "valid_transaction_id": "transaction_id IS NOT NULL",
}

# The source database's tables, with their types, lengths and defaults.
_CREATED_AT = ColumnSpec("created_at", TimestampType(), default=GeneratedDefault.CLOCK)
_UPDATED_AT = ColumnSpec("updated_at", TimestampType(), default=GeneratedDefault.CLOCK)
_CURRENCY = ColumnSpec("currency", default="USD", max_length=3)

MERCHANTS = TableSpec(
    name="merchants",
    key="merchant_id",
    columns=(
        ColumnSpec("merchant_id", default=GeneratedDefault.UUID, is_uuid=True),
        ColumnSpec("name", max_length=255),
        ColumnSpec(
            "fee_percentage",
            DecimalType(5, 4),
            check=ValidationRule("NEGATIVE_FEE", "fee_percentage < 0"),
        ),
        ColumnSpec("status", default=ACTIVE, max_length=32),
        _CREATED_AT,
        _UPDATED_AT,
    ),
)

ACCOUNTS = TableSpec(
    name="accounts",
    key="account_id",
    columns=(
        ColumnSpec("account_id", default=GeneratedDefault.UUID, is_uuid=True),
        ColumnSpec("merchant_id", is_uuid=True),
        _CURRENCY,
        _CREATED_AT,
    ),
)

TRANSACTIONS = TableSpec(
    name="transactions",
    key="transaction_id",
    columns=(
        ColumnSpec("transaction_id", default=GeneratedDefault.UUID, is_uuid=True),
        ColumnSpec("merchant_id", is_uuid=True),
        ColumnSpec("amount", DecimalType(18, 4)),
        _CURRENCY,
        ColumnSpec("status", default=PENDING, max_length=32),
        _CREATED_AT,
        _UPDATED_AT,
    ),
    wire_types={"amount": DoubleType()},
    conformed_types={"amount": DecimalType(18, 2)},
    rules=(NULL_TRANSACTION_ID, INVALID_AMOUNT, INVALID_STATUS),
)

CAPTURED_TABLES = (MERCHANTS, ACCOUNTS, TRANSACTIONS)
TRANSACTIONS_TOPIC = TRANSACTIONS.topic(TOPIC_PREFIX)

# A message's position in its topic, and the sort order of changes per key (null timestamps first).
POSITION_COLUMNS = ["source_partition", "source_offset"]
CHANGE_ORDER = ["source_ts_ms", "source_offset", "source_partition"]

# A recreated topic reuses offsets, so the ingestion time is also needed to identify a change.
CHANGE_ID_COLUMNS = [*POSITION_COLUMNS, "ingested_at"]

LEDGER_COLUMNS = [
    *TRANSACTIONS.column_names,
    "cdc_operation",
    "source_ts_ms",
    "is_deleted",
    "ingested_at",
]

_IMAGE = TRANSACTIONS.image_schema.simpleString()

MESSAGE_SCHEMA = (
    "source_partition bigint, source_offset bigint, topic string, message_key binary, message_value binary, "
    "broker_ts timestamp"
)
RAW_LOG_SCHEMA = (
    "source_partition bigint, source_offset bigint, kafka_key string, cdc_operation string, "
    f"source_ts_ms bigint, before_image {_IMAGE}, after_image {_IMAGE}, raw_json string, "
    "ingested_at timestamp, ingest_date date"
)
LEDGER_SCHEMA = (
    "transaction_id string, merchant_id string, amount decimal(18,2), currency string, status string, "
    "created_at timestamp, updated_at timestamp, cdc_operation string, source_ts_ms bigint, "
    "is_deleted boolean, ingested_at timestamp"
)
QUARANTINE_SCHEMA = (
    f"source_partition bigint, source_offset bigint, {LEDGER_SCHEMA}, rejection_reason string, "
    "quarantined_at timestamp, raw_json string"
)
SUMMARY_SCHEMA = (
    "merchant_id string, transaction_date date, currency string, total_transactions bigint, "
    "settled_count bigint, refunded_count bigint, total_settled_volume decimal(28,2), "
    "total_refunded_volume decimal(28,2), net_revenue decimal(28,2)"
)
