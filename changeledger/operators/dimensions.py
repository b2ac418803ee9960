"""Maintain the merchant and account dimensions from their CDC topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeledger.functions.compare import is_true
from changeledger.functions.times import epoch_ms_to_timestamp
from changeledger.operators.capture import DELETE
from changeledger.operators.conform import conform
from changeledger.operators.envelope import to_raw_log
from changeledger.operators.history import build_version_history
from changeledger.operators.merge import (
    latest_per_key,
    drop_soft_deleted,
    merge_changes,
)
from changeledger.operators.skew import SkewProfile, salted_join
from changeledger.payments import (
    ACCOUNTS,
    CHANGE_ORDER,
    MERCHANTS,
    POSITION_COLUMNS,
    TOPIC_PREFIX,
)
from changeledger.sources.scratch import materialize
from changeledger.spec import TableSpec

# Exported rows have no CDC timestamp yet, so fall back to their ``updated_at``.
DIMENSION_UPDATE_CONDITION = (
    "new.source_ts_ms >= coalesce(old.source_ts_ms, unix_millis(old.updated_at))"
)


def parse_table_changes(
    messages: DataFrame, spec: TableSpec, prefix: str = TOPIC_PREFIX
) -> DataFrame:
    """Parse a table's topic into typed changes, dropping those with a null key or timestamp."""
    changes = conform(to_raw_log(messages, spec.topic(prefix), spec.image_schema), spec)
    valid_changes = changes.dropna(subset=[spec.key, "source_ts_ms"])
    return valid_changes.select(*spec.column_names, "is_deleted", *CHANGE_ORDER)


def get_latest_table_changes(
    messages: DataFrame, spec: TableSpec, prefix: str = TOPIC_PREFIX
) -> DataFrame:
    return latest_per_key(
        parse_table_changes(messages, spec, prefix), [spec.key], CHANGE_ORDER
    ).drop(*POSITION_COLUMNS)


def export_to_merge_target(export: DataFrame) -> DataFrame:
    """Align an export with the schema of ``get_latest_table_changes`` for use as a merge target."""
    return export.withColumns(
        {"is_deleted": F.lit(False), "source_ts_ms": F.lit(None).cast("bigint")}
    )


def get_current_merchants(
    export: DataFrame, messages: DataFrame, prefix: str = TOPIC_PREFIX
) -> DataFrame:
    changes = get_latest_table_changes(messages, MERCHANTS, prefix)
    return merge_changes(
        export_to_merge_target(export),
        changes,
        MERCHANTS.key,
        DIMENSION_UPDATE_CONDITION,
    )


def get_current_accounts(
    export: DataFrame,
    export_ts_ms: int,
    messages: DataFrame,
    prefix: str = TOPIC_PREFIX,
) -> DataFrame:
    """Merge the changes made since the export and drop deleted accounts. Accounts have no ``updated_at``."""
    changes = get_latest_table_changes(messages, ACCOUNTS, prefix).filter(
        F.col("source_ts_ms") >= export_ts_ms
    )
    return drop_soft_deleted(
        merge_changes(
            export_to_merge_target(export), changes, ACCOUNTS.key, guard="true"
        )
    )


def build_account_directory(accounts: DataFrame, merchants: DataFrame) -> DataFrame:
    """Enrich accounts with the merchant name and status, which are null for deleted or unknown merchants."""
    account_details = materialize(
        accounts.select("account_id", "merchant_id", "currency"), "accounts"
    )
    merchant_details = drop_soft_deleted(merchants).select(
        "merchant_id",
        F.col("name").alias("merchant_name"),
        F.col("status").alias("merchant_status"),
    )
    joined = salted_join(
        account_details, merchant_details, ["merchant_id"], ["account_id"]
    )
    return joined.select(*account_details.columns, "merchant_name", "merchant_status")


def build_merchant_history(
    messages: DataFrame, prefix: str = TOPIC_PREFIX
) -> DataFrame:
    """Build the SCD Type 2 history of each merchant's name, fee and status, with no gaps or overlaps."""
    changes = materialize(
        parse_table_changes(messages, MERCHANTS, prefix), "merchant-changes"
    )
    versions = build_version_history(
        changes, MERCHANTS.key, ["name", "fee_percentage", "status", "is_deleted"]
    )
    validity_columns = {
        bound: epoch_ms_to_timestamp(f"{bound}_ms")
        for bound in ("valid_from", "valid_to")
    }
    return versions.withColumns(validity_columns).drop("valid_from_ms", "valid_to_ms")


def get_deleted_keys(
    messages: DataFrame, spec: TableSpec, prefix: str = TOPIC_PREFIX
) -> DataFrame:
    """Return every key with a delete event in the table's topic, and the timestamp of its latest delete."""
    log = to_raw_log(messages, spec.topic(prefix), spec.image_schema)
    key = F.col(f"before_image.{spec.key}")
    deletes = log.filter((F.col("cdc_operation") == DELETE) & key.isNotNull())
    return deletes.groupBy(key.alias(spec.key)).agg(
        F.max("source_ts_ms").alias("deleted_ts_ms")
    )


def get_account_currencies(accounts: DataFrame) -> DataFrame:
    """Return the distinct merchant and currency pairs that have an account."""
    return accounts.select("merchant_id", "currency").distinct()


def with_merchant_details(
    changes: DataFrame,
    merchants: DataFrame,
    account_currencies: DataFrame,
    skew_sample: DataFrame,
) -> DataFrame:
    """Add the merchant's name, status and fee, and whether it has an account in the change's currency.

    Skewed merchant keys are detected in ``skew_sample``, a batch of earlier changes, since a stream cannot be sampled.
    """
    merchant_details = merchants.select(
        "merchant_id",
        F.col("name").alias("merchant_name"),
        F.col("status").alias("merchant_status"),
        "fee_percentage",
    )
    profile = SkewProfile(skew_sample, shared=account_currencies.columns)
    with_merchant = salted_join(
        changes, merchant_details, ["merchant_id"], POSITION_COLUMNS, profile=profile
    )
    enriched = salted_join(
        with_merchant,
        account_currencies.withColumn("has_account", F.lit(True)),
        account_currencies.columns,
        POSITION_COLUMNS,
        profile=profile,
    )
    return enriched.select(
        *changes.columns,
        *merchant_details.columns[1:],
        is_true("has_account").alias("has_account"),
    )
