"""Streaming enrichment of valid changes with merchant details."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from changeledger.operators.dimensions import (
    get_account_currencies,
    with_merchant_details,
)
from changeledger.operators.quality import validate_changes, get_valid_changes
from changeledger.payments import POSITION_COLUMNS
from changeledger.sources.tables import Table
from changeledger.streaming.runner import append_to_files

ENRICHED_SCHEMA = (
    "source_partition bigint, source_offset bigint, transaction_id string, merchant_id string, "
    "amount decimal(18,2), currency string, status string, is_deleted boolean, merchant_name string, "
    "merchant_status string, fee_percentage decimal(5,4), has_account boolean"
)


def start_enriching(
    log: DataFrame,
    past_log: DataFrame,
    merchants: DataFrame,
    accounts: DataFrame,
    folder: str,
    state: str,
    *,
    drain: bool = False,
) -> StreamingQuery:
    """Append each valid change in the ``log`` stream, enriched with merchant details as of query start.

    ``past_log`` is a static sample of typical historical changes. It is only used to detect skewed merchants to
    spread across tasks, and does not affect the output. ``state`` stores the checkpoint and the account currencies,
    which are materialized to avoid recomputing them for every micro-batch.
    """
    currencies_table = Table(log.sparkSession, f"{state}/account_currencies")
    currencies_table.replace(get_account_currencies(accounts))
    change_columns = [
        *POSITION_COLUMNS,
        "transaction_id",
        "merchant_id",
        "amount",
        "currency",
        "status",
        "is_deleted",
    ]
    enriched = with_merchant_details(
        get_valid_changes(log).select(change_columns),
        merchants,
        currencies_table.read(),
        validate_changes(past_log),
    )
    return append_to_files(enriched, folder, f"{state}/checkpoint", drain)
