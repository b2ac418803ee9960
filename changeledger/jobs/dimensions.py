"""Jobs that sync the merchant and account directory dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from changeledger.jobs.merging import merge_into
from changeledger.operators.dimensions import (
    DIMENSION_UPDATE_CONDITION,
    build_account_directory,
    get_current_merchants,
    get_latest_table_changes,
    get_current_accounts,
)
from changeledger.payments import MERCHANTS, TOPIC_PREFIX
from changeledger.sources.commits import TableLayout
from changeledger.sources.scratch import staged
from changeledger.sources.tables import Table


def sync_merchants(
    messages_df: DataFrame,
    export_df: DataFrame,
    location: str,
    topic_prefix: str = TOPIC_PREFIX,
) -> Table:
    """Merge the merchants topic into the merchants table, bootstrapping from ``export_df`` on the first run."""
    table = Table(messages_df.sparkSession, location, TableLayout(keys=[MERCHANTS.key]))
    if table.exists:
        with staged(
            get_latest_table_changes(messages_df, MERCHANTS, topic_prefix), "changes"
        ) as changes_df:
            merge_into(table, changes_df, DIMENSION_UPDATE_CONDITION)
    else:
        table.replace(get_current_merchants(export_df, messages_df, topic_prefix))
    return table


def sync_account_directory(
    messages_df: DataFrame,
    accounts_df: DataFrame,
    accounts_exported_ms: int,
    merchants_df: DataFrame,
    location: str,
    topic_prefix: str = TOPIC_PREFIX,
) -> Table:
    """Rebuild the directory of open accounts from the account and merchant exports and subsequent changes."""
    open_accounts_df = get_current_accounts(
        accounts_df, accounts_exported_ms, messages_df, topic_prefix
    )
    table = Table(messages_df.sparkSession, location)
    table.replace(
        build_account_directory(
            open_accounts_df,
            get_current_merchants(merchants_df, messages_df, topic_prefix),
        )
    )
    return table
