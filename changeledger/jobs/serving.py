"""Query stored tables in place through Spark SQL views."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from changeledger.jobs.ledger import read_ledger
from changeledger.jobs.quarantine import read_quarantine
from changeledger.sources.tables import Table, register_commit_listener, read_table

LEDGER_VIEW = "ledger_transactions"
SUMMARY_VIEW = "merchant_daily_summary"
QUARANTINE_VIEW = "quarantined_changes"

_READERS = {LEDGER_VIEW: read_ledger, QUARANTINE_VIEW: read_quarantine}


def register_views(spark: SparkSession, locations: Mapping[str, str]) -> None:
    """Register each table as a temporary view without copying data.

    A view is refreshed whenever this process commits to its table. To see commits from other processes,
    register it again, as ``run_sql`` does.
    """
    for view, location in locations.items():
        refresh_view = partial(_register_view, spark, view, location)
        refresh_view()
        register_commit_listener((spark, view), Table(spark, location), refresh_view)


def run_sql(
    spark: SparkSession,
    statement: str,
    locations: Mapping[str, str],
    **parameters: object,
) -> DataFrame:
    """Run a SQL statement, with optional ``:name`` parameters, against the latest table versions.

    Views are refreshed first, so they reflect every rebuild and merge.
    """
    register_views(spark, locations)
    return spark.sql(statement, args=parameters)


def _register_view(spark: SparkSession, view: str, location: str) -> None:
    _READERS.get(view, read_table)(spark, location).createOrReplaceTempView(view)
