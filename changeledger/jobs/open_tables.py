"""Publish the ledger and its summary for Parquet-only readers."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from changeledger.jobs.ledger import read_ledger
from changeledger.jobs.summary import rebuild_summary
from changeledger.sources import files
from changeledger.sources.commits import COMMITS_FOLDER
from changeledger.sources.tables import Table, create_empty_df


def publish_tables(
    spark: SparkSession,
    ledger: str,
    published_ledger_path: str,
    published_summary_path: str,
) -> None:
    """Publish a copy of the ledger without its merge metadata columns, then build the summary from that copy."""
    Table(spark, published_ledger_path).replace(read_ledger(spark, ledger))
    rebuild_summary(spark, published_ledger_path, published_summary_path)


def read_as_external_engine(spark: SparkSession, location: str) -> DataFrame:
    """Read a table as an external engine would: find the latest commit file by name and load the folders it lists."""
    latest_commit_file = max(
        name
        for name in files.list_names(spark, f"{location}/{COMMITS_FOLDER}")
        if name.endswith(".json")
    )
    commit = json.loads(
        files.read_text(spark, f"{location}/{COMMITS_FOLDER}/{latest_commit_file}")
    )
    schema = StructType.fromJson(commit["schema"])
    folders = [f"{location}/{name}" for name in commit["folders"]]
    return (
        spark.read.load(folders, "parquet", schema, basePath=location)
        if folders
        else create_empty_df(spark, schema)
    )
