"""Maintenance of published tables: compaction, vacuum and commit history."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeledger.jobs.compaction import FileStats, compact
from changeledger.operators.upkeep import (
    parent_folder,
    get_recent_commits,
    find_unused_files,
)
from changeledger.sources import files
from changeledger.sources.commits import HISTORY_SCHEMA
from changeledger.sources.files import TARGET_FILE_BYTES
from changeledger.sources.tables import TABLE_ROOT_PATTERN, Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class MaintenanceReport:
    """Active file stats before and after maintenance, and counts of expired unused folders purged or skipped."""

    before: FileStats
    after: FileStats
    purged: int
    left_to_purge: int

    def __str__(self) -> str:
        return f"{self.before} -> {self.after}; {self.purged} folders purged, {self.left_to_purge} left to purge"


def maintain_table(
    spark: SparkSession,
    location: str,
    retention: timedelta,
    target_bytes: int = TARGET_FILE_BYTES,
) -> MaintenanceReport:
    """Compact and then vacuum a table without changing its rows.

    ``retention`` must exceed the longest-running read, which may still be using an older version.
    """
    table = Table(spark, location)
    if not table.exists:
        raise FileNotFoundError(f"No table has been published at {table.location}")
    before, after = compact(table, target_bytes)
    report = MaintenanceReport(before, after, *vacuum(table, retention))
    logger.info("Maintained %s: %s", location, report)
    return report


def vacuum(table: Table, retention: timedelta) -> tuple[int, int]:
    """Delete folders from ``find_unused_folders`` that this run wrote, and return the purged and skipped counts.

    This library only deletes data it created in the same run. Skipped folders are left for manual cleanup or
    storage lifecycle rules.
    """
    purged_count = skipped_count = 0
    if not files.exists(table.spark, table.path()):
        return purged_count, skipped_count
    for folder in find_unused_folders(table, retention).toLocalIterator():
        path = table.path(folder.file_path)
        # Skip orphan folders from this run: they are writes that another thread has not yet committed.
        if folder.reason == "REMOVED" and files.is_owned_by_process(path):
            files.remove(table.spark, path)
            purged_count += 1
        else:
            skipped_count += 1
    return purged_count, skipped_count


def find_unused_folders(table: Table, retention: timedelta) -> DataFrame:
    """Return data folders that are past retention and not referenced by the current table version."""
    relative_folder = F.regexp_replace(
        parent_folder("file_path"), TABLE_ROOT_PATTERN, ""
    )
    folders_df = (
        files.list_data_files(table.spark, [table.path()])
        .filter(F.col("file_path").rlike(TABLE_ROOT_PATTERN))
        .groupBy(relative_folder.alias("file_path"))
        .agg(
            F.sum("size_bytes").alias("size_bytes"),
            F.max("modified_at").alias("modified_at"),
        )
    )
    return find_unused_files(folders_df, table.history(), datetime.now(UTC) - retention)


def get_latest_commits(spark: SparkSession, location: str, limit: int = 5) -> DataFrame:
    """Return the latest commits from a published table or a commit history exported to Parquet."""
    table = Table(spark, location)
    history_df = (
        table.history(limit)
        if table.exists
        else spark.read.schema(HISTORY_SCHEMA).parquet(location)
    )
    return get_recent_commits(history_df, limit)
