"""Small-file compaction. Row data is unchanged, and an interrupted run leaves the table consistent."""

from __future__ import annotations

import logging
import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeledger.jobs.raw_log import RAW_LOG_LAYOUT
from changeledger.operators.upkeep import parent_folder
from changeledger.payments import RAW_LOG_SCHEMA
from changeledger.session import temporary_settings
from changeledger.sources import files
from changeledger.sources.files import TARGET_FILE_BYTES
from changeledger.sources.tables import TABLE_ROOT_PATTERN, Table, parse_partition_date

logger = logging.getLogger(__name__)

_DATES_PER_COMMIT = 64
_SMALL_PARTITION_BYTES = 4 * 1024 * 1024


class FileStats(NamedTuple):
    files: int = 0
    size_bytes: int = 0

    def __str__(self) -> str:
        return f"{self.files:,} files, {self.size_bytes:,} bytes"

    def files_needed(self, target_bytes: int) -> int:
        """Return the target file count after compaction, capped at the current count."""
        return min(self.files, math.ceil(self.size_bytes / target_bytes))

    def is_packed(self, target_bytes: int) -> bool:
        """Return whether the files average at least half the target size, rounding the allowed file count up."""
        return self.files <= math.ceil(2 * self.size_bytes / target_bytes)


def compact(
    table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> tuple[FileStats, FileStats]:
    """Compact a table's small files and return its file stats before and after."""
    stats_by_folder = _get_active_folder_stats(table)
    if table.layout.date_column:
        to_compact = {
            day: stats
            for day, stats in _aggregate_stats_by_date(stats_by_folder).items()
            if not stats.is_packed(target_bytes)
        }
        _compact_partitions(table.read_dates, to_compact, table, target_bytes)
    else:
        _compact_folders(table, stats_by_folder, target_bytes)
    return _sum_stats(stats_by_folder.values()), get_file_stats(table)


def compact_log(
    spark: SparkSession,
    log: str,
    destination: str,
    target_bytes: int = TARGET_FILE_BYTES,
    since: date = date.min,
) -> tuple[FileStats, FileStats]:
    """Copy raw log partitions from ``since`` onward into a compacted table. The stream-owned log is not modified.

    Returns stats for the input files and for the entire compacted log.
    """
    stats_by_folder = _get_stats_by_folder(spark, [log])
    if not all("/ingest_date=" in folder for folder in stats_by_folder):
        raise ValueError(f"{log} is not a raw log with one folder per ingest_date")
    stats_by_date = {
        day: stats
        for day, stats in _aggregate_stats_by_date(stats_by_folder).items()
        if day >= since.isoformat()
    }
    table = Table(spark, destination, RAW_LOG_LAYOUT)
    log_df = spark.read.schema(RAW_LOG_SCHEMA).parquet(log)
    _compact_partitions(
        lambda dates: log_df.filter(table.row_date.isin(dates)),
        stats_by_date,
        table,
        target_bytes,
    )
    table.declare(RAW_LOG_SCHEMA)
    before = _sum_stats(stats_by_date.values())
    after = get_file_stats(table)
    logger.info("Compacted %s from %s to %s", log, before, after)
    return before, after


def get_file_stats(table: Table) -> FileStats:
    """Return the count and total size of the data files in the current table version."""
    return _sum_stats(_get_active_folder_stats(table).values())


def _compact_folders(
    table: Table, stats_by_folder: Mapping[str, FileStats], target_bytes: int
) -> None:
    """Compact folders whose average file size is below half the target into a single folder."""
    to_compact = [
        folder
        for folder, stats in stats_by_folder.items()
        if 2 * stats.size_bytes < stats.files * target_bytes
    ]
    stats = _sum_stats(stats_by_folder[folder] for folder in to_compact)
    if not stats.is_packed(target_bytes):
        _commit_compaction(
            table,
            to_compact,
            table.read_folders(to_compact).coalesce(stats.files_needed(target_bytes)),
            stats,
        )


def _commit_compaction(
    table: Table, folders: list[str], df: DataFrame, removed_stats: FileStats
) -> None:
    metrics = {
        "numRemovedFiles": removed_stats.files,
        "numRemovedBytes": removed_stats.size_bytes,
    }
    table.replace_folders(
        folders, df, operation="OPTIMIZE", checked=False, metrics=metrics
    )


def _compact_partitions(
    read_dates: Callable[[list], DataFrame],
    stats_by_date: Mapping[str | None, FileStats],
    table: Table,
    target_bytes: int,
) -> None:
    """Compact date partitions. Each task combines files from a single date, so no partition gains files.

    Only small partitions are shuffled, which is cheaper than planning a separate scan for each.
    """
    for start in range(0, len(stats_by_date), _DATES_PER_COMMIT):
        batch_dates = list(stats_by_date)[start : start + _DATES_PER_COMMIT]
        small_partitions = [
            day
            for day in batch_dates
            if stats_by_date[day].size_bytes
            <= min(_SMALL_PARTITION_BYTES, target_bytes)
        ]
        compacted_dfs = [
            read_dates([day]).coalesce(stats_by_date[day].files_needed(target_bytes))
            for day in batch_dates
            if day not in small_partitions
        ]
        if small_partitions:
            compacted_dfs.append(
                _repartition_by_date(
                    read_dates(small_partitions), table.row_date, small_partitions
                )
            )
        batch_df = reduce(DataFrame.union, compacted_dfs)
        removed_stats = _sum_stats(stats_by_date[day] for day in batch_dates)
        # Spark would otherwise collapse a union of single-partition DataFrames into one partition, and so one task.
        with temporary_settings(
            table.spark, {"spark.sql.unionOutputPartitioning": False}
        ):
            _commit_compaction(
                table, table.folders_of(batch_dates), batch_df, removed_stats
            )


def _repartition_by_date(
    df: DataFrame, date_col: Column, dates: list[str | None]
) -> DataFrame:
    date_position = F.array_position(
        F.lit([day or "" for day in dates]), F.coalesce(date_col, F.lit(""))
    )
    return df.filter(date_position > 0).repartitionById(
        len(dates), (date_position - 1).cast("int")
    )


def _get_stats_by_folder(
    spark: SparkSession, locations: list[str]
) -> dict[str, FileStats]:
    files_by_folder = files.list_data_files(spark, locations).groupBy(
        parent_folder("file_path")
    )
    return {
        folder: FileStats(*stats)
        for folder, *stats in files_by_folder.agg(
            F.count("*"), F.sum("size_bytes")
        ).collect()
    }


def _get_active_folder_stats(table: Table) -> dict[str, FileStats]:
    """Return file stats for each folder in the current table version, oldest first."""
    if not table.folders:
        return {}
    stats_by_path = _get_stats_by_folder(
        table.spark, [table.path(folder) for folder in table.folders]
    )
    stats_by_folder = {
        re.sub(TABLE_ROOT_PATTERN, "", path): stats
        for path, stats in stats_by_path.items()
    }
    return {folder: stats_by_folder[folder] for folder in table.folders}


def _aggregate_stats_by_date(
    stats_by_folder: Mapping[str, FileStats],
) -> dict[str | None, FileStats]:
    stats_by_date = defaultdict(list)
    for folder, stats in stats_by_folder.items():
        stats_by_date[parse_partition_date(folder)].append(stats)
    return {day: _sum_stats(stats) for day, stats in stats_by_date.items()}


def _sum_stats(stats: Iterable[FileStats]) -> FileStats:
    return FileStats(*map(sum, zip(*stats)))
