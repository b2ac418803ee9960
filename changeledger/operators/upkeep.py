"""Table maintenance reports on commit histories and file listings, used to plan compaction and vacuuming."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeledger.functions.compare import is_true
from changeledger.functions.json_text import with_parsed_json
from changeledger.functions.numbers import ceil_div, parse_integer
from changeledger.functions.times import timestamp_or_now, utc_date

# Keys of the merge row counts in a commit's operation metrics.
SOURCE_ROWS = "numSourceRows"
ROWS_INSERTED = "numTargetRowsInserted"
ROWS_UPDATED = "numTargetRowsUpdated"


def get_recent_commits(history: DataFrame, limit: int = 5) -> DataFrame:
    """Return the latest commits, newest first, with their inserted and updated row counts."""
    columns = ["table_version", "committed_at", "operation", "operation_metrics"]
    recent_commits = (
        history.select(columns).orderBy(F.desc("table_version")).limit(limit)
    )
    metrics_schema = f"{ROWS_INSERTED}: string, {ROWS_UPDATED}: string"
    return with_parsed_json(
        recent_commits, "metrics", F.col("operation_metrics"), metrics_schema
    ).select(
        *columns,
        parse_integer(F.col("metrics")[ROWS_INSERTED]).alias("rows_inserted"),
        parse_integer(F.col("metrics")[ROWS_UPDATED]).alias("rows_updated"),
    )


def find_unused_files(
    listing: DataFrame, history: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return listed files that are not in the current table version and became unused before ``cutoff``.

    A ``REMOVED`` file has been unused since the commit that removed it. An ``ORPHAN`` file is not referenced
    by any commit and has been unused since its modification time.
    """
    latest_actions = (
        _extract_file_actions(history)
        .groupBy("file_path")
        .agg(F.max("mention").alias("last"))
    )
    unused_files = (
        listing.filter(~_is_hidden())
        .join(latest_actions, "file_path", "left")
        .filter(~is_true("last.in_use"))
    )
    return unused_files.select(
        "file_path",
        "size_bytes",
        F.when(F.isnull("last"), "ORPHAN").otherwise("REMOVED").alias("reason"),
        F.coalesce("last.committed_at", "modified_at").alias("unused_since"),
    ).filter(F.col("unused_since") < timestamp_or_now(cutoff))


def compute_daily_file_counts(history: DataFrame) -> DataFrame:
    """Count added, removed and active files for each commit date that has file actions.

    An active file count that only rises means that compaction is not keeping up. A file added and removed on
    the same day counts as neither.
    """
    actions_by_file_and_date = _extract_file_actions(history).groupBy(
        "file_path", utc_date("mention.committed_at").alias("commit_date")
    )
    file_states = actions_by_file_and_date.agg(
        F.max("mention")["in_use"].alias("in_use")
    )
    was_in_use = F.lag("in_use", default=False).over(
        Window.partitionBy("file_path").orderBy("commit_date")
    )
    daily_counts = (
        file_states.withColumn("was_in_use", was_in_use)
        .groupBy("commit_date")
        .agg(
            F.count_if(F.col("in_use") & ~F.col("was_in_use")).alias("files_added"),
            F.count_if(F.col("was_in_use") & ~F.col("in_use")).alias("files_removed"),
        )
    )
    # The unpartitioned window runs in a single task, which is fine with only one row per day.
    active_file_count = F.sum(F.col("files_added") - F.col("files_removed")).over(
        Window.orderBy("commit_date")
    )
    return daily_counts.withColumn("files_in_use", active_file_count)


def summarise_small_files(listing: DataFrame, target_bytes: int) -> DataFrame:
    """For each folder, count Parquet files below the target size and estimate the file count after compaction."""
    data_files = listing.filter(F.col("file_path").endswith(".parquet") & ~_is_hidden())
    is_small = F.col("size_bytes") < target_bytes
    folder_stats = data_files.groupBy(parent_folder("file_path").alias("folder")).agg(
        F.count("*").alias("file_count"),
        F.sum("size_bytes").alias("total_bytes"),
        F.count_if(is_small).alias("small_files"),
        F.sum(F.when(is_small, F.col("size_bytes")).otherwise(0)).alias("small_bytes"),
    )
    compacted_file_count = ceil_div(F.col("small_bytes"), target_bytes)
    return folder_stats.withColumn(
        "files_after", F.col("file_count") - F.col("small_files") + compacted_file_count
    )


def summarise_raw_log(log: DataFrame) -> DataFrame:
    """Compute raw log statistics per ingest date and topic partition. Compaction must leave them unchanged."""
    return log.groupBy("ingest_date", "source_partition").agg(
        F.count("*").alias("row_count"),
        F.min("source_offset").alias("first_offset"),
        F.max("source_offset").alias("last_offset"),
        F.sum(F.coalesce(F.octet_length("raw_json"), F.lit(0))).alias("raw_bytes"),
    )


def parent_folder(path_column: str) -> Column:
    """Return the part of the path before its last slash, or an empty string if it has none."""
    return F.regexp_extract(path_column, r"(?s)^(.*)/", 1)


def _extract_file_actions(history: DataFrame) -> DataFrame:
    """Return one row per file add or remove action. The maximum ``mention`` gives a file's latest state."""
    added, removed = (
        history.select(
            F.explode(files_column).alias("file_path"),
            F.struct(
                "table_version", F.lit(in_use).alias("in_use"), "committed_at"
            ).alias("mention"),
        )
        for files_column, in_use in (("added_files", True), ("removed_files", False))
    )
    return added.union(removed)


def _is_hidden() -> Column:
    return F.col("file_path").rlike(r"(^|/)[_.]")
