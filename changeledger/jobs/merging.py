"""Merge changes into keyed tables and archive expired rows.

Merges use ordinary joins. A date partition is rewritten only if one of its rows is replaced. Inserts are appended to
their partitions as new files, and all other files are left untouched.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from changeledger.functions.compare import is_true
from changeledger.operators.checks import require_no_violations, violation_count_exprs
from changeledger.operators.merge import (
    IGNORE,
    INSERT,
    NOT_OLDER_CONDITION,
    UPDATE,
    merge_action,
    join_versions,
    semi_join,
    anti_join,
)
from changeledger.operators.upkeep import ROWS_INSERTED, ROWS_UPDATED, SOURCE_ROWS
from changeledger.sources.scratch import staged
from changeledger.sources.tables import Table

_ARCHIVE_PROPERTY = "archive"
# Sentinel for the null date partition, since aggregates drop nulls.
_NULL_DATE_LABEL = "undated"


def merge_into(
    table: Table, changes: DataFrame, guard: str = NOT_OLDER_CONDITION
) -> None:
    """Merge ``changes`` (one row per key) in a single commit that records row count metrics.

    Choosing merge actions reads only the target's key, its date and the columns in the ``guard`` update condition.
    Pass ``staged`` changes, since they are read more than once and their size determines the join strategy.
    """
    if not table.folders and _get_archive_table(table) is None:
        row_count = changes.count()
        table.replace(
            table.gathered(changes),
            metrics={SOURCE_ROWS: row_count, ROWS_INSERTED: row_count, ROWS_UPDATED: 0},
        )
        return
    (key,), action = table.layout.keys, F.col("action")
    source_observation = Observation()
    accepted_observation = Observation()
    joined_df = join_versions(
        read_existing_rows(table, changes), changes, [key], "left"
    )
    actions_df = (
        joined_df.select(
            "new.*", "old.stored_on", merge_action(key, guard).alias("action")
        )
        .observe(source_observation, F.count("*").alias(SOURCE_ROWS))
        .filter(action != IGNORE)
        .observe(
            accepted_observation,
            F.count_if(action == INSERT).alias(ROWS_INSERTED),
            F.count_if(action == UPDATE).alias(ROWS_UPDATED),
            collect_dates(F.col("stored_on")),
            *violation_count_exprs(table.layout.checks),
        )
    )
    with staged(actions_df.drop("stored_on", "action"), "accepted") as accepted_df:
        counts = {
            name: accepted_observation.get[name]
            for name in (ROWS_INSERTED, ROWS_UPDATED)
        }
        require_no_violations(
            table.layout.checks, accepted_observation.get, sum(counts.values())
        )
        dates = parse_dates(accepted_observation.get["dates"])
        delete_and_insert(
            table,
            dates,
            accepted_df,
            accepted_df,
            checked=False,
            metrics=source_observation.get | counts,
        )
    remove_restored_from_archive(table, changes)


def upsert(table: Table, df: DataFrame) -> None:
    """Upsert ``df`` (one row per key) into a table whose keys determine the partition date.

    Only partitions for the incoming rows' dates are scanned.
    """
    table.declare(df.schema)
    observation = Observation()
    keys = table.layout.keys
    observed_df = df.observe(observation, collect_dates(_date_label(table)))
    with staged(observed_df, "upserts") as upserts_df:
        candidate_folders = table.folders_of(parse_dates(observation.get["dates"]))
        matched_df = semi_join(
            table.read_folders(candidate_folders),
            upserts_df,
            keys,
            table.layout.nullable_keys,
        )
        delete_and_insert(
            table,
            get_partition_dates(table, matched_df) if candidate_folders else [],
            upserts_df,
            upserts_df,
        )


def delete_and_insert(
    table: Table,
    dates: list[str | None],
    deletes_df: DataFrame,
    inserts_df: DataFrame,
    **options: Any,
) -> None:
    """Delete the keys in ``deletes_df`` from the ``dates`` partitions and insert ``inserts_df``, which may span any dates."""
    folders = table.folders_of(dates)
    retained_df = anti_join(
        table.read_folders(folders),
        deletes_df,
        table.layout.keys,
        table.layout.nullable_keys,
    )
    table.replace_folders(
        folders,
        table.gathered(retained_df.unionByName(inserts_df)),
        **{"operation": "MERGE", **options},
    )


def read_existing_rows(table: Table, changes: DataFrame) -> DataFrame:
    """Return existing rows matching the keys in ``changes``, falling back to the archive for archived keys.

    ``stored_on`` holds the row's partition date for ``collect_dates``, or null for archived rows.
    """
    keys = table.layout.keys
    archive = _get_archive_table(table)
    current_df = semi_join(table.read(), changes, keys).withColumn(
        "stored_on", _date_label(table)
    )
    if archive is None:
        return current_df
    archived_df = anti_join(semi_join(archive.read(), changes, keys), current_df, keys)
    return current_df.unionByName(archived_df, allowMissingColumns=True)


def collect_dates(date_col: Column) -> Column:
    """Aggregate distinct dates into a ``dates`` metric to observe during a write and decode with ``parse_dates``."""
    return F.concat_ws(" ", F.collect_set(date_col)).alias("dates")


def parse_dates(date_labels: str) -> list[str | None]:
    return [
        None if label == _NULL_DATE_LABEL else label for label in date_labels.split()
    ]


def get_partition_dates(table: Table, df: DataFrame) -> list[str | None]:
    """Return the distinct partition dates in ``df``. Safe to collect, as there is at most one row per day."""
    return [row[0] for row in df.select(table.row_date).distinct().collect()]


def move_to_archive(table: Table, location: str, is_expired: Column) -> Table:
    """Move rows matching ``is_expired`` to an archive, which later merges check to reject stale changes.

    The archive is written first. A failure between the writes leaves rows in both tables until the next run.
    """
    archive = Table(table.spark, location, table.layout)
    keys = table.layout.keys
    if table.marks.get(_ARCHIVE_PROPERTY, archive.location) != archive.location:
        raise ValueError(
            f"{table.location} is already archived to {table.marks[_ARCHIVE_PROPERTY]}"
        )
    current_df = table.read()
    archive.declare(current_df.schema)
    folders = table.folders_of(
        get_partition_dates(table, current_df.filter(is_expired))
    )
    affected_df = table.read_folders(folders)
    with staged(semi_join(archive.read(), current_df, keys), "in-both") as overlap_df:
        delete_and_insert(
            archive,
            get_partition_dates(archive, overlap_df),
            overlap_df,
            affected_df.filter(is_expired),
            checked=False,
        )
    retained_df = affected_df.filter(~is_true(is_expired))
    properties = {_ARCHIVE_PROPERTY: archive.location}
    table.replace_folders(
        folders, retained_df, operation="DELETE", checked=False, marks=properties
    )
    return archive


def remove_restored_from_archive(table: Table, changes: DataFrame) -> None:
    """Delete archived rows whose keys were restored by merging ``changes``. No-op if there is no archive."""
    keys = table.layout.keys
    archive = _get_archive_table(table)
    if archive is None:
        return
    matched_df = semi_join(table.read(), changes, keys)
    with staged(semi_join(archive.read(), matched_df, keys), "revived") as restored_df:
        if dates := get_partition_dates(archive, restored_df):
            delete_and_insert(
                archive,
                dates,
                restored_df,
                restored_df.limit(0),
                operation="DELETE",
                checked=False,
            )


def _date_label(table: Table) -> Column:
    return F.coalesce(table.row_date, F.lit(_NULL_DATE_LABEL))


def _get_archive_table(table: Table) -> Table | None:
    return (
        Table(table.spark, table.marks[_ARCHIVE_PROPERTY])
        if _ARCHIVE_PROPERTY in table.marks
        else None
    )
