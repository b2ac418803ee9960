"""Table commit log. Each commit file is one history entry, and the latest lists the table's active folders."""

from __future__ import annotations

import json
from bisect import bisect_left
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from changeledger.sources import files

COMMITS_FOLDER = "commits"
HISTORY_SCHEMA = (
    "table_version bigint, committed_at timestamp, operation string, operation_metrics string, "
    "added_files array<string>, removed_files array<string>"
)


class ConcurrentWriteError(RuntimeError):
    """Another writer committed a new version after this writer read the table."""


@dataclass(frozen=True)
class TableLayout:
    """Table properties that are fixed at creation.

    ``keys`` are the merge keys. If ``date_column`` is set, the table is partitioned by date. It refers to a data
    column unless ``dated_by`` provides a SQL expression for the row timestamp in epoch milliseconds, in which case
    it only names the partition folders. ``checks`` are named SQL constraints that every new row must satisfy.
    """

    keys: list[str] = field(default_factory=list)
    nullable_keys: bool = False
    date_column: str | None = None
    dated_by: str | None = None
    checks: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version.

    ``marks`` holds job metadata committed together with the data, such as the last applied batch. It is
    carried forward to later versions.
    """

    table_version: int
    committed_at: str
    operation: str
    operation_metrics: dict[str, str]
    added_files: list[str]
    removed_files: list[str]
    folders: list[str]
    schema: dict[str, Any]
    layout: TableLayout
    marks: dict[str, Any]


class CommitLog:
    def __init__(self, spark: SparkSession, table_location: str):
        self._spark = spark
        self.folder = f"{table_location}/{COMMITS_FOLDER}"

    def latest(self) -> Commit | None:
        """Return the latest commit, or None if the log is empty.

        Versions are contiguous from 0, so a binary search avoids listing the folder.
        """
        upper_bound = 1
        while not self._is_missing(upper_bound - 1):
            upper_bound *= 2
        commit_count = bisect_left(
            range(upper_bound - 1), True, lo=upper_bound // 2, key=self._is_missing
        )
        return self.get(commit_count - 1) if commit_count else None

    def get(self, version: int) -> Commit:
        record = json.loads(files.read_text(self._spark, self._path(version)))
        return Commit(**{**record, "layout": TableLayout(**record["layout"])})

    def add(self, commit: Commit) -> None:
        path = self._path(commit.table_version)
        if not files.create_text_atomic(self._spark, path, json.dumps(asdict(commit))):
            raise ConcurrentWriteError(f"{path} was written by someone else")

    def history(self, versions: range | None = None) -> DataFrame:
        paths = (
            [self.folder]
            if versions is None
            else [self._path(version) for version in versions]
        )
        return self._spark.read.schema(HISTORY_SCHEMA).json(paths)

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:010d}.json"

    def _is_missing(self, version: int) -> bool:
        return not files.exists(self._spark, self._path(version))
