"""Parquet tables with atomic commits, so readers see either the old snapshot or the new one, never a mix.

Each write goes to a new folder, and no file is ever overwritten. The data becomes visible once a commit file
references the folder, so a job that stops before committing leaves the table unchanged. The folders listed in the
latest commit contain exactly the table's rows, so any Parquet reader can open them.

    <location>/commits/<version>.json
    <location>/data/written_in=<version>/attempt=<random>/[<date column>=<date>/]*.parquet
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Mapping
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changeledger.functions.times import epoch_ms_to_utc_date
from changeledger.operators.checks import (
    CheckViolation,
    require_no_violations,
    violation_count_exprs,
)
from changeledger.sources import files
from changeledger.sources.commits import COMMITS_FOLDER, Commit, CommitLog, TableLayout
from changeledger.sources.lease import require_lease

WRITTEN_IN_COLUMN = "written_in"
# Matches the table location in a full path. Stripping it leaves the relative folder path recorded in commits.
TABLE_ROOT_PATTERN = rf"^.*/(?=data/{WRITTEN_IN_COLUMN}=)"

_DATA_FOLDER = "data"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_commit_listeners: dict[Hashable, tuple[str, Callable[[], None]]] = {}


class Table:
    """A table snapshot, as of when it was opened or last written through this instance.

    Every write raises ``ConcurrentWriteError`` if another writer has committed since. Writes accept ``marks``,
    metadata that is committed with the rows. ``layout`` only applies to the write that creates the table.
    """

    def __init__(
        self, spark: SparkSession, location: str, layout: TableLayout | None = None
    ):
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self._log = CommitLog(spark, self.location)
        self._commit = self._log.latest()
        self.layout = self._commit.layout if self._commit else layout or TableLayout()

    @property
    def exists(self) -> bool:
        return self._commit is not None

    @property
    def version(self) -> int:
        return self._commit.table_version if self._commit else -1

    @property
    def marks(self) -> dict[str, Any]:
        return self._commit.marks if self._commit else {}

    @property
    def folders(self) -> list[str]:
        """The active data folders, relative to the table location, oldest first."""
        return self._commit.folders if self._commit else []

    @property
    def row_date(self) -> Column:
        """A row's partition date as an ISO string. Always null for an unpartitioned table."""
        if self.layout.dated_by:
            return epoch_ms_to_utc_date(F.expr(self.layout.dated_by)).cast("string")
        return (
            F.col(self.layout.date_column) if self.layout.date_column else F.lit(None)
        ).cast("string")

    def path(self, folder: str = _DATA_FOLDER) -> str:
        return f"{self.location}/{folder}"

    def folders_of(self, dates: Iterable[str | None]) -> list[str]:
        requested_dates = set(dates)
        return [
            folder
            for folder in self.folders
            if parse_partition_date(folder) in requested_dates
        ]

    def history(self, limit: int | None = None) -> DataFrame:
        """Return one row per commit, optionally for only the latest ``limit`` commits."""
        return self._log.history(range(self.version + 1)[-limit:] if limit else None)

    def read(self, with_version: bool = False) -> DataFrame:
        """Read the table. ``with_version`` adds ``written_in``, the version that wrote each row's file."""
        return self.read_folders(self.folders, with_version)

    def read_dates(self, dates: Iterable[str | None]) -> DataFrame:
        """Read the partitions for the given ISO dates, without listing files in any other partition."""
        return self.read_folders(self.folders_of(dates))

    def read_folders(self, folders: list[str], with_version: bool = False) -> DataFrame:
        if not self.exists:
            raise FileNotFoundError(f"No table has been published at {self.location}")
        schema = (
            self._schema.add(WRITTEN_IN_COLUMN, "long")
            if with_version
            else self._schema
        )
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path())
        return reader.load([self.path(folder) for folder in folders], "parquet").select(
            schema.names
        )

    def declare(self, schema: StructType | str) -> None:
        """Create an empty table if none exists, so it can be read before any rows arrive."""
        if not self.exists:
            self._require_vacant()
            self._publish("CREATE", [], _to_struct_type(schema), None, {})

    def replace(self, rows: DataFrame, **options: Any) -> None:
        """Overwrite the table with ``rows``. Accepts the same options as ``replace_folders``."""
        self.replace_folders(self.folders, rows, **{"operation": "WRITE", **options})

    def append(self, rows: DataFrame, **options: Any) -> None:
        self.replace_folders([], rows, **{"operation": "APPEND", **options})

    def replace_folders(
        self,
        folders: Iterable[str],
        rows: DataFrame,
        *,
        operation: str,
        checked: bool = True,
        marks: Mapping[str, Any] | None = None,
        metrics: Mapping[str, int] | None = None,
    ) -> None:
        """Remove ``folders`` from the table and add ``rows`` in a single commit, leaving other folders untouched.

        Use ``checked=False`` for rows that have already been validated. ``metrics`` are recorded in the history.
        If no folders change and there are no marks or metrics, the commit is skipped and no version is created.
        """
        removed_folders = set(folders)
        retained_folders = [
            folder for folder in self.folders if folder not in removed_folders
        ]
        if self.exists and operation != "WRITE":
            if set(rows.columns) != set(self._schema.names):
                raise ValueError(
                    f"{self.location} has the columns {self._schema.names}, not {rows.columns}"
                )
            rows = rows.to(self._schema)
        added_folders, row_count = self._write(
            rows, self.layout.checks if checked else {}
        )
        if (
            not self.exists
            or retained_folders + added_folders != self.folders
            or marks
            or metrics
        ):
            self._publish(
                operation,
                retained_folders + added_folders,
                rows.schema,
                marks,
                {"numOutputRows": row_count, **(metrics or {})},
            )

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Repartition by date to reduce the file count, while letting Spark split a date too large for one task."""
        if not self.layout.date_column:
            return rows
        # Rebalancing requires adaptive query execution, which is disabled for a stateful stream's micro-batches.
        if rows.sparkSession.conf.get("spark.sql.adaptive.enabled") != "true":
            return rows.repartition(self.row_date)
        return (
            rows.withColumn("_date", self.row_date)
            .hint("rebalance", "_date")
            .drop("_date")
        )

    @property
    def _schema(self) -> StructType:
        return StructType.fromJson(self._commit.schema)

    def _write(
        self, rows: DataFrame, checks: Mapping[str, str]
    ) -> tuple[list[str], int]:
        """Write ``rows`` to an uncommitted folder, counting rows and check violations in the same pass."""
        if not self.exists:
            self._require_vacant()
        # The "x" prefix stops Spark from inferring a numeric type for the attempt partition value.
        folder = files.allocate_unique_path(
            f"{self.path()}/{WRITTEN_IN_COLUMN}={self.version + 1}", "attempt=x"
        )
        observation = Observation()
        rows = (
            rows.withColumn(self.layout.date_column, self.row_date)
            if self.layout.dated_by
            else rows
        )
        observed = rows.observe(
            observation, F.count("*").alias("rows"), *violation_count_exprs(checks)
        )
        observed.write.parquet(folder, partitionBy=self.layout.date_column)
        try:
            require_no_violations(checks, observation.get, observation.get["rows"])
        except CheckViolation:
            files.remove(self.spark, folder)
            raise
        if not observation.get["rows"]:
            files.remove(self.spark, folder)
        return self._filled_folders(folder), observation.get["rows"]

    def _require_vacant(self) -> None:
        """Raise if the location contains other files, which a new table would hide from every reader."""
        if set(files.list_names(self.spark, self.location)) - {
            _DATA_FOLDER,
            COMMITS_FOLDER,
        }:
            raise FileExistsError(
                f"{self.location} already holds other files; choose an empty location"
            )

    def _filled_folders(self, folder: str) -> list[str]:
        relative_path = folder.removeprefix(f"{self.location}/")
        if self.layout.date_column:
            return [
                f"{relative_path}/{name}"
                for name in files.list_names(self.spark, folder)
                if "=" in name
            ]
        return [relative_path] if files.exists(self.spark, folder) else []

    def _publish(
        self,
        operation: str,
        folders: list[str],
        schema: StructType,
        marks: Mapping | None,
        metrics: Mapping[str, int],
    ) -> None:
        commit = Commit(
            table_version=self.version + 1,
            committed_at=datetime.now(UTC).isoformat(),
            operation=operation,
            operation_metrics={name: str(value) for name, value in metrics.items()},
            added_files=sorted(set(folders) - set(self.folders)),
            removed_files=sorted(set(self.folders) - set(folders)),
            folders=folders,
            schema=schema.toNullable().jsonValue(),
            layout=self.layout,
            marks={**self.marks, **(marks or {})},
        )
        require_lease(self.location)
        self._log.add(commit)
        self._commit = commit
        for location, callback in list(_commit_listeners.values()):
            if location == self.location:
                callback()


def register_commit_listener(
    listener_id: Hashable, table: Table, callback: Callable[[], None]
) -> None:
    """Run ``callback`` whenever this process commits to the table. Each listener watches one table at a time."""
    _commit_listeners[listener_id] = table.location, callback


def parse_partition_date(folder: str) -> str | None:
    """Return the ISO partition date in a folder path, if any."""
    name, _, value = folder.rpartition("/")[2].partition("=")
    return None if name == "attempt" or value == _NULL_PARTITION else value


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in _to_struct_type(schema)
    ]
    return spark.range(0).select(null_columns).limit(0)


def read_table(
    spark: SparkSession,
    location: str,
    schema: StructType | str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a table's latest snapshot, falling back to plain files in any format Spark supports."""
    table = Table(spark, location)
    return (
        table.read() if table.exists else spark.read.load(location, file_format, schema)
    )


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
