"""Read and write tables in the session catalog, regardless of table format.

Writes are delegated to the table format when it supports row-level operations. Plain file formats do not, so they
are rewritten to a new folder and the table location is updated in the catalog. Files are never deleted.
"""

from __future__ import annotations

import re
from itertools import dropwhile, takewhile
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changeledger.operators.merge import merge_changes
from changeledger.sources import files

FILE_FORMATS = frozenset({"avro", "csv", "json", "orc", "parquet"})

_REWRITE_SUFFIX = "-rewrite-"


class CatalogTable:
    """A named catalog table, created if missing. An existing table keeps its format and has missing columns added."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: str,
        table_format: str,
        partition_by: str | None = None,
    ):
        self.spark, self.name = spark, name
        if not spark.catalog.tableExists(name):
            partition_clause = (
                f"PARTITIONED BY ({partition_by})" if partition_by else ""
            )
            self._sql(
                f"CREATE TABLE IDENTIFIER(:name) ({schema}) USING {table_format} {partition_clause}"
            )
        elif missing_fields := [
            field
            for field in StructType.fromDDL(schema)
            if field.name not in self.read().columns
        ]:
            self._sql(
                f"ALTER TABLE IDENTIFIER(:name) ADD COLUMNS ({StructType(missing_fields).toDDL()})"
            )
        self._is_plain = self._detail("Provider").lower() in FILE_FORMATS

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def append(self, rows: DataFrame) -> None:
        if self._is_plain:
            self._in_table_order(rows).write.insertInto(self.name)
            self.spark.catalog.refreshTable(self.name)
        else:
            rows.writeTo(self.name).append()

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``. Partitioned plain-file tables are swapped one partition at a time.

        Rows are shuffled only to group them by table partition. Unpartitioned tables are written without a shuffle.
        """
        if not self._is_plain:
            rows.writeTo(self.name).overwrite(F.lit(True))
            return
        parent, _, folder_name = self._detail("Location").rstrip("/").rpartition("/")
        folder = files.allocate_unique_path(
            parent, folder_name.partition(_REWRITE_SUFFIX)[0] + _REWRITE_SUFFIX
        )
        rows = self._in_table_order(rows)
        partition_by = self._partition_columns()
        output_df = rows.hint("rebalance", *partition_by) if partition_by else rows
        output_df.write.save(folder, self._detail("Provider"), partitionBy=partition_by)
        self._sql("ALTER TABLE IDENTIFIER(:name) SET LOCATION :folder", folder=folder)
        if partition_by:
            self._move_partitions(folder)

    def merge(self, changes: DataFrame, key: str, guard: str) -> None:
        """Upsert ``changes`` (one row per key), updating matched rows only when the ``guard`` condition holds."""
        if self._is_plain:
            self.replace(
                merge_changes(self.read(), self._in_table_order(changes), key, guard)
            )
            return
        # ``mergeInto`` cannot alias its target, so the update condition must reference it by table name.
        target_name = self.name.rpartition(".")[2]
        assignments = {name: F.col(f"new.{name}") for name in changes.columns}
        writer = changes.alias("new").mergeInto(
            self.name, F.col(f"{target_name}.{key}") == assignments[key]
        )
        writer = writer.whenMatched(
            F.expr(re.sub(r"\bold\.", f"{target_name}.", guard))
        ).update(assignments)
        writer.whenNotMatched().insert(assignments).merge()

    def _move_partitions(self, folder: str) -> None:
        """Repoint existing partitions to ``folder``, then register new partitions and drop those missing from it."""
        for (partition,) in self._sql("SHOW PARTITIONS IDENTIFIER(:name)").collect():
            names, values = zip(
                *(map(unquote, part.split("=", 1)) for part in partition.split("/"))
            )
            partition_spec = ", ".join(
                f"`{name}` = :value{i}" for i, name in enumerate(names)
            )
            statement = f"ALTER TABLE IDENTIFIER(:name) PARTITION ({partition_spec}) SET LOCATION :folder"
            self._sql(
                statement,
                folder=f"{folder}/{partition}",
                **{f"value{i}": v for i, v in enumerate(values)},
            )
        self._sql("REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS")

    def _in_table_order(self, rows: DataFrame) -> DataFrame:
        """Select the table's columns in schema order, filling missing columns with nulls."""
        schema = self.spark.table(self.name).schema
        null_columns = {
            field.name: F.lit(None).cast(field.dataType)
            for field in schema
            if field.name not in rows.columns
        }
        return rows.withColumns(null_columns).select(schema.names)

    def _partition_columns(self) -> list[str]:
        """Parse partition columns from ``DESCRIBE``, since ``listColumns`` runs a Spark job for every few columns."""
        lines = [
            row.col_name for row in self._sql("DESCRIBE IDENTIFIER(:name)").collect()
        ]
        partition_section = takewhile(
            bool, dropwhile(lambda line: line != "# Partition Information", lines)
        )
        # Skip the section title and header row.
        return list(partition_section)[2:]

    def _detail(self, name: str) -> str:
        details = {
            row.col_name: row.data_type
            for row in self._sql("DESCRIBE EXTENDED IDENTIFIER(:name)").collect()
        }
        return details.get(name, "")

    def _sql(self, statement: str, **parameters: str) -> DataFrame:
        return self.spark.sql(statement, args={"name": self.name, **parameters})
