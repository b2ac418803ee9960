"""Batch jobs on an ingested raw log. The ingestion stream owns the log, so these jobs never modify it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changeledger.operators.conform import image_field
from changeledger.operators.envelope import select_after_image_fields, parse_envelope
from changeledger.payments import RAW_LOG_SCHEMA, TRANSACTIONS
from changeledger.sources.commits import TableLayout
from changeledger.sources.tables import Table, read_table

RAW_LOG_LAYOUT = TableLayout(date_column="ingest_date")


def verify_log(spark: SparkSession, log: str, preview_rows: int = 20) -> DataFrame:
    """Print the log's stored schema and a preview, and return the main after-image fields for all rows."""
    log_df = read_table(spark, log)
    after_image_df = select_after_image_fields(log_df)
    log_df.printSchema()
    after_image_df.show(preview_rows, truncate=False)
    return after_image_df


def reparse_log(
    spark: SparkSession, log: str, destination: str, added_fields_ddl: str
) -> Table:
    """Reparse the raw JSON into a new log, extending the row image schema with ``added_fields_ddl``.

    Messages without a ``payload`` wrapper are also parsed. ``recovered`` flags rows that gained an ID by reparsing.
    """
    extended_schema = StructType(
        TRANSACTIONS.image_schema.fields + StructType.fromDDL(added_fields_ddl).fields
    )
    has_id = image_field(TRANSACTIONS.key).isNotNull()
    log_df = read_table(spark, log, RAW_LOG_SCHEMA).withColumn("had_id", has_id)
    reparsed_df = parse_envelope(log_df, extended_schema, accept_bare=True).withColumn(
        "recovered", has_id & ~F.col("had_id")
    )
    table = Table(spark, destination, RAW_LOG_LAYOUT)
    table.replace(reparsed_df.drop("had_id"))
    return table
