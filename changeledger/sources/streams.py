"""Streaming readers for broker messages and stored rows."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changeledger.payments import MESSAGE_SCHEMA
from changeledger.sources import files
from changeledger.sources.scratch import allocate_scratch_folder

KAFKA_SCHEME = "kafka://"
# By default, Spark skips files more than a week older than the newest one it has read, such as restored files.
NO_FILE_EXPIRY_OPTIONS = {"maxFileAge": "1000000d"}


def read_file_stream(
    spark: SparkSession, location: str, schema: StructType | str, **options: object
) -> DataFrame:
    """Read a Parquet folder or a single Parquet file as a stream, regardless of file age."""
    if files.is_file(spark, location):
        # Spark only streams from folders and globs, so use a glob that matches just this file.
        folder, _, name = files.qualify_path(spark, location).rpartition("/")
        location = f"{folder}/{{{name}}}"
    return (
        spark.readStream.schema(schema)
        .options(**{**NO_FILE_EXPIRY_OPTIONS, **options})
        .parquet(location)
    )


def read_message_stream(
    spark: SparkSession, source: str, topics: Iterable[str], **options: object
) -> DataFrame:
    """Stream broker messages from ``kafka://host:port[,host:port]`` or from Parquet files.

    Kafka is read from the earliest offsets and requires Spark's Kafka package. Unless ``failOnDataLoss=True`` is
    passed, offsets that expired before being read are skipped and left for ``find_offset_gaps`` to report. File
    sources are not filtered by topic.
    """
    if not source.startswith(KAFKA_SCHEME):
        return read_file_stream(spark, source, MESSAGE_SCHEMA, **options)
    reader = spark.readStream.format("kafka").options(
        **{**build_kafka_options(source, topics), **options}
    )
    return from_kafka_records(reader.load())


def build_kafka_options(source: str, topics: Iterable[str]) -> dict[str, str]:
    return {
        "kafka.bootstrap.servers": source.removeprefix(KAFKA_SCHEME),
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }


def from_kafka_records(records: DataFrame) -> DataFrame:
    return records.select(
        F.col("partition").cast("bigint").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        "topic",
        F.col("key").alias("message_key"),
        F.col("value").alias("message_value"),
        F.col("timestamp").alias("broker_ts"),
    )


def replay_as_stream(
    spark: SparkSession, location: str, schema: StructType | str, num_batches: int
) -> DataFrame:
    """Replay a stored backlog as a stream of roughly ``num_batches`` micro-batches, in no particular order.

    A file stream consumes whole files, so a backlog with too few files is first rewritten to a scratch folder as
    smaller ones.
    """
    backlog = spark.read.schema(schema).parquet(location)
    if len(backlog.inputFiles()) < num_batches:
        location = allocate_scratch_folder(spark, "replay")
        backlog.write.option(
            "maxRecordsPerFile", math.ceil(backlog.count() / num_batches)
        ).parquet(location)
        backlog = spark.read.schema(schema).parquet(location)
    return read_file_stream(
        spark,
        location,
        schema,
        maxFilesPerTrigger=math.ceil(len(backlog.inputFiles()) / num_batches),
    )
