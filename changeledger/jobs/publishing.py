"""Publish change events to a folder that emulates a broker topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeledger.operators.capture import encode_messages
from changeledger.payments import MESSAGE_SCHEMA, POSITION_COLUMNS
from changeledger.sources import files

# ``monotonically_increasing_id`` stores the row index within a partition in the low 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def publish_changes(
    events_df: DataFrame, key_column: str, topic: str, folder: str
) -> DataFrame:
    """Append events as messages for the landing job to stream, and return all messages in the folder.

    Each task writes one topic partition, continuing after that partition's last offset. The files also include
    each event's key and operation as plain columns for inspection. As with a broker, republishing the same
    events delivers duplicates, which leave the ledger's rows unchanged.
    """
    spark = events_df.sparkSession
    messages_df = encode_messages(events_df, key_column, topic).withColumns(
        {
            "source_partition": F.spark_partition_id().cast("bigint"),
            "source_offset": F.monotonically_increasing_id().bitwiseAND(
                _ROW_INDEX_MASK
            ),
            "broker_ts": F.current_timestamp(),
        }
    )
    if files.exists(spark, folder):
        published_df = (
            spark.read.schema(MESSAGE_SCHEMA)
            .parquet(folder)
            .filter(F.col("topic") == topic)
        )
        # Small enough to broadcast: one row per topic partition, regardless of message count.
        end_offsets_df = published_df.groupBy("source_partition").agg(
            (F.max("source_offset") + 1).alias("next_offset")
        )
        messages_df = messages_df.join(
            F.broadcast(end_offsets_df), "source_partition", "left"
        ).withColumn(
            "source_offset",
            F.col("source_offset") + F.coalesce("next_offset", F.lit(0)),
        )
    messages_df = messages_df.select(
        *POSITION_COLUMNS,
        "topic",
        "message_key",
        "message_value",
        "broker_ts",
        key_column,
        "cdc_operation",
    )
    messages_df.write.parquet(folder, mode="append")
    return spark.read.schema(messages_df.schema).parquet(folder)
