"""Change data capture from table snapshots, for an initial load or when the database log is lost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeledger.functions.json_text import to_lossless_json
from changeledger.operators.envelope import PARSED_COLUMNS
from changeledger.operators.merge import join_versions

# CDC operation codes.
CREATE = "c"
UPDATE = "u"
DELETE = "d"
SNAPSHOT = "r"


def capture_changes(old: DataFrame, new: DataFrame, key: str, ts_ms: int) -> DataFrame:
    """Diff the ``old`` and ``new`` snapshots into change events. Intermediate states are not captured."""
    before, after = F.col("old"), F.col("new")
    changed = join_versions(old, new, [key], "full_outer").filter(
        ~before.eqNullSafe(after)
    )
    return changed.select(
        key,
        F.when(before.isNull(), CREATE)
        .when(after.isNull(), DELETE)
        .otherwise(UPDATE)
        .alias("cdc_operation"),
        F.lit(ts_ms).cast("bigint").alias("source_ts_ms"),
        before.alias("before_image"),
        after.alias("after_image"),
    )


def build_snapshot_events(df: DataFrame, key: str, ts_ms: int) -> DataFrame:
    """Convert each row to a snapshot event with the same schema as the output of ``capture_changes``."""
    return df.select(
        key,
        F.lit(SNAPSHOT).alias("cdc_operation"),
        F.lit(ts_ms).cast("bigint").alias("source_ts_ms"),
        F.lit(None).cast(df.schema).alias("before_image"),
        F.struct("*").alias("after_image"),
    )


def encode_messages(events: DataFrame, key: str, topic: str) -> DataFrame:
    """Add ``topic`` and the JSON-serialized ``message_key`` and ``message_value`` to each event."""
    payload = F.struct(
        *[F.col(name).alias(json_field) for name, json_field in PARSED_COLUMNS.items()]
    )
    return events.withColumns(
        {
            "topic": F.lit(topic),
            "message_key": to_lossless_json(
                F.struct(F.struct(key).alias("payload"))
            ).cast("binary"),
            "message_value": to_lossless_json(F.struct(payload.alias("payload"))).cast(
                "binary"
            ),
        }
    )
