"""Row history: SCD Type 2 versions, field-level changes, state transitions and net changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeledger.functions.compare import is_true, fields_equal
from changeledger.operators.capture import UPDATE
from changeledger.operators.conform import image_field
from changeledger.operators.percentiles import percentile, rank_distinct_values
from changeledger.operators.slicing import (
    SlicedGroups,
    next_row,
    previous,
    running_max,
    running_sum,
)
from changeledger.payments import CHANGE_ORDER, POSITION_COLUMNS, TRANSACTIONS

_KEY = TRANSACTIONS.key
_AUDITED_FIELDS = ["merchant_id", "amount", "currency", "status", "created_at"]


def build_version_history(
    changes: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build the SCD Type 2 history of ``tracked_columns`` per key, with each version valid until the next.

    Changes without a timestamp are dropped. Of a key's changes in the same millisecond, only the last is kept.
    """
    valid_changes = changes.filter("source_ts_ms IS NOT NULL").select(
        key, *CHANGE_ORDER, *tracked_columns
    )
    key_groups = SlicedGroups(valid_changes, [key], CHANGE_ORDER)
    latest_per_ms = key_groups.scan(valid_changes, next=next_row("source_ts_ms"))
    latest_per_ms = latest_per_ms.filter(
        "next.source_ts_ms IS DISTINCT FROM source_ts_ms"
    )
    version_starts = key_groups.scan(latest_per_ms, before=previous(*tracked_columns))
    version_starts = version_starts.filter(
        ~F.col("before").eqNullSafe(F.struct(*tracked_columns))
    )
    versions = key_groups.scan(
        version_starts, number=running_sum(F.lit(1)), next=next_row("source_ts_ms")
    )
    return versions.select(
        key,
        F.col("number").cast("int").alias("version_number"),
        *tracked_columns,
        F.col("source_ts_ms").alias("valid_from_ms"),
        F.col("next.source_ts_ms").alias("valid_to_ms"),
    )


def join_version_as_of(
    df: DataFrame, versions: DataFrame, key: str, at: str, row_id: str
) -> DataFrame:
    """Add a ``version`` struct holding the key's latest version with ``valid_from`` at or before the row's ``at``.

    This as-of join unions rows with versions and forward-fills each version in time order, so the cost per
    key scales with the sum of its row and version counts rather than their product.
    """
    attribute_columns = [
        name for name in versions.columns if name not in (key, "valid_from")
    ]
    version_starts = versions.dropna(subset=[key, "valid_from"]).select(
        key,
        F.col("valid_from").alias("_at"),
        F.struct("valid_from", *attribute_columns).alias("version"),
    )
    # Versions have a null ``_row`` and nulls sort first, so a version precedes rows with the same timestamp.
    events = df.withColumns({"_at": F.col(at), "_row": F.xxhash64(row_id)})
    events = events.unionByName(version_starts, allowMissingColumns=True)
    forward_filled = SlicedGroups(events, [key], ["_at", "_row"]).scan(
        events, version=running_max(F.col("version"))
    )
    return forward_filled.filter("_row IS NOT NULL").select(*df.columns, "version")


def extract_field_changes(log: DataFrame) -> DataFrame:
    """Return one row per update and changed field, with old and new values as strings. Amounts use four decimals."""

    def format_field(image: str, name: str) -> Column:
        value = F.col(f"{image}.{name}")
        return (
            value.try_cast(TRANSACTIONS.schema[name].dataType).cast("string")
            if name == "amount"
            else value
        )

    comparisons = [
        F.struct(
            F.lit(name).alias("field_name"),
            format_field("before_image", name).alias("old_value"),
            format_field("after_image", name).alias("new_value"),
        )
        for name in _AUDITED_FIELDS
    ]
    updates = log.filter(
        (F.col("cdc_operation") == UPDATE)
        & F.isnotnull("before_image")
        & F.isnotnull("after_image")
    )
    fields = updates.select(
        *POSITION_COLUMNS,
        image_field(_KEY).alias(_KEY),
        "source_ts_ms",
        F.inline(F.array(*comparisons)),
    )
    changed_fields = fields.filter("old_value IS DISTINCT FROM new_value")
    return changed_fields.select(
        *POSITION_COLUMNS, "field_name", _KEY, "source_ts_ms", "old_value", "new_value"
    )


def compute_transition_times(changes: DataFrame) -> DataFrame:
    """Compute transition counts and duration statistics per merchant and pair of transaction states."""
    state = (
        F.when(F.col("is_deleted"), "DELETED").otherwise(F.col("status")).alias("state")
    )
    states = changes.select(_KEY, *CHANGE_ORDER, "merchant_id", state).dropna(
        subset=["state", "source_ts_ms"]
    )
    key_groups = SlicedGroups(states, [_KEY], CHANGE_ORDER)
    state_starts = key_groups.scan(states, before=previous("state")).filter(
        "before.state IS DISTINCT FROM state"
    )
    transitions = key_groups.scan(
        state_starts, before=previous("state", "source_ts_ms")
    ).filter("before IS NOT NULL")
    durations = transitions.select(
        "merchant_id",
        F.col("before.state").alias("from_state"),
        F.col("state").alias("to_state"),
        (F.col("source_ts_ms") - F.col("before.source_ts_ms")).alias("duration_ms"),
    )
    group_keys = ["merchant_id", "from_state", "to_state"]
    return (
        rank_distinct_values(durations, group_keys, "duration_ms")
        .groupBy(group_keys)
        .agg(
            F.sum("frequency").alias("transitions"),
            percentile("duration_ms", 50).alias("median_ms"),
            percentile("duration_ms", 95).alias("p95_ms"),
            F.max("duration_ms").alias("max_ms"),
        )
    )


def compute_net_changes(row_pairs: DataFrame) -> DataFrame:
    """Convert ``old``/``new`` ledger row pairs to change data feed events for consumers of the non-deleted rows."""
    columns = TRANSACTIONS.column_names
    was_live, is_live = (
        F.isnotnull(f"{side}.{_KEY}") & ~is_true(f"{side}.is_deleted")
        for side in ("old", "new")
    )
    has_changed = ~fields_equal("old", "new", columns)
    old_change_type = F.when(was_live & ~is_live, "delete").when(
        was_live & has_changed, "update_preimage"
    )
    new_change_type = F.when(is_live & ~was_live, "insert").when(
        is_live & has_changed, "update_postimage"
    )
    events = [
        F.struct(
            change_type.alias("change_type"), *[f"{side}.{name}" for name in columns]
        )
        for side, change_type in (("old", old_change_type), ("new", new_change_type))
    ]
    return row_pairs.select(F.inline(F.array(*events))).filter(
        "change_type IS NOT NULL"
    )
