"""Deduplicate changes and upsert them into a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeledger.functions.compare import is_true, fields_equal

INSERT = "insert"
UPDATE = "update"
IGNORE = "ignore"

# Merge guards: SQL conditions under which a change (``new``) replaces the matching target row (``old``).

# For full batch runs. A null timestamp on either side prevents the update.
NOT_OLDER_CONDITION = "new.source_ts_ms >= old.source_ts_ms"

# For incremental runs. Rows loaded from the log are compared by the full change order, so the
# result matches a single run over the whole log, regardless of batch boundaries.
LATER_IN_LOG_CONDITION = f"""
    CASE WHEN old.source_offset IS NULL THEN {NOT_OLDER_CONDITION}
         ELSE (new.source_ts_ms, new.source_offset, new.source_partition)
           >= (old.source_ts_ms, old.source_offset, old.source_partition) END"""


def first_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. Spark also applies the limit before the shuffle, so hot keys cause no skew."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def latest_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, sorting by ``order_by`` descending with nulls last."""
    return first_per_key(df, keys, [F.desc_nulls_last(name) for name in order_by])


def anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], nullable: bool = False
) -> DataFrame:
    """Return ``left`` rows with no matching key in ``right``. The join is null-safe only if ``nullable``."""
    return _filter_by_keys(left, right, keys, nullable, "left_anti")


def semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], nullable: bool = False
) -> DataFrame:
    """Return ``left`` rows with a matching key in ``right``. Avoids a shuffle if Spark broadcasts ``right``."""
    return _filter_by_keys(left, right, keys, nullable, "left_semi")


def drop_soft_deleted(df: DataFrame) -> DataFrame:
    """Filter out soft-deleted rows. A null flag is treated as not deleted."""
    return df.filter("is_deleted IS NULL OR NOT is_deleted")


def join_versions(
    old: DataFrame, new: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join ``new`` to ``old`` on non-null keys, returning the keys and each side's full row as a struct."""
    new_side = new.select(*keys, F.struct("*").alias("new"))
    return new_side.join(old.select(*keys, F.struct("*").alias("old")), list(keys), how)


def merge_action(key: str, guard: str) -> Column:
    """Return the merge action for a pair's ``new`` row. Unmatched keys are inserted, even for deletes."""
    return (
        F.when(F.col(f"old.{key}").isNull(), INSERT)
        .when(F.expr(guard), UPDATE)
        .otherwise(IGNORE)
    )


def get_upsert_pairs(
    target: DataFrame, changes: DataFrame, key: str, guard: str = NOT_OLDER_CONDITION
) -> DataFrame:
    """Return the ``old`` and ``new`` rows for each key that merging ``changes`` (one per key) would upsert.

    Materialize ``changes`` first: Spark only avoids shuffling ``target`` if it knows that ``changes`` is small.
    """
    pairs = join_versions(semi_join(target, changes, [key]), changes, [key], "left")
    return pairs.filter(merge_action(key, guard) != IGNORE)


def merge_changes(
    target: DataFrame, changes: DataFrame, key: str, guard: str = NOT_OLDER_CONDITION
) -> DataFrame:
    """Return ``target`` with ``changes`` (one per key) upserted. Rows are replaced in full, never removed."""
    pairs = join_versions(target, changes, [key], "full_outer")
    use_new = F.col(f"new.{key}").isNotNull() & is_true(
        merge_action(key, guard) != IGNORE
    )
    return pairs.select(
        [
            F.when(use_new, F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c)
            for c in target.columns
        ]
    )


def _filter_by_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], nullable: bool, how: str
) -> DataFrame:
    if not nullable:
        return left.join(right.select(*keys), list(keys), how).select(left.columns)
    return left.alias("kept").join(
        right.select(*keys).alias("other"), fields_equal("kept", "other", keys), how
    )
