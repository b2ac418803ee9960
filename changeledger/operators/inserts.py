"""Simulate how the source database would handle staged inserts before they are sent.

Staged rows are identified and ordered by ``line_id``. A column counts as omitted if it is missing from the
staging table, or if its value is null and it is listed in the row's ``omitted_columns``.
"""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from changeledger.functions.compare import is_true
from changeledger.functions.ids import is_uuid, seeded_uuid
from changeledger.functions.times import timestamp_or_now
from changeledger.operators.merge import first_per_key, semi_join, anti_join
from changeledger.operators.skew import SkewProfile, salted_join
from changeledger.operators.slicing import SlicedGroups, running_min
from changeledger.spec import ColumnSpec, GeneratedDefault, TableSpec

LOADED = "LOADED"


def is_omitted(staged: DataFrame, column_name: str) -> Column:
    if column_name not in staged.columns:
        return F.lit(True)
    if "omitted_columns" not in staged.columns:
        return F.lit(False)
    return F.col(column_name).isNull() & is_true(
        F.array_contains("omitted_columns", column_name)
    )


def apply_defaults(
    staged: DataFrame,
    spec: TableSpec,
    now: datetime | None = None,
    seed: str | None = None,
) -> DataFrame:
    """Fill omitted columns with their defaults and add ``id_generated``. Explicit nulls stay null.

    Generated ids are random unless ``seed`` is given to make them reproducible.
    """
    generated_defaults = {
        GeneratedDefault.CLOCK: timestamp_or_now(now),
        GeneratedDefault.UUID: seeded_uuid(seed or uuid.uuid4().hex, F.col("line_id")),
    }
    column_exprs = {"id_generated": F.lit(False)}
    for column in spec.columns:
        staged_value = (
            F.col(column.name)
            if column.name in staged.columns
            else F.lit(None).cast(column.data_type)
        )
        default = generated_defaults.get(column.default, column.default)
        column_exprs[column.name] = F.when(
            is_omitted(staged, column.name), default
        ).otherwise(staged_value)
        if column.name == spec.key and column.default is GeneratedDefault.UUID:
            column_exprs["id_generated"] = is_omitted(staged, spec.key)
    return staged.withColumns(column_exprs)


def cast_to_source_types(staged: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast values as the source would store them: lowercase UUIDs and round numbers half away from zero.

    Also add a ``violations`` struct holding each column's rejection reason, or null if there is none.
    """
    columns = [column for column in spec.columns if column.name in staged.columns]
    type_violations = F.struct(
        *[_type_violation(column).alias(column.name) for column in columns]
    )
    typed_rows = staged.withColumns(
        {
            **{c.name: _cast_to_source_type(c) for c in columns},
            "violations": type_violations,
        }
    )
    all_violations = [
        F.coalesce(f"violations.{c.name}", _constraint_violation(c)).alias(c.name)
        for c in columns
    ]
    return typed_rows.withColumn("violations", F.struct(*all_violations))


def get_distinct_ids(df: DataFrame, column_name: str) -> DataFrame:
    """Return the distinct ids in lowercase, since UUIDs are case-insensitive."""
    return df.select(F.lower(column_name).alias(column_name)).distinct()


def find_existing_ids(existing: DataFrame, staged: DataFrame, key: str) -> DataFrame:
    """Return the distinct lowercase staged ids found in ``existing``. For a small load, that table is not shuffled."""
    return semi_join(
        existing.select(F.lower(key).alias(key)), get_distinct_ids(staged, key), [key]
    ).distinct()


def get_rows_to_insert(
    with_defaults: DataFrame, existing: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the rows to insert when conflicts are skipped: the first valid row for each id not in ``existing``."""
    valid_rows = cast_to_source_types(with_defaults, spec).filter(
        _value_violation(spec).isNull()
    )
    deduplicated = first_per_key(valid_rows, [spec.key], ["line_id"]).select(
        spec.column_names
    )
    return anti_join(
        deduplicated, find_existing_ids(existing, with_defaults, spec.key), [spec.key]
    )


def validate_inserts(
    with_defaults: DataFrame, existing: DataFrame, merchants: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return each staged row cast to the source types, with the ``outcome`` of inserting the rows in order.

    If a row duplicates the id of an earlier loaded row, ``conflicts_with`` holds the earlier row's ``line_id``.
    """
    typed_rows = cast_to_source_types(with_defaults, spec).select(
        "line_id", *spec.column_names, _value_violation(spec).alias("outcome")
    )
    known_merchants = get_distinct_ids(merchants, "merchant_id").withColumn(
        "merchant_known", F.lit(True)
    )
    existing_ids = find_existing_ids(existing, with_defaults, spec.key).withColumn(
        "key_taken", F.lit(True)
    )
    profile = SkewProfile(typed_rows, shared=[spec.key, "merchant_id", "line_id"])
    validated = salted_join(
        typed_rows, known_merchants, ["merchant_id"], ["line_id"], profile=profile
    )
    validated = salted_join(
        validated, existing_ids, [spec.key], ["line_id"], profile=profile
    )
    key_violation = F.when(F.isnull("merchant_known"), "UNKNOWN_MERCHANT").when(
        F.col("key_taken"), "KEY_EXISTS"
    )
    validated = validated.withColumn("outcome", F.coalesce("outcome", key_violation))

    key_groups = SlicedGroups(profile, [spec.key], ["line_id"])
    is_valid = F.col("outcome").isNull()
    with_first_line = key_groups.scan(
        validated, first_line=running_min(F.when(is_valid, F.col("line_id")))
    )
    is_duplicate = is_valid & (F.col("first_line") < F.col("line_id"))
    return with_first_line.select(
        "line_id",
        *spec.column_names,
        F.coalesce(
            "outcome", F.when(is_duplicate, "KEY_REPEATED"), F.lit(LOADED)
        ).alias("outcome"),
        F.when(is_duplicate, F.col("first_line")).alias("conflicts_with"),
    )


def _value_violation(spec: TableSpec) -> Column:
    """Return the row's value violation, if any. An overflow is cast to null but counts as a bad value, not a null one."""
    has_null = reduce(
        or_,
        (F.isnull(name) & F.isnull(f"violations.{name}") for name in spec.column_names),
    )
    has_violation = F.coalesce(
        *[f"violations.{name}" for name in spec.column_names]
    ).isNotNull()
    return F.when(has_null, "NULL_VALUE").when(has_violation, "BAD_VALUE")


def _cast_to_source_type(column: ColumnSpec) -> Column:
    return (
        F.lower(column.name)
        if column.is_uuid
        else F.col(column.name).try_cast(column.data_type)
    )


def _type_violation(column: ColumnSpec) -> Column:
    value = F.col(column.name)
    if column.is_uuid:
        return F.when(~is_uuid(value), "BAD_UUID")
    if column.max_length is not None:
        return F.when(F.length(value) > column.max_length, "TOO_LONG")
    if isinstance(column.data_type, DecimalType):
        return F.when(
            value.isNotNull() & _cast_to_source_type(column).isNull(), "OVERFLOW"
        )
    return F.lit(None).cast("string")


def _constraint_violation(column: ColumnSpec) -> Column:
    return (
        F.when(F.expr(column.check.broken_when), column.check.reason)
        if column.check
        else F.lit(None)
    )
