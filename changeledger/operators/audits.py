"""Audits for rows that violate the source database's constraints."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from changeledger.functions.compare import is_true
from changeledger.operators.inserts import (
    cast_to_source_types,
    is_omitted,
    find_existing_ids,
)
from changeledger.operators.skew import salted_join
from changeledger.spec import TableSpec


def union_table_findings(findings: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-table findings into one report with ``table_name`` as the first column."""
    labelled = [
        df.select(F.lit(name).alias("table_name"), "*") for name, df in findings.items()
    ]
    return reduce(DataFrame.unionByName, labelled)


def count_null_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count the nulls that no default would fill, for each required column present in ``df``."""
    count_exprs = []
    for column in spec.columns:
        if column.name in df.columns:
            uses_default = is_omitted(df, column.name) & F.lit(
                column.default is not None
            )
            count_exprs.append(
                F.count_if(F.isnull(column.name) & ~uses_default).alias(column.name)
            )
    totals = df.agg(F.count("*").alias("rows_checked"), *count_exprs)
    report = totals.unpivot("rows_checked", None, "column_name", "violations")
    return report.select("column_name", "rows_checked", "violations")


def find_key_conflicts(
    staged_rows: DataFrame, target: DataFrame, key: str
) -> DataFrame:
    """Find staged keys that are null, duplicated or already in the target. Skip rows whose key will be generated."""
    explicit_key_rows = staged_rows.filter(~is_omitted(staged_rows, key))
    key_counts = explicit_key_rows.groupBy(F.lower(key).alias(key)).agg(
        F.count("*").alias("line_count"),
        F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"),
    )
    joined = key_counts.join(
        find_existing_ids(target, staged_rows, key).withColumn(
            "in_target", F.lit(True)
        ),
        key,
        "left",
    )
    return (
        joined.withColumn("in_target", is_true("in_target"))
        .filter(F.isnull(key) | (F.col("line_count") > 1) | F.col("in_target"))
        .withColumnRenamed(key, "key_value")
    )


def find_domain_violations(staged_rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per staged value that violates its column's type or check constraint."""
    violations = cast_to_source_types(staged_rows, spec).select(
        "line_id", "violations.*"
    )
    return violations.unpivot("line_id", None, "column_name", "violation").filter(
        "violation IS NOT NULL"
    )


def find_orphans(
    children: DataFrame, child_key: str, parents: DataFrame, foreign_key: str
) -> DataFrame:
    """Find child rows with no matching parent. Rows with a null foreign key are ignored."""
    referencing_rows = children.dropna(subset=foreign_key)
    orphans = salted_join(
        referencing_rows,
        parents.select(foreign_key),
        [foreign_key],
        [child_key],
        "left_anti",
    )
    return orphans.select(children.columns)


def find_restricted_deletes(
    deletes: DataFrame, foreign_key: str, children: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the ``deletes`` (one row per parent) that are still referenced, with a count column per child table."""
    references = union_table_findings(
        {name: df.select(foreign_key) for name, df in children.items()}
    )
    count_exprs = [
        F.count_if(F.col("table_name") == name).alias(name) for name in children
    ]
    return deletes.join(references.groupBy(foreign_key).agg(*count_exprs), foreign_key)


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact completeness, cardinality and skew statistics for every column in a single scan."""
    string_columns = [
        (
            F.unix_micros(f.name)
            if isinstance(f.dataType, TimestampType)
            else F.col(f.name)
        )
        .cast("string")
        .alias(f.name)
        for f in df.schema
    ]
    grouped_values = (
        df.select(string_columns)
        .unpivot([], None, "column_name", "value")
        .groupBy("column_name", "value")
    )
    # Add a zero-count row per column so that every column is reported even when the table is empty.
    placeholder_rows = df.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(df.columns)).alias("column_name"), F.lit(0).alias("count")
    )
    value_counts = grouped_values.count().unionByName(
        placeholder_rows, allowMissingColumns=True
    )
    has_value = F.col("value").isNotNull()
    count = F.col("count")
    return value_counts.groupBy("column_name").agg(
        F.sum(count).alias("row_count"),
        F.sum(F.when(has_value, 0).otherwise(count)).alias("null_count"),
        F.count_if(has_value).alias("distinct_count"),
        F.max(F.when(has_value, count).otherwise(0)).alias("top_count"),
    )
