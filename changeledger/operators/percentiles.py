"""Exact percentiles for groups of any size.

Spark's exact percentile functions hold all of a group's values in one task's memory. This module instead
builds a histogram and computes cumulative frequencies slice by slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeledger.operators.slicing import SlicedGroups, group_sum, running_sum
from changeledger.sources.scratch import materialize


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return one row per group and distinct value, with its ``frequency``, ``extra_aggs`` and cumulative count.

    Group the result by the keys and aggregate with ``percentile``.
    """
    value_counts = df.groupBy(*keys, value_col).agg(
        F.count("*").alias("frequency"), *extra_aggs
    )
    histogram = materialize(value_counts, "histogram")
    frequency = F.col("frequency")
    groups = SlicedGroups(histogram, keys, [value_col])
    return groups.scan(
        histogram, at_or_below=running_sum(frequency), group_size=group_sum(frequency)
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return the smallest value with at least ``percent`` % of the group's rows at or below it (nearest rank)."""
    return F.min(
        F.when(
            F.col("at_or_below") * 100 >= F.col("group_size") * percent,
            F.col(value_col),
        )
    )
