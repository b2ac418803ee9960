"""Ordered window functions for skewed data.

Spark processes all rows of a window partition in one task. ``SlicedGroups`` samples the rows and
range-partitions each oversized group into contiguous slices. The window function is then evaluated per slice
and adjusted using one summary row per slice.

Slice boundaries only affect partitioning, so results are exact regardless of the sample. When no group is
oversized, a regular window is used.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from changeledger.functions.compare import fields_equal
from changeledger.functions.json_text import LOSSLESS_JSON_OPTIONS, to_lossless_json
from changeledger.operators.skew import SkewProfile, KeySample, key_hash_in
from changeledger.sources.scratch import materialize

_slice_names = (f"_slice_{n}" for n in itertools.count())


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed for evaluation over slices.

    ``within`` computes a row's result within its slice. ``summary`` aggregates a slice to one value, given each
    row's sort key. ``across`` applies a window over those summaries, and ``combine`` merges the two results.
    """

    value: Column
    within: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]
    backwards: bool = False


def previous(*col_names: str) -> WindowMeasure:
    """Return a lag measure: a struct of the previous row's columns, null for a group's first row."""
    return _offset_measure(col_names, F.lag, F.max_by)


def next_row(*col_names: str) -> WindowMeasure:
    """Return a lead measure: a struct of the next row's columns, null for a group's last row."""
    return _offset_measure(col_names, F.lead, F.min_by)


def running_sum(value: Column) -> WindowMeasure:
    """Return a measure for the cumulative sum up to and including the current row."""
    return _running_measure(
        value, F.sum, lambda local, prefix: F.coalesce(local + prefix, local, prefix)
    )


def running_max(value: Column) -> WindowMeasure:
    return _running_measure(value, F.max, F.greatest)


def running_min(value: Column, backwards: bool = False) -> WindowMeasure:
    """Return a measure for the minimum through the current row or, if ``backwards``, from it to the group's end."""
    return _running_measure(value, F.min, F.least, backwards)


def group_sum(value: Column) -> WindowMeasure:
    """Return a measure for the sum over the row's entire group."""
    full_sum = _aggregate_over_frame(F.sum, Window.unboundedFollowing)
    return WindowMeasure(
        value,
        full_sum,
        lambda v, _: F.sum(v),
        full_sum,
        lambda local, total: F.coalesce(total, local),
    )


def _offset_measure(
    col_names: Sequence[str], offset_fn: Callable, boundary_agg: Callable
) -> WindowMeasure:
    def apply_offset(value: Column, window: WindowSpec) -> Column:
        return offset_fn(value).over(window)

    return WindowMeasure(
        F.struct(*col_names), apply_offset, boundary_agg, apply_offset, F.coalesce
    )


def _running_measure(
    value: Column, agg_fn: Callable, combine_fn: Callable, backwards: bool = False
) -> WindowMeasure:
    running_agg = _aggregate_over_frame(agg_fn, Window.currentRow)
    prefix_agg = _aggregate_over_frame(agg_fn, -1)
    return WindowMeasure(
        value, running_agg, lambda v, _: agg_fn(v), prefix_agg, combine_fn, backwards
    )


def _aggregate_over_frame(
    agg_fn: Callable, frame_end: int
) -> Callable[[Column, WindowSpec], Column]:
    return lambda value, window: agg_fn(value).over(
        window.rowsBetween(Window.unboundedPreceding, frame_end)
    )


class SlicedGroups:
    """Groups by ``keys``, sorted ascending by ``order_by`` (nulls first), with oversized groups split into slices.

    ``profile`` is counted and sampled eagerly. It only needs a distribution similar to the rows processed later,
    so pass the cheapest DataFrame that has the key and sort columns. Rows that tie on all sort columns share a
    slice. Results keep a helper column with the slice id, which lets later steps reuse the same shuffle.
    """

    def __init__(
        self,
        profile: DataFrame | SkewProfile,
        keys: Sequence[str],
        order_by: Sequence[str],
    ):
        self.keys, self.order = list(keys), list(order_by)
        self.slice_column = next(_slice_names)
        self._point = F.struct(F.xxhash64(*keys).alias("key_hash"), *order_by)
        sample = (
            profile if isinstance(profile, SkewProfile) else SkewProfile(profile)
        ).sample
        boundaries = _compute_slice_boundaries(sample, self._point) if sample else []
        self._cut_count = len(boundaries)
        if boundaries:
            boundaries_json = F.lit(
                "[" + ",".join(json_text for _, json_text in boundaries) + "]"
            )
            boundary_type = sample.rows.select(self._point).schema[0].dataType
            self._cuts = F.sort_array(
                F.from_json(
                    boundaries_json, ArrayType(boundary_type), LOSSLESS_JSON_OPTIONS
                )
            )
            self._is_cut = key_hash_in(keys, {key_hash for key_hash, _ in boundaries})

    def scan(self, rows: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add each measure as a column named after its keyword argument."""
        if not self._cut_count:
            return self._within(rows, self.keys, measures)
        rows, partition_cols = self._with_slice(rows), [*self.keys, self.slice_column]
        sort_key = F.struct(*self.order)
        summaries = (
            rows.filter(self._is_cut)
            .groupBy(*partition_cols)
            .agg(
                *[
                    m.summary(m.value, sort_key).alias(name)
                    for name, m in measures.items()
                ]
            )
        )
        adjustments = summaries.withColumns(
            {
                name: m.across(
                    F.col(name), _build_window_spec(self.keys, partition_cols[-1:], m)
                )
                for name, m in measures.items()
            }
        )
        # The broadcast is small: one row per slice, and ``SkewProfile`` caps the number of slices.
        joined = (
            self._within(rows, partition_cols, measures)
            .alias("own")
            .join(
                F.broadcast(adjustments.alias("carried")),
                fields_equal("own", "carried", partition_cols),
                "left",
            )
        )
        return joined.select(
            *[f"own.{name}" for name in rows.columns if name not in measures],
            *[
                m.combine(F.col(f"own.{n}"), F.col(f"carried.{n}")).alias(n)
                for n, m in measures.items()
            ],
        )

    def _within(
        self,
        rows: DataFrame,
        partition_cols: list[str],
        measures: dict[str, WindowMeasure],
    ) -> DataFrame:
        return rows.withColumns(
            {
                n: m.within(m.value, _build_window_spec(partition_cols, self.order, m))
                for n, m in measures.items()
            }
        )

    def _with_slice(self, rows: DataFrame) -> DataFrame:
        """Add the slice id if missing and materialize the rows, since every scan rereads them for its summaries."""
        if self.slice_column in rows.columns:
            return rows
        slice_id = F.when(self._is_cut, self._cuts_passed()).otherwise(0)
        return materialize(rows.withColumn(self.slice_column, slice_id), "slices")

    def _cuts_passed(self) -> Column:
        """Count the slice boundaries at or before each row using binary search."""
        steps = F.lit(
            [2**power for power in reversed(range(self._cut_count.bit_length()))]
        )

        def binary_search(sort_key: Column) -> Column:
            return F.aggregate(
                steps,
                F.lit(0),
                lambda n, step: F.when(
                    F.get(self._cuts, n + step - 1) <= sort_key, n + step
                ).otherwise(n),
            )

        # Pass the sort key as a lambda argument so it is evaluated once per row rather than at every step.
        return F.transform(F.array(self._point), binary_search)[0]


def _build_window_spec(
    partition_cols: Sequence[str], order_by: Sequence[str], measure: WindowMeasure
) -> WindowSpec:
    direction = F.desc if measure.backwards else F.asc
    return Window.partitionBy(*partition_cols).orderBy(*map(direction, order_by))


def _compute_slice_boundaries(
    sample: KeySample, sort_key: Column
) -> list[tuple[int, str]]:
    """Return the key hash and JSON-encoded sort key at which each new slice starts."""
    window = Window.partitionBy("point.key_hash")
    row_index = F.row_number().over(window.orderBy("point")) - 1
    starts_slice = (row_index > 0) & (F.pmod(row_index, sample.per_slice) == 0)
    is_hot = F.count("*").over(window) > sample.hot_above
    boundaries = (
        sample.rows.select(sort_key.alias("point"))
        .withColumn("is_cut", is_hot & starts_slice)
        .filter("is_cut")
    )
    return boundaries.select(
        "point.key_hash", to_lossless_json(F.col("point"))
    ).collect()
