"""Detect hot keys and mitigate join skew with salting.

Hot keys are detected by sampling. They only affect partitioning, so results are exact regardless of the
sample. When there are no hot keys, a regular join is used.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeledger.sources.scratch import materialize

ROWS_PER_SLICE_SETTING = "spark.changeledger.rowsPerSlice"

_MIN_ROWS_PER_SLICE = 50_000
_MAX_ROWS_PER_KEY = 8_000_000
_SAMPLES_PER_SLICE = 20
# Caps the hot key metadata that is collected or broadcast. Larger tables get larger slices instead.
_MAX_SLICES = 20_000


class KeySample(NamedTuple):
    """Sampled ``rows``. A key with over ``hot_above`` samples is hot; ``per_slice`` samples represent one slice."""

    rows: DataFrame
    per_slice: int
    hot_above: int


class SkewProfile:
    """A lazily computed sample for hot key detection. The rows are counted only once, on first use.

    To reuse it across steps, pass the columns they need as ``shared``: the sample is then materialized once.
    """

    def __init__(self, rows: DataFrame, shared: Sequence[str] = ()):
        self.rows, self._shared = rows, list(shared)

    @cached_property
    def sample(self) -> KeySample | None:
        """The key sample, or None if there are too few rows for any key to be hot."""
        row_count = self.rows.count()
        slice_size, hot_threshold = _compute_skew_thresholds(
            self.rows.sparkSession, row_count
        )
        if row_count <= hot_threshold:
            return None
        samples_per_slice = min(_SAMPLES_PER_SLICE, slice_size)
        sampled = self.rows.sample(samples_per_slice / slice_size, seed=0)
        sampled = (
            materialize(sampled.select(self._shared), "profile")
            if self._shared
            else sampled
        )
        return KeySample(
            sampled, samples_per_slice, samples_per_slice * hot_threshold // slice_size
        )


def salted_join(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "left",
    profile: SkewProfile | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting hot keys with a hash of ``salt_cols``.

    Only dimension rows with hot keys are replicated, once per salt. Hot keys are detected from ``profile``, or
    from ``rows`` by default. Detection is skipped if the dimension fits Spark's auto-broadcast threshold.
    """
    num_salts = (
        None
        if _will_be_broadcast(dimension)
        else _salts_per_key(profile or SkewProfile(rows), keys)
    )
    if num_salts is None:
        return rows.join(dimension, list(keys), how)
    salted = rows.withColumn("_salt", F.pmod(F.hash(*salt_cols), num_salts))
    replicated = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def key_hash_in(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    """Check whether the keys' ``xxhash64`` is in ``hashes``. ``isin`` would make one JVM call per value."""
    return F.expr(
        f"xxhash64({', '.join(keys)}) IN ({', '.join(f'{value}L' for value in sorted(hashes))})"
    )


def _will_be_broadcast(rows: DataFrame) -> bool:
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def _salts_per_key(profile: SkewProfile, keys: Sequence[str]) -> Column | None:
    """Return each key's salt count: about one per slice, as a power of two so that few set lookups are needed."""
    if (sample := profile.sample) is None:
        return None
    hot_keys = (
        sample.rows.groupBy(F.xxhash64(*keys))
        .count()
        .filter(F.col("count") > sample.hot_above)
    )
    hashes_by_num_salts = defaultdict(list)
    for key_hash, count in hot_keys.collect():
        hashes_by_num_salts[2 ** (count // sample.per_slice).bit_length()].append(
            key_hash
        )
    cases = [
        F.when(key_hash_in(keys, hashes), num_salts)
        for num_salts, hashes in sorted(hashes_by_num_salts.items())
    ]
    return F.coalesce(*cases, F.lit(1)) if cases else None


def _compute_skew_thresholds(spark: SparkSession, row_count: int) -> tuple[int, int]:
    """Return the slice size and the hot key threshold, both in rows.

    A key with less than one core's share of the rows causes no straggler, so splitting it would only add overhead.
    """
    configured_size = spark.conf.get(ROWS_PER_SLICE_SETTING, None)
    if configured_size:
        slice_size = hot_threshold = int(configured_size)
    else:
        hot_threshold = min(
            row_count // spark.sparkContext.defaultParallelism, _MAX_ROWS_PER_KEY
        )
        slice_size = max(hot_threshold // 4, _MIN_ROWS_PER_SLICE)
    slice_size = max(slice_size, row_count // _MAX_SLICES)
    return slice_size, max(hot_threshold, slice_size)
