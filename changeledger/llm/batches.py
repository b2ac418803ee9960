"""Partition and batch sizing helpers for Spark tasks and their Python workers."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def iter_slices_by_size(texts: pa.Array, slice_bytes: int = 4 << 20) -> Iterator[slice]:
    """Yield slices of roughly ``slice_bytes`` to bound intermediate memory use. Individual texts are never split."""
    slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // slice_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for start, end in pairwise([*starts, len(texts)]):
        yield slice(start, end)
    # Python workers are reused across tasks, and Arrow would otherwise hold its peak memory indefinitely.
    pa.default_memory_pool().release_unused()
