"""Streaming deduplication that tolerates heavily skewed keys."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(df: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate a stream on ``keys``, across micro-batches and restarts. Nulls compare as equal.

    Streaming deduplication has no map-side step, so one task would receive every duplicate of a row. No built-in
    operator reduces a stream without keeping state, so each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "place", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("place", "min")]
            )
            yield (
                batch
                if len(first_indices) == len(batch)
                else batch.take(first_indices["place_min"].combine_chunks())
            )

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(keys)
