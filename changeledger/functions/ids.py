"""UUID validation and generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_uuid(text: Column) -> Column:
    return text.rlike(r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\z")


def seeded_uuid(seed: str, row_id: Column) -> Column:
    """Generate a deterministic UUID in version 4 format by hashing ``seed`` and ``row_id``.

    Unlike ``uuid()``, the result is stable when a failed task is retried with a different row order.
    """
    digest = F.sha2(F.concat_ws(":", F.lit(seed), row_id.cast("string")), 256)
    return F.regexp_replace(
        digest, r"^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-4$3-8$4-$5"
    )
