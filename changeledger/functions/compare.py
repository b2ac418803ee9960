"""Null-safe comparisons: null equals null and differs from any non-null value."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def fields_equal(left: str, right: str, fields: Iterable[str]) -> Column:
    """Check whether two structs, or two aliased sides of a join, are equal on all ``fields``."""
    return reduce(
        and_,
        (
            F.col(f"{left}.{field}").eqNullSafe(F.col(f"{right}.{field}"))
            for field in fields
        ),
    )


def differing_fields(left: str, right: str, fields: Iterable[str]) -> Column:
    """Return the comma-separated names of the ``fields`` that differ between ``left`` and ``right``."""
    return F.concat_ws(
        ",", *[F.when(~fields_equal(left, right, [field]), field) for field in fields]
    )


def is_true(condition: Column | str) -> Column:
    """Evaluate ``condition``, treating null as false."""
    return F.coalesce(condition, F.lit(False))
