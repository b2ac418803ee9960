"""Feature expressions shared across models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def log_amount() -> Column:
    return F.log1p(F.abs(F.col("amount").cast("double")))


def smoothed_mean(
    total: Column, count: Column, prior: Column | float, prior_weight: float
) -> Column:
    """Return the mean with ``prior_weight`` pseudo-observations of ``prior``, so sparse groups stay near the prior."""
    observed_sum = F.coalesce(total, F.lit(0))
    observed_count = F.coalesce(count, F.lit(0))
    return (observed_sum + prior * prior_weight) / (observed_count + prior_weight)
