"""Approximate aggregations that merge fixed-size sketches instead of shuffling rows."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeledger.operators.conform import image_field
from changeledger.operators.merge import drop_soft_deleted

_KEY_KINDS = ("transaction", "merchant")

# A rank error of about 0.15% at 99% confidence; results are exact for groups below this size.
_QUANTILE_SKETCH_SIZE = 2000
# 2**15 registers, for a relative standard error of about 0.6%.
_DISTINCT_SKETCH_BITS = 15


def estimate_amount_quantiles(ledger: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 payment amounts per merchant and currency, within 1% rank error.

    Amounts are sketched as integer cents, so every estimate is an amount present in the data.
    """
    cents = (F.col("amount") * 100).cast("bigint")
    sketches = (
        drop_soft_deleted(ledger)
        .groupBy("merchant_id", "currency")
        .agg(
            F.count("*").alias("transaction_count"),
            F.kll_sketch_agg_bigint(cents, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    percents = (50, 90, 99)
    quantiles = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([percent / 100 for percent in percents])
    )
    amounts = {
        f"p{p}": (quantiles[i] * Decimal("0.01")).cast("decimal(18,2)")
        for i, p in enumerate(percents)
    }
    return sketches.withColumns(amounts).drop("sketch")


def estimate_changed_key_counts(log: DataFrame) -> DataFrame:
    """Estimate distinct changed transactions and merchants per ingest date and over the trailing 7 days."""
    # Hash the ids first because the HLL sketch ignores empty strings.
    hashes = {
        kind: F.when(key.isNotNull(), F.xxhash64(key))
        for kind, key in _key_columns().items()
    }
    sketches = [
        F.hll_sketch_agg(key, _DISTINCT_SKETCH_BITS).alias(kind)
        for kind, key in hashes.items()
    ]
    daily_sketches = log.groupBy("ingest_date").agg(
        F.count("*").alias("changes"), *sketches
    )

    exploded = daily_sketches.withColumn(
        "days_later", F.explode(F.sequence(F.lit(0), F.lit(6)))
    )
    is_same_day = F.col("days_later") == 0
    rolling_counts = exploded.groupBy(
        F.date_add("ingest_date", "days_later").alias("ingest_date")
    ).agg(
        F.max(F.when(is_same_day, F.col("changes"))).alias("changes"),
        *[
            F.max(F.when(is_same_day, F.hll_sketch_estimate(kind))).alias(f"{kind}s_1d")
            for kind in _KEY_KINDS
        ],
        *[
            F.hll_sketch_estimate(F.hll_union_agg(kind)).alias(f"{kind}s_7d")
            for kind in _KEY_KINDS
        ],
    )
    return rolling_counts.filter("changes IS NOT NULL")


def find_hot_keys(log: DataFrame, min_share: Decimal = Decimal("0.01")) -> DataFrame:
    """Find the transactions and merchants that each account for at least ``min_share`` of all changes.

    A frequent-items sketch returns at most ``2 / min_share`` candidates of each kind, including every key
    that meets the threshold. A second scan counts only those candidates.
    """
    keys = log.select([key.alias(kind) for kind, key in _key_columns().items()])
    frequent_items = keys.freqItems(list(_KEY_KINDS), float(min_share) / 2).first()
    total_changes = log.count()
    candidates = keys.select(
        [
            F.when(
                F.col(kind).isin([key for key in items if key is not None]), F.col(kind)
            ).alias(kind)
            for kind, items in zip(_KEY_KINDS, frequent_items)
        ]
    )
    return (
        candidates.unpivot([], None, "key_kind", "key_value")
        .dropna()
        .groupBy("key_kind", "key_value")
        .agg(
            F.count("*").alias("estimated_changes"),
            F.lit(total_changes).cast("bigint").alias("total_changes"),
        )
        .filter(F.col("estimated_changes") >= min_share * total_changes)
    )


def _key_columns() -> dict[str, Column]:
    return {kind: image_field(f"{kind}_id") for kind in _KEY_KINDS}
