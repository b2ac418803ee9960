"""Merchant segmentation by k-means clustering on transaction features."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeledger.functions.times import is_utc_weekend
from changeledger.models.features import log_amount
from changeledger.operators.merge import drop_soft_deleted
from changeledger.payments import REFUNDED
from changeledger.sources.scratch import materialize

FEATURES = ["log_count", "mean_log_amount", "refund_share", "weekend_share"]

# A standard deviation this small is floating-point noise in a constant feature.
_MIN_STDDEV = 1e-9


def build_merchant_features(ledger: DataFrame) -> DataFrame:
    """Compute each merchant's log transaction count, mean log amount, refund share and weekend share."""
    count = F.count("*")
    return (
        drop_soft_deleted(ledger)
        .dropna(subset="merchant_id")
        .groupBy("merchant_id")
        .agg(
            F.log(count).alias("log_count"),
            F.avg(log_amount()).alias("mean_log_amount"),
            (F.count_if(F.col("status") == REFUNDED) / count).alias("refund_share"),
            (F.count_if(is_utc_weekend("created_at")) / count).alias("weekend_share"),
        )
    )


def segment_merchants(
    ledger: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return merchant features with a zero-based ``segment``. Clustering standardizes features to weight them equally."""
    merchants = materialize(build_merchant_features(ledger), "merchant-features")
    moment_exprs = [F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURES]
    count, *moments = merchants.agg(F.count("*"), *moment_exprs).first()
    if count < 2:
        return merchants.withColumn("segment", F.lit(0))
    standardized = [
        (F.col(name) - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, moments)
    ]
    points = merchants.withColumn("features", array_to_vector(F.array(*standardized)))
    # The default solver fails if there are fewer distinct merchants than segments.
    model = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=40,
        tol=0.02,
        solver="row",
        predictionCol="segment",
    ).fit(points)
    return model.transform(points).drop("features")
