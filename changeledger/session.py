"""Spark session configuration tuned for these jobs. The jobs also work with any other session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Unlike Spark's default INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression slows down planning in each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh generates more classes than the default cache size of 100, so each refresh would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Parallel partition discovery launches one task per date folder, and task startup costs more than the listing.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
    # A small write can still produce many files, one per date. By default, a single task would write them sequentially.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
}


def build_session(
    app_name: str = "changeledger", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Master, sizing, credentials and ``spark.checkpoint.dir`` are left to the cluster or ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_SPARK_CONF, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def temporary_settings(
    spark: SparkSession, values: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
