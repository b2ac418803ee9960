"""Materialize intermediate results in shared storage so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from changeledger.sources import files


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="changeledger-"))
    return sc.getCheckpointDir()


def allocate_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new location under ``spark.checkpoint.dir``."""
    return files.allocate_unique_path(_get_scratch_root(spark), f"{purpose}-")


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, truncating lineage and giving Spark size statistics."""
    return _write_and_reload(rows, allocate_scratch_folder(rows.sparkSession, purpose))


@contextmanager
def staged(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of the block and delete the scratch files on exit."""
    folder = allocate_scratch_folder(rows.sparkSession, purpose)
    try:
        yield _write_and_reload(rows, folder)
    finally:
        files.remove(rows.sparkSession, folder)


def _write_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
