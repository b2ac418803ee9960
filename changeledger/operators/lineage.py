"""Track transaction lineage across primary key changes."""

from __future__ import annotations

from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from changeledger.operators.capture import CREATE, DELETE
from changeledger.operators.envelope import with_lsn
from changeledger.operators.merge import latest_per_key
from changeledger.operators.skew import salted_join
from changeledger.sources.scratch import materialize, staged


def find_key_changes(log: DataFrame) -> DataFrame:
    """Map each changed ``transaction_id`` to the ``next_id`` from its latest key change.

    A primary key change appears in the CDC feed as one delete and one create with the same log sequence
    number (``lsn``). An LSN with multiple deleted or created ids is ambiguous and is ignored.
    """
    operation = F.col("cdc_operation")
    key_events = log.select(
        F.when(operation == DELETE, F.col("before_image.transaction_id")).alias(
            "old_id"
        ),
        F.when(operation == CREATE, F.col("after_image.transaction_id")).alias(
            "new_id"
        ),
        "raw_json",
    ).dropna(how="all", subset=["old_id", "new_id"])
    ids_by_lsn = (
        with_lsn(key_events)
        .filter("lsn IS NOT NULL")
        .groupBy("lsn")
        .agg(
            F.when(F.min("old_id") == F.max("old_id"), F.min("old_id")).alias(
                "transaction_id"
            ),
            F.when(F.min("new_id") == F.max("new_id"), F.min("new_id")).alias(
                "next_id"
            ),
        )
    )
    key_changes = ids_by_lsn.filter("transaction_id != next_id")
    return latest_per_key(key_changes, ["transaction_id"], ["lsn"]).drop("lsn")


def resolve_current_ids(key_changes: DataFrame) -> DataFrame:
    """Add each chain's terminal ``current_id`` and the ``hops`` to it; both are null if it leads to a cycle.

    Uses pointer jumping: each iteration extends every unresolved path by the full path of the id it has
    reached, so a chain of n links takes about log2(n) iterations. The shortest unresolved acyclic path always
    resolves in the next iteration, so if an iteration resolves none, all remaining paths lead to cycles.
    """
    initial_cols = {
        "current_id": F.col("next_id"),
        "hops": F.lit(1).cast("bigint"),
        "finished": F.lit(False),
    }
    resolved: list[DataFrame] = []
    with ExitStack() as stack:
        unresolved = stack.enter_context(
            staged(key_changes.withColumns(initial_cols), "links")
        )
        while True:
            progress = Observation()
            extended = _extend_paths(
                unresolved, reduce(DataFrame.unionByName, resolved, unresolved)
            ).observe(
                progress,
                F.count("*").alias("paths"),
                F.count_if("finished").alias("finished"),
            )
            extended = stack.enter_context(staged(extended, "paths"))
            resolved.append(extended.filter("finished"))
            unresolved = extended.filter("NOT finished")
            if progress.get["finished"] in (0, progress.get["paths"]):
                break
        lineage = reduce(DataFrame.unionByName, resolved, unresolved).select(
            "transaction_id",
            "next_id",
            F.when(F.col("finished"), F.col("current_id")).alias("current_id"),
            F.when(F.col("finished"), F.col("hops")).cast("int").alias("hops"),
        )
        return materialize(lineage, "lineage")


def _extend_paths(unresolved: DataFrame, paths: DataFrame) -> DataFrame:
    successors = paths.select(
        F.col("transaction_id").alias("current_id"),
        F.struct("current_id", "hops", "finished").alias("onward"),
    )
    return salted_join(
        unresolved, successors, ["current_id"], ["transaction_id"]
    ).select(
        "transaction_id",
        "next_id",
        F.coalesce("onward.current_id", "current_id").alias("current_id"),
        (F.col("hops") + F.coalesce("onward.hops", F.lit(0))).alias("hops"),
        F.coalesce("onward.finished", F.lit(True)).alias("finished"),
    )
