"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter. Adjacency lists are
never collected: each step computes a minimum per node, partially aggregated before the shuffle, and joins it back.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeledger.operators.skew import salted_join
from changeledger.sources.scratch import staged


@contextmanager
def component_roots(links: DataFrame) -> Iterator[DataFrame]:
    """Yield a DataFrame mapping each non-root ``node`` to its ``root``, the smallest node in its component.

    ``links`` holds the edges between ``node`` and ``other``. Each iteration is staged in shared storage, and the
    result is readable until the context exits.
    """
    edges = links.filter(F.col("node") != F.col("other"))
    edges = edges.select(
        F.greatest("node", "other").alias("high"), F.least("node", "other").alias("low")
    )
    with ExitStack() as stack:
        while True:
            edges = stack.enter_context(
                staged(_small_star(_large_star(edges)), "stars")
            )
            if _is_star_forest(edges):
                yield edges.toDF("node", "root")
                return


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_col, "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = salted_join(edges, _find_min_neighbours(edges, "low"), ["low"], ["high"])
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined = edges.join(_find_min_neighbours(edges, "high"), "high")
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(new_high.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("edges"), F.max("is_high").alias("points")
    )
    return degrees.filter((F.col("edges") > 1) & (F.col("points") == 1)).count() == 0
