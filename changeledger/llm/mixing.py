"""Mix sources to target weights using Poisson resampling.

A source's sampling rate is its target size divided by its actual size. Each document's copy count is drawn from a
Poisson distribution with that rate as its mean. The draw is derived from a hash of the document, so documents are
sampled independently, skewed sources need no special handling, and reruns and task retries are deterministic.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeledger.llm.batches import get_shuffle_partitions
from changeledger.llm.columns import RowExpressionBuilder, nested_literal
from changeledger.operators.skew import salted_join
from changeledger.sources.scratch import materialize

_HASH_DIGITS = 13
_HASH_RANGE = 16**_HASH_DIGITS
# Counts more than this multiple of (stddev + 1) from the mean have a probability below the hash's resolution.
_POISSON_TAIL_WIDTH = 12


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size_col: str = "n_chars",
) -> DataFrame:
    """Return one row per ``source`` with its ``source_size``, ``target_share`` and sampling ``rate``.

    Shares are proportional to ``weights``. Sources without a weight get a zero share, and weights for missing sources
    are ignored. If ``weights`` is None, shares are proportional to ``source_size ** (1 / temperature)``, which flattens
    the distribution. The target size is ``epochs`` times the input size, measured by ``size_col``; sizes that are null
    or below 1 count as 1. Documents with a null source are grouped as one source.
    """
    if (
        temperature <= 0
        or epochs < 0
        or any(weight < 0 for weight in (weights or {}).values())
    ):
        raise ValueError(
            "The temperature must be positive, and neither epochs nor a weight may be negative"
        )
    source_size = F.col("source_size")
    if weights is None:
        weight = F.pow(source_size, 1 / temperature)
    else:
        weight = F.coalesce(
            F.try_element_at(
                nested_literal(dict(weights), "map<string,double>"), "source"
            ),
            F.lit(0.0),
        )
    sizes_df = docs.groupBy("source").agg(
        F.sum(F.greatest(size_col, F.lit(1))).alias("source_size")
    )
    sources_df = materialize(sizes_df, "source-sizes")
    total_weight, total_size = sources_df.agg(F.sum(weight), F.sum(source_size)).first()
    target_share = weight / (total_weight or 1.0)
    rate = target_share * (epochs * (total_size or 0)) / source_size
    # Round so that floating-point summation order does not affect the result.
    return sources_df.withColumns(
        {"target_share": F.round(target_share, 12), "rate": F.round(rate, 9)}
    )


def replicate(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Resample each document at its source's ``rate`` and return the copies in a random global order.

    Adds ``rate``, a zero-based ``copy`` index and ``shuffle_key``, which ascends across and within partitions.
    Existing columns with these names are overwritten; all others pass through, including nulls and long texts.
    A document may get zero copies, and is always dropped if its source has no rate. Rows with the same ``doc_id``
    and ``text`` get the same draw and shuffle keys. Empty input produces empty output.
    """
    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct("source").alias("source_key")
    identity = F.concat_ws(":", F.lit(seed), "doc_id", F.md5("text")).alias("identity")
    keyed_df = docs.drop("rate", "copy", "shuffle_key").select(
        join_key, identity, F.struct("*").alias("doc")
    )
    builder = RowExpressionBuilder(
        salted_join(
            keyed_df,
            rates.select(join_key, "rate"),
            ["source_key"],
            ["identity"],
            "inner",
        )
    )
    num_copies = builder.let(
        poisson_quantile((_uniform_hash("identity") + 0.5) / _HASH_RANGE, F.col("rate"))
    )
    replicated_df = (
        builder.result(copies=num_copies)
        .filter(F.col("copies") > 0)
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
        .select(
            "doc.*",
            "rate",
            "copy",
            _uniform_hash("identity", "copy").alias("shuffle_key"),
        )
    )
    # Keys are uniform, so equal-width ranges give balanced partitions without the sampling pass ``orderBy`` needs.
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    partition_id = (F.col("shuffle_key") / _HASH_RANGE * num_partitions).cast("int")
    return replicated_df.repartitionById(
        num_partitions, partition_id
    ).sortWithinPartitions("shuffle_key")


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF is at least ``probability``.

    Terms near the mean are computed in log space because ``exp(-mean)`` underflows to 0 for means above 745.
    """
    half_width = _POISSON_TAIL_WIDTH * (F.sqrt(mean) + 1)
    lower_bound = F.greatest(F.floor(mean - half_width), F.lit(0))

    def add_term(acc: Column, count: Column) -> Column:
        cdf = acc["mass"] + F.exp(count * F.log(mean) - mean - _log_factorial(count))
        return F.when(
            acc["mass"] < probability, F.struct(count.alias("count"), cdf.alias("mass"))
        ).otherwise(acc)

    initial_state = F.struct(lower_bound.alias("count"), F.lit(0.0).alias("mass"))
    final_state = F.aggregate(
        F.sequence(lower_bound, F.ceil(mean + half_width)), initial_state, add_term
    )
    return F.when(mean > 0, final_state["count"]).otherwise(0)


def _log_factorial(count: Column) -> Column:
    """Compute log(count!), exactly up to 20 (the limit of ``factorial``) and with Stirling's series above that."""
    n = count.cast("double")
    series = (
        n * F.log(n)
        - n
        + F.log(2 * F.pi() * n) / 2
        + 1 / (12 * n)
        - 1 / (360 * n**3)
        + 1 / (1260 * n**5)
    )
    return F.when(count <= 20, F.log(F.factorial(count))).otherwise(series)


def _uniform_hash(*columns: str) -> Column:
    """Hash columns to a uniform integer below ``_HASH_RANGE``, using MD5 so any SQL engine can reproduce the mix."""
    return F.conv(
        F.substring(F.md5(F.concat_ws(":", *columns)), 1, _HASH_DIGITS), 16, 10
    ).cast("long")
