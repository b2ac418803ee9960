"""Tests that the shared array expressions match their Python equivalents."""

from __future__ import annotations

import operator
from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import functions as F

from changeledger.llm.columns import RowExpressionBuilder, count_below, prefix_scan
from tests.comparing import get_query_plan


def test_binary_search_and_prefix_scan_at_block_boundaries(spark):
    arrays = [
        [n // 3 for n in range(size)]
        for size in (0, 1, 2, 7, 8, 127, 128, 129, 256, 700)
    ]
    result_df = spark.createDataFrame(
        [(numbers,) for numbers in arrays], "numbers array<int>"
    ).select(
        F.transform(
            F.sequence(F.lit(-1), F.lit(240)),
            lambda value: count_below(F.col("numbers"), value),
        ),
        prefix_scan(F.col("numbers"), operator.add),
    )
    for numbers, (counts, prefix_sums) in zip(arrays, result_df.collect()):
        assert counts == [bisect_left(numbers, value) for value in range(-1, 241)]
        assert prefix_sums == list(accumulate(numbers, initial=0))


def test_shared_subexpression_is_evaluated_once(spark):
    builder = RowExpressionBuilder(spark.range(3))
    digest = builder.let(F.md5(F.col("id").cast("string")))
    result_df = builder.result(
        first=F.left(digest, F.lit(1)), id=F.right(digest, F.lit(1))
    ).filter("first != id")
    assert result_df.columns == ["id", "first"]
    assert get_query_plan(result_df).count("md5(") == 1
