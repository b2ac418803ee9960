"""Check that sliced windows and salted joins split hot keys and return the same rows as standard windows and joins."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from changeledger.operators.percentiles import percentile, rank_distinct_values
from changeledger.operators.skew import ROWS_PER_SLICE_SETTING, salted_join
from changeledger.operators.slicing import (
    SlicedGroups,
    next_row,
    group_sum,
    previous,
    running_max,
    running_min,
    running_sum,
)
from changeledger.session import temporary_settings
from changeledger.streaming.copies import deduplicate_stream
from tests.comparing import assert_same_rows, to_multiset, get_query_plan

ROW_COUNT = 3000


@pytest.fixture
def rows(spark):
    """Yield a skewed DataFrame: a third of the rows share one key and a third have a null key. Some values are null."""
    settings = {
        ROWS_PER_SLICE_SETTING: 50,
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with temporary_settings(spark, settings):
        yield spark.range(ROW_COUNT).selectExpr(
            "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN concat('k', id % 200) END AS key",
            "nullif(id * 7919 % 3001, 0) AS place",
            "CASE WHEN id % 5 > 0 THEN id * 31 % 101 END AS value",
        )


def get_max_partition_rows(df) -> int:
    return max(
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    )


def test_sliced_window_matches_standard_window(rows):
    value = F.col("value")
    ascending_window = Window.partitionBy("key").orderBy("place")
    measures = {
        "before": (previous("value"), F.lag(F.struct(value)).over(ascending_window)),
        "after": (next_row("value"), F.lead(F.struct(value)).over(ascending_window)),
        "so_far": (running_sum(value), F.sum(value).over(ascending_window)),
        "peak": (running_max(value), F.max(value).over(ascending_window)),
        "least_ahead": (
            running_min(value, backwards=True),
            F.min(value).over(ascending_window.orderBy(F.desc("place"))),
        ),
        "total": (group_sum(value), F.sum(value).over(Window.partitionBy("key"))),
    }
    groups = SlicedGroups(rows, ["key"], ["place"])
    sliced_df = groups.scan(
        rows, **{name: measure for name, (measure, _) in measures.items()}
    )
    expected_df = rows.withColumns(
        {name: window_expr for name, (_, window_expr) in measures.items()}
    )
    assert_same_rows(sliced_df.drop(groups.slice_column), expected_df)
    assert max(to_multiset(sliced_df, "key", groups.slice_column).values()) < 150


def test_unrepresentative_profile_does_not_affect_results(rows):
    groups = SlicedGroups(rows.filter("place < 600"), ["key"], ["place"])
    sparse_df = rows.filter("place % 97 = 0")
    sliced_df = groups.scan(sparse_df, so_far=running_sum(F.col("value"))).drop(
        groups.slice_column
    )
    expected_sum = F.sum("value").over(Window.partitionBy("key").orderBy("place"))
    assert_same_rows(sliced_df, sparse_df.withColumn("so_far", expected_sum))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, rows, how):
    dimension_df = spark.sql(
        "VALUES ('hot', 1), ('hot', 2), ('k1', 3), (NULL, 4), ('unused', 5) AS t(key, detail)"
    )
    salted_df = salted_join(rows, dimension_df, ["key"], ["place"], how)
    assert_same_rows(salted_df, rows.join(dimension_df, "key", how))
    assert get_max_partition_rows(salted_df) < ROW_COUNT / 5


def test_query_plans_skip_skew_handling_without_hot_keys(spark):
    df = spark.range(100).selectExpr("id % 10 AS key", "id AS place")
    assert "_salt" not in get_query_plan(
        salted_join(df, df.select("key"), ["key"], ["place"])
    )
    scanned_df = SlicedGroups(df, ["key"], ["place"]).scan(df, before=previous("place"))
    assert get_query_plan(scanned_df).count("Exchange") == 1


@pytest.mark.parametrize(("hot_percent", "is_salted"), [(10, False), (40, True)])
def test_default_threshold_salts_only_keys_above_per_core_share(
    spark, hot_percent, is_salted
):
    df = spark.range(1_000_000).selectExpr(
        f"if(id % 100 < {hot_percent}, -1, id) AS key", "id AS place"
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert (
            "_salt"
            in get_query_plan(salted_join(df, df.select("key"), ["key"], ["place"]))
        ) == is_salted


def test_percentiles_are_exact(rows):
    non_null_df = rows.dropna(subset="value")
    actual_df = (
        rank_distinct_values(non_null_df, ["key"], "value")
        .groupBy("key")
        .agg(percentile("value", 75).alias("p75"))
    )
    expected_df = non_null_df.groupBy("key").agg(
        F.expr("bigint(percentile_disc(0.75) WITHIN GROUP (ORDER BY value)) AS p75")
    )
    assert_same_rows(actual_df, expected_df)


def test_deduplication_keeps_one_original_row_per_key(rows):
    deduplicated_df = deduplicate_stream(rows, ["key", "value"])
    assert_same_rows(deduplicated_df.drop("place"), rows.drop("place").distinct())
    assert to_multiset(deduplicated_df) <= to_multiset(rows)
