"""Tests that Poisson replication matches the target weights and produces a reproducible random order."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import accumulate, count, pairwise, product

import pytest
from pyspark.sql import functions as F

from changeledger.llm.mixing import poisson_quantile, compute_sampling_rates, replicate
from changeledger.llm.queries import source_mix
from changeledger.llm.queries_sql import SOURCE_MIX
from tests.comparing import (
    assert_same_rows,
    to_multiset,
    index_by_key,
    get_query_plan,
    collect_records,
    run_duckdb,
)
from tests.llm.corpora import (
    make_document,
    create_df,
    make_edge_case_documents,
    add_conflicting_columns,
    write_corpus,
)


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["web"] * 6_000 + ["books"] * 1_500 + ["code"] * 10 + ["spam"] * 490
    return create_df(
        spark,
        "documents",
        [make_document(n, "ten chars.", source) for n, source in enumerate(sources)],
    )


def test_poisson_quantile_matches_naive_summation(spark):
    def compute_expected_quantile(probability: float, mean: float) -> int:
        pmf_terms = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        return next(
            k for k, cdf in enumerate(accumulate(pmf_terms)) if cdf >= probability
        )

    cases = list(
        product(
            [1e-9, 0.01, 0.37, 0.5, 0.99, 0.999999],
            [0.001, 1.0, 3.7, 25.0, 800.0, 20_000.0],
        )
    )
    cases_df = spark.createDataFrame(
        [*cases, (0.9, 0.0)], "probability double, mean double"
    )
    actual = [
        row[0]
        for row in cases_df.select(
            poisson_quantile(F.col("probability"), F.col("mean"))
        ).collect()
    ]
    assert actual == [*(compute_expected_quantile(*case) for case in cases), 0]


def test_mix_matches_target_weights_and_size(docs):
    rates_df = compute_sampling_rates(
        docs, {"web": 2, "books": 5, "code": 3, "absent": 9}, epochs=1.5
    )
    assert index_by_key(rates_df, "source", "rate") == {
        "web": 0.4,
        "books": 4.0,
        "code": 360.0,
        "spam": 0.0,
    }
    source_counts = Counter(
        row["source"] for row in collect_records(replicate(docs, rates_df))
    )
    assert source_counts == pytest.approx(
        {"web": 2_400, "books": 6_000, "code": 3_600}, rel=0.06
    )


def test_shuffle_order_is_global_and_depends_only_on_seed(docs, tiny_slices):
    rates_df = compute_sampling_rates(docs)
    mixed_rows = collect_records(replicate(docs, rates_df))
    assert all(
        previous["shuffle_key"] <= current["shuffle_key"]
        for previous, current in pairwise(mixed_rows)
    )
    assert len({row["source"] for row in mixed_rows[:300]}) == 4
    assert collect_records(replicate(docs.repartition(7), rates_df)) == mixed_rows
    assert collect_records(replicate(docs, rates_df, seed=1)) != mixed_rows


@pytest.mark.parametrize("corpus", ["sample", "odd", "empty"])
def test_mix_matches_reference_sql(spark, sample_dir, tmp_path, corpus):
    rows = make_edge_case_documents() if corpus == "odd" else []
    data_dir = (
        sample_dir if corpus == "sample" else write_corpus(tmp_path, documents=rows)
    )
    expected = run_duckdb(SOURCE_MIX, data_dir)
    mixed_df = source_mix(spark, data_dir)
    assert_same_rows(mixed_df, expected)
    assert not re.search("Python|Arrow|RDD", get_query_plan(mixed_df))


def test_includes_null_source_and_preserves_extra_columns(spark):
    edge_case_df = add_conflicting_columns(
        create_df(
            spark,
            "documents",
            [make_document(1, "text", None), make_document(None, None)],
        )
    )
    assert set(
        to_multiset(
            replicate(edge_case_df, compute_sampling_rates(edge_case_df, epochs=50)),
            "source",
            "identity",
            "a.b",
        )
    ) == {
        (None, "extra", "extra"),
        ("web", "extra", "extra"),
    }


def test_rejects_negative_weights(docs):
    with pytest.raises(ValueError, match="negative"):
        compute_sampling_rates(docs, {"web": -1})
