"""Tests that evaluate the toxicity model on held-out documents."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from changeledger.llm.boosting import fit_boosted_trees
from changeledger.llm.queries import toxicity_scores
from changeledger.llm.toxicity import fit_toxicity, score_toxicity
from tests.comparing import index_by_key, get_query_plan, collect_records
from tests.llm.corpora import (
    create_documents_df,
    create_df,
    make_edge_case_documents,
    generate_prose,
    read_rows,
    add_conflicting_columns,
    write_corpus,
)

# Synthetic toxic content: one known insult, plus inflections of an invented one.
TOXIC_TERMS = ["you idiot", "zorglub", "zorglubs", "zorglubbed"]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_prose(n) if n % 5 else f"{generate_prose(n)} {TOXIC_TERMS[n // 5 % 4]}"
        for n in range(500)
    ]
    # Add near-duplicates of one toxic document; the model must not learn its benign words as toxic.
    texts += [
        f"quillon wexford {generate_prose(999, 200)} zorglub {n}" for n in range(30)
    ]
    labels = [
        {"doc_id": n, "toxic": int(n % 5 == 0 or n >= 500)} for n in range(len(texts))
    ]
    labels += [
        {"doc_id": None, "toxic": 1},
        {"doc_id": 1, "toxic": None},
        {"doc_id": 0, "toxic": 0},
    ]
    return fit_toxicity(
        add_conflicting_columns(create_documents_df(spark, texts)),
        create_df(spark, "labels", labels),
    )


def test_held_out_accuracy_on_sample(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    predictions_by_id = index_by_key(
        toxicity_scores(spark, data_dir).filter("held_out"), "doc_id", "predicted"
    )
    labels = [
        row
        for row in read_rows(data_dir, "labels")
        if row["doc_id"] in predictions_by_id
    ]
    toxic, high_quality, predicted = np.array(
        [(r["toxic"], r["quality"], predictions_by_id[r["doc_id"]]) for r in labels],
        bool,
    ).T
    # Some low-quality documents are labelled toxic even though they no longer contain a toxic word.
    assert (
        predicted[toxic & high_quality].mean() >= 0.95
        and predicted[toxic].mean() >= 0.9
    )
    assert predicted[~toxic].mean() <= 0.01


def test_detects_unseen_inflections_obfuscations_and_terms_at_end_of_long_texts(
    spark, model
):
    expected_by_suffix = {
        "": 0,
        "quillon wexford": 0,
        "zorglubbing": 1,
        "you 1d1ot": 1,
        "ZORGLUUUUB": 1,
    }
    texts = [f"{generate_prose(2_000)} {suffix}" for suffix in expected_by_suffix] + [
        f"{generate_prose(2_001, 20_000)} zorglub"
    ]
    scored_rows = collect_records(
        score_toxicity(create_documents_df(spark, texts), model)
    )
    assert [row["predicted"] for row in scored_rows] == [
        *expected_by_suffix.values(),
        1,
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    scored_df = score_toxicity(
        add_conflicting_columns(
            create_df(spark, "documents", make_edge_case_documents())
        ),
        model,
    )
    scores = [row["score"] for row in collect_records(scored_df)]
    assert len(scores) == len(make_edge_case_documents()) and all(
        0 <= score < 0.5 for score in scores
    )
    assert scores[0] == scores[1] == scores[-1] and scores[7] == scores[8]
    assert re.findall(
        r"Exchange|\w*Python", get_query_plan(scored_df.filter("predicted = 0"))
    ) == ["ArrowEvalPython"]
    assert score_toxicity(create_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [{"doc_id": n, "toxic": 0} for n in range(8)]])
def test_predicts_non_toxic_without_positive_examples(spark, tmp_path, labels):
    scored_df = toxicity_scores(
        spark,
        write_corpus(tmp_path, documents=make_edge_case_documents(), labels=labels),
    )
    assert {(row["score"], row["predicted"]) for row in collect_records(scored_df)} == {
        (0.0, 0)
    }


def test_calibrated_probabilities_match_noisy_label_rates(spark):
    feature = F.col("id") % 3
    train_df = spark.range(9_000).select(
        F.array(feature.cast("double")).alias("features"),
        (F.pmod(F.hash("id"), F.lit(10)) < 1 + 3 * feature).cast("int").alias("label"),
        F.col("id").alias("group"),
    )
    trees = fit_boosted_trees(train_df, n_trees=3, depth=2)
    probabilities = [
        row[0]
        for row in train_df.limit(3)
        .select(trees.probability(F.col("features")))
        .collect()
    ]
    assert probabilities == pytest.approx([0.1, 0.4, 0.7], abs=0.05)
