"""Score toxicity with calibrated gradient-boosted trees over a few dense features of the full text.

The features are counts and densities of lexicon terms, their proximity to a second-person pronoun, and the rates of
uppercase letters, exclamation and question marks, and obfuscated spelling. Apart from a short seed list of insults, the
lexicon is learned from the labels, so it adapts to the corpus language. Scoring is one Arrow pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeledger.llm.batches import iter_slices_by_size
from changeledger.llm.boosting import BoostedTrees, fit_boosted_trees
from changeledger.llm.columns import (
    RowExpressionBuilder,
    map_windows,
    ratio_or_zero,
    text_or_empty,
    extract_words,
)
from changeledger.llm.toxicity_features import Tokens
from changeledger.sources.scratch import staged

# Seed list of common English insults. The model learns how much weight to give them.
INSULTS = (
    "asshole",
    "bastard",
    "disgusting",
    "dumb",
    "idiot",
    "idiots",
    "imbecile",
    "jerk",
    "loser",
    "losers",
    "moron",
    "morons",
    "pathetic",
    "scum",
    "stupid",
    "worthless",
)
# Minimum log-likelihood ratios for the strong, moderate and weak evidence tiers.
_TIER_THRESHOLDS = (16.0, 8.0, 4.0)
_MIN_TOXIC_SHARE = 0.8
_NUM_FOLDS = 5
_COUNT_COLUMNS = [
    f"{label}_in_{fold}" for fold in range(_NUM_FOLDS) for label in ("clean", "toxic")
]


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. ``lexicon`` holds term lists: the seed insults, then the learned terms at or above each tier."""

    lexicon: list[list[str]]
    trees: BoostedTrees


def is_held_out(doc_id: Column) -> Column:
    """Check whether an id is in the deterministic 20% holdout set used for evaluation. False for null ids."""
    return (F.crc32(doc_id.cast("string")) % 5).eqNullSafe(0)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 1_000,
    insults: Sequence[str] = INSULTS,
) -> ToxicityModel:
    """Fit a model on ``docs`` joined to ``labels`` on ``doc_id``, with ``toxic`` (1 or 0) as the target.

    Samples at most ``max_examples`` labelled ids by hash, and keeps the top ``max_terms`` lexicon terms by evidence.
    Null labels and ids are ignored, an id with conflicting labels is treated as toxic, and texts are deduplicated.
    Unless both classes are present the score is constant, and it is 0 if there are no examples.

    Features are computed out of fold: each example uses a lexicon learned from the other folds. Otherwise its own rare
    words would leak its label, and the trees would overfit to the lexicon.
    """
    valid_labels = labels.select(
        "doc_id", (F.col("toxic") > 0).cast("int").alias("label")
    ).dropna()
    ordered_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"))
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    labelled = texts.join(F.broadcast(ordered_labels.limit(max_examples)), "doc_id")
    with staged(_deduplicate_examples(labelled), "labelled") as examples:
        *out_of_fold_lexicons, lexicon = [
            [list(insults), *tiers] for tiers in _learn_lexicons(examples, max_terms)
        ]
        training_df = examples.withColumn(
            "features", _extract_features(out_of_fold_lexicons, F.col("fold"))
        )
        return ToxicityModel(
            lexicon, fit_boosted_trees(training_df, n_trees=15, depth=3)
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (the probability that ``text`` is toxic) and ``predicted`` (1 if ``score >= threshold``, else 0).

    The full text is the only input, so duplicate rows get the same score. Null text is treated as empty. Existing
    columns with these two names are replaced, all others pass through, and empty input produces empty output.
    """
    builder = RowExpressionBuilder(docs)
    score = builder.let(
        model.trees.probability(
            builder.let(_extract_features([model.lexicon], F.lit(0)))
        )
    )
    return builder.result(score=score, predicted=(score >= threshold).cast("int"))


def _deduplicate_examples(labelled: DataFrame) -> DataFrame:
    """Deduplicate examples by label and 5-gram MinHash, and assign each one a fold.

    Near-duplicates usually share this hash. Keeping them would make a text's rare words look toxic.
    """
    builder = RowExpressionBuilder(
        labelled.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    )
    words = builder.let(extract_words(F.col("text")))
    hashed = builder.result(group=F.array_min(map_windows(words, 5, F.xxhash64)))
    deduplicated = hashed.groupBy("group", "label").agg(F.max("text").alias("text"))
    examples = deduplicated.repartition(
        labelled.sparkSession.sparkContext.defaultParallelism, "group"
    )
    return examples.withColumn(
        "fold", F.pmod("group", F.lit(_NUM_FOLDS)).cast("int")
    ).sortWithinPartitions("fold")


def _learn_lexicons(examples: DataFrame, max_terms: int) -> list[list[list[str]]]:
    """Return one out-of-fold lexicon per fold, followed by one learned from all folds. Each lists terms by tier."""
    toxic_prior = F.lit(
        examples.agg((F.sum("label") + 1) / (F.count("*") + 2)).first()[0]
    ).cast("double")
    partial_counts = examples.mapInArrow(
        _count_terms,
        ", ".join(["term string", *(f"{name} long" for name in _COUNT_COLUMNS)]),
    )

    def count_out_of_fold(fold: int) -> Column:
        train_folds = [i for i in range(_NUM_FOLDS) if i != fold]
        n_clean, n_toxic = (
            sum(F.sum(f"{label}_in_{i}") for i in train_folds)
            for label in ("clean", "toxic")
        )
        return F.struct((n_clean + n_toxic).alias("texts"), n_toxic.alias("toxic"))

    term_counts = partial_counts.groupBy("term").agg(
        F.array(*map(count_out_of_fold, range(_NUM_FOLDS + 1))).alias("counts")
    )
    fold_counts = term_counts.select(
        "term", F.posexplode("counts").alias("left_out", "seen")
    )
    n_texts = F.col("seen.texts")
    n_toxic = F.col("seen.toxic")
    toxic_share = ratio_or_zero(n_toxic, n_texts)
    clean_llr = F.coalesce(
        (n_texts - n_toxic) * F.log((1 - toxic_share) / (1 - toxic_prior)), F.lit(0.0)
    )
    rank_window = Window.partitionBy("left_out").orderBy(F.desc("evidence"), "term")
    top_terms = (
        fold_counts.filter(
            (n_toxic > 1)
            & (toxic_share >= _MIN_TOXIC_SHARE)
            & (toxic_share > toxic_prior)
        )
        .select(
            "left_out",
            "term",
            (n_toxic * F.log(toxic_share / toxic_prior) + clean_llr).alias("evidence"),
        )
        .filter(F.col("evidence") >= _TIER_THRESHOLDS[-1])
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= max_terms)
    )
    rows = sorted(top_terms.collect())
    return [
        [
            [
                row.term
                for row in rows
                if row.left_out == fold and row.evidence >= cutoff
            ]
            for cutoff in _TIER_THRESHOLDS
        ]
        for fold in range(_NUM_FOLDS + 1)
    ]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for examples in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices_by_size(batch["text"])
    ):
        group_ids = 2 * examples["fold"].to_numpy() + examples["label"].to_numpy()
        terms, counts = Tokens(examples["text"]).count_texts_with_terms(
            group_ids, len(_COUNT_COLUMNS)
        )
        yield pa.record_batch([terms, *counts.T], names=["term", *_COUNT_COLUMNS])


def _extract_features(lexicons: list[list[list[str]]], lexicon_index: Column) -> Column:
    """Compute the feature vector for ``text``, using the lexicon selected by each row's ``lexicon_index``."""

    @F.arrow_udf("array<double>")
    def compute_features(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, lexicon_indices in batches:
            for row_slice in iter_slices_by_size(texts):
                tokens, indices = (
                    Tokens(texts[row_slice]),
                    lexicon_indices[row_slice].to_numpy(),
                )
                features_by_lexicon = {
                    index: tokens.features(lexicons[index])
                    for index in np.unique(indices)
                }
                yield pa.array(
                    [
                        features_by_lexicon[index][row]
                        for row, index in enumerate(indices)
                    ]
                )

    return compute_features(text_or_empty(), lexicon_index)
