"""Detect and redact PII by generating candidate spans, scoring them with boosted trees and applying thresholds.

Well-formed email addresses, IP addresses, card numbers and international phone numbers are always redacted. Ambiguous
candidates are redacted if their calibrated probability meets the threshold for their kind. Candidates stay in an
array column on the document's row, so the query plan is a scan with no shuffle or Python UDFs.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeledger.llm.boosting import BoostedTrees, fit_boosted_trees
from changeledger.llm.columns import (
    RowExpressionBuilder,
    nested_literal,
    prefix_scan,
    text_or_empty,
)
from changeledger.llm.pii_candidates import KINDS, extract_features, generate_candidates
from changeledger.llm.pii_examples import generate_synthetic_examples

DEFAULT_THRESHOLD = 0.5
# The optimal threshold is 1 / (1 + c) when a false negative costs c times as much as a false positive.
THRESHOLDS = {
    "access_key": 0.4,
    "iban": 0.4,
    "loose_card": 0.4,
    "password": 0.4,
    "ssn": 0.4,
}


def fit_span_model(annotated_df: DataFrame, max_examples: int = 50_000) -> BoostedTrees:
    """Train a candidate classifier on rows of ``text`` and ``spans`` (structs of kind, start and end).

    A candidate is labeled positive if an annotation has the same kind and offsets. At most ``max_examples``
    candidates are used, sampled by hash. Null texts and null span arrays are treated as empty.
    """
    builder = RowExpressionBuilder(
        annotated_df.select(text_or_empty().alias("text"), "spans")
    )
    candidates = generate_candidates(builder, F.col("text"))
    text_bytes = builder.let(F.col("text").cast("binary"))
    group = builder.let(F.xxhash64("text"))

    def build_example(candidate: Column) -> Column:
        def matches_candidate(span: Column) -> Column:
            same_offsets = (span["start"] == candidate["start"]) & (
                span["end"] == candidate["end"]
            )
            return same_offsets & (span["kind"] == _candidate_kind(candidate))

        label = F.exists("spans", matches_candidate).eqNullSafe(True).cast("int")
        return F.struct(
            extract_features(candidate, text_bytes).alias("features"),
            label.alias("label"),
            group.alias("group"),
        )

    ambiguous = F.filter(candidates, lambda candidate: ~candidate["certain"])
    examples_df = builder.result(
        examples=builder.let(F.transform(ambiguous, build_example))
    ).select(F.inline("examples"))
    sample_df = examples_df.orderBy(F.xxhash64("group", "features")).limit(max_examples)
    return fit_boosted_trees(sample_df, n_trees=12, depth=5)


@lru_cache(maxsize=1)
def default_span_model(spark: SparkSession) -> BoostedTrees:
    """Return a model trained on synthetic examples. It is corpus-independent, so it is fitted once per session."""
    return fit_span_model(generate_synthetic_examples(spark))


def detect_pii(
    docs: DataFrame, model: BoostedTrees, thresholds: Mapping[str, float] = THRESHOLDS
) -> DataFrame:
    """Add the PII ``spans`` found in the full ``text``, and ``redacted_text`` with each replaced by a tag like [EMAIL].

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, and a ``probability``. Spans are
    sorted by start offset; ties go to the longer span, then the ``certain`` one, then the higher probability. A
    model-scored span contained in an earlier span is dropped. Overlapping spans are redacted together using the first
    span's tag.

    Null texts have no spans and stay null. Rows are processed independently, so duplicates get identical results.
    Existing columns with these two names are overwritten and all others pass through. Empty input produces empty
    output.
    """
    cutoffs = nested_literal(
        [thresholds.get(kind, DEFAULT_THRESHOLD) for kind in KINDS], "array<double>"
    )
    builder = RowExpressionBuilder(docs)
    text = builder.let(text_or_empty())
    candidates = generate_candidates(builder, text)
    text_bytes = builder.let(F.when(F.size(candidates) > 0, text.cast("binary")))
    features = builder.let(
        F.transform(
            candidates, lambda c: F.when(~c["certain"], extract_features(c, text_bytes))
        )
    )
    probabilities = builder.let(
        F.transform(features, lambda x: F.when(x.isNotNull(), model.probability(x)))
    )

    def select_span(candidate: Column, probability: Column) -> Column:
        span = F.struct(
            F.struct(
                candidate["start"],
                -candidate["end"],
                -probability,
                candidate["generator"],
            ).alias("order"),
            _candidate_kind(candidate).alias("kind"),
            *(
                candidate[name].alias(name)
                for name in ("start", "end", "certain", "start_byte")
            ),
            (candidate["start_byte"] + F.octet_length(candidate["value"])).alias(
                "end_byte"
            ),
            F.coalesce(probability, F.lit(1.0)).alias("probability"),
        )
        return F.when(
            candidate["certain"]
            | (probability >= F.get(cutoffs, candidate["generator"])),
            span,
        )

    selected = F.filter(
        F.zip_with(candidates, probabilities, select_span),
        lambda span: span.isNotNull(),
    )
    spans = builder.let(F.sort_array(selected))
    running_max_end = builder.let(
        prefix_scan(builder.let(spans["end_byte"]), F.greatest)
    )
    output_spans = F.filter(
        spans,
        lambda span, i: span["certain"]
        | (span["end_byte"] > F.get(running_max_end, i)),
    )
    return builder.result(
        spans=F.transform(
            output_spans,
            lambda span: span.dropFields("order", "certain", "start_byte", "end_byte"),
        ),
        redacted_text=F.when(
            F.size(spans) > 0, _redact(text_bytes, spans, running_max_end)
        ).otherwise(F.col("text")),
    )


def _candidate_kind(candidate: Column) -> Column:
    return F.get(nested_literal(KINDS, "array<string>"), candidate["generator"])


def _redact(text_bytes: Column, spans: Column, running_max_end: Column) -> Column:
    """Replace spans with tags. ``running_max_end[i]`` is the maximum end byte offset of the spans before span i."""

    def redact_span(span: Column, i: Column) -> Column:
        prev_end = F.get(running_max_end, i)
        gap = F.substring(text_bytes, prev_end + 1, span["start_byte"] - prev_end).cast(
            "string"
        )
        return F.when(
            span["start_byte"] >= prev_end,
            F.concat(gap, F.lit("["), F.upper(span["kind"]), F.lit("]")),
        )

    trailing_text = F.substr(text_bytes, F.element_at(running_max_end, -1) + 1).cast(
        "string"
    )
    return F.concat_ws("", F.transform(spans, redact_span), trailing_text)
