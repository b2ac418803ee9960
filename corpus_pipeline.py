"""Convert raw documents to token IDs: drop toxic documents and near-duplicates, redact PII, mix sources and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder of input tables. Every stage except the last
returns exactly the ``documents`` columns. Null text is treated as empty but stays null, nulls in other columns pass
through, text is never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeledger.llm.inputs import (
    DOCUMENT_COLUMNS,
    PIECE_MODEL,
    read_documents_repartitioned,
    get_tokenizer_path,
)
from changeledger.llm.jaccard import keep_one_per_class
from changeledger.llm.mixing import compute_sampling_rates, replicate
from changeledger.llm.piece_model import load_piece_model
from changeledger.llm.pieces import encode_and_verify
from changeledger.llm.pii import default_span_model, detect_pii
from changeledger.llm.queries import train_toxicity
from changeledger.llm.toxicity import score_toxicity
from changeledger.sources.scratch import materialize, staged


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents scored below 0.5 by a model trained on the labels in ``sf_dir``. Duplicates score the same."""
    scored = score_toxicity(
        docs.select(*DOCUMENT_COLUMNS), train_toxicity(spark, sf_dir)
    )
    return scored.filter(F.col("predicted") == 0).select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID row per near-duplicate group. Identical rows and texts with no words count as duplicates."""
    return keep_one_per_class(docs.select(*DOCUMENT_COLUMNS))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars``. Rows without PII are unchanged."""
    annotated = detect_pii(docs.select(*DOCUMENT_COLUMNS), default_span_model(spark))
    n_chars = F.when(F.size("spans") > 0, F.length("redacted_text")).otherwise(
        F.col("n_chars")
    )
    return annotated.withColumns(
        {"text": F.col("redacted_text"), "n_chars": n_chars}
    ).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch with rebalanced sources. A document keeps its ID and may appear zero or more times."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return replicate(docs, compute_sampling_rates(docs)).select(*DOCUMENT_COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, as SentencePiece ``ids`` and flag whether they decode to its text."""
    encoded = encode_and_verify(
        docs.select(*DOCUMENT_COLUMNS),
        load_piece_model(get_tokenizer_path(PIECE_MODEL)),
    )
    return encoded.select("doc_id", "lang", "source", "n_tokens", "round_trips", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to ``documents``. Each result is stored in ``spark.checkpoint.dir``; only the last stays."""
    *intermediate_stages, (last_name, last_stage) = STAGES
    docs = read_documents_repartitioned(spark, sf_dir)
    with ExitStack() as stack:
        for name, stage in intermediate_stages:
            docs = stack.enter_context(staged(stage(spark, docs, sf_dir), name))
        return materialize(last_stage(spark, docs, sf_dir), last_name)
