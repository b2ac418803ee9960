"""Predefined queries. Each applies one operator to a full table in a data directory, using production settings."""

from __future__ import annotations

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeledger.llm.columns import RowExpressionBuilder, nested_literal
from changeledger.llm.extraction import extract_main_text
from changeledger.llm.inputs import (
    PIECE_MODEL,
    WORD_TOKENIZER,
    read_corpus_table,
    read_documents_repartitioned,
    get_tokenizer_path,
)
from changeledger.llm.jaccard import cluster_by_similarity
from changeledger.llm.mixing import compute_sampling_rates, replicate
from changeledger.llm.piece_model import load_piece_model
from changeledger.llm.pieces import encode_and_verify
from changeledger.llm.pii import default_span_model, detect_pii
from changeledger.llm.pii_candidates import CERTAIN_KINDS, KINDS
from changeledger.llm.quality import clean_lines, with_text_statistics
from changeledger.llm.token_files import read_token_files, write_token_files
from changeledger.llm.toxicity import (
    ToxicityModel,
    fit_toxicity,
    is_held_out,
    score_toxicity,
)
from changeledger.llm.warc import read_archives, write_archives
from changeledger.sources.scratch import allocate_scratch_folder

END_OF_DOCUMENT_ID = 2


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, its cleaned text, and whether it passes the quality filters."""
    cleaned = with_text_statistics(
        clean_lines(read_documents_repartitioned(spark, data_dir))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    is_kept = (F.col("kept") & ~F.col("base_failed")).alias("kept")
    return cleaned.select(
        "doc_id", *count_columns, "base_failed", is_kept, "lost_share", "clean_text"
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    model = load_piece_model(get_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    docs = read_documents_repartitioned(spark, data_dir).select("doc_id", "text")
    return encode_and_verify(docs, model).select(
        "doc_id", "n_tokens", "round_trips", "ids"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing the host's template boilerplate."""
    articles = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of neighbours with similarity of at least 0.8."""
    return cluster_by_similarity(read_documents_repartitioned(spark, data_dir))


def train_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, excluding the 20% holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~is_held_out(F.col("doc_id"))
    )
    return fit_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out of training."""
    scored = score_toxicity(
        read_documents_repartitioned(spark, data_dir), train_toxicity(spark, data_dir)
    )
    return scored.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest for ``CERTAIN_KINDS``."""
    model = default_span_model(spark)
    builder = RowExpressionBuilder(
        detect_pii(read_documents_repartitioned(spark, data_dir), model).select(
            "doc_id", "spans"
        )
    )

    def to_sortable_entry(span: Column) -> Column:
        kind_rank = F.array_position(
            nested_literal(KINDS, "array<string>"), span["kind"]
        )
        entry = F.concat_ws(":", span["kind"], span["start"], span["end"])
        return F.struct(
            kind_rank, span["start"], span["kind"].alias("kind"), entry.alias("entry")
        )

    def filter_entries(*kinds: str) -> Column:
        return F.filter(sorted_spans, lambda span: span["kind"].isin(*kinds))["entry"]

    sorted_spans = builder.let(F.sort_array(F.transform("spans", to_sortable_entry)))
    columns = {
        f"n_{kind}": F.size(filter_entries(kind)).cast("long") for kind in CERTAIN_KINDS
    }
    columns["base_sha256"] = F.sha2(
        F.array_join(filter_entries(*CERTAIN_KINDS), ","), 256
    )
    columns["spans"] = F.array_join(sorted_spans["entry"], ",")
    return builder.result(**columns).select("doc_id", *columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch in which each source's share is proportional to the square root of its size."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return replicate(docs, compute_sampling_rates(docs))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, storing duplicate payloads as revisit records, and read the records back."""
    folder = allocate_scratch_folder(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), folder)
    records = read_archives(spark, folder)
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "fault",
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token ids to ORC files, then read back each document's start offset, token count and checksum."""
    folder = allocate_scratch_folder(spark, "token-files")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        docs,
        folder,
        get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT_ID,
    )
    checksum = F.arrow_udf(_checksums, "long")("ids")
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", checksum.alias("ids_crc32")
    )


def _checksums(ids: pa.Array) -> pa.Array:
    """Compute the CRC-32 of each id list, encoded as little-endian 32-bit integers."""
    values = ids.values.to_numpy().astype("<i4", copy=False)
    return pa.array(
        [
            zlib.crc32(values[start:end])
            for start, end in pairwise(ids.offsets.to_pylist())
        ],
        pa.int64(),
    )
