"""SentencePiece encoding and decoding of whole documents.

Each distinct word in the corpus is segmented once. A size-limited table of the most frequent words is then broadcast
to avoid shuffling on hot keys. Rare words are joined back to their documents with regular joins.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeledger.llm.batches import iter_slices_by_size
from changeledger.llm.columns import RowExpressionBuilder, nested_literal, text_or_empty
from changeledger.llm.piece_lattice import segment_words
from changeledger.llm.piece_model import (
    PieceModel,
    split_words,
    compute_word_boundaries,
)
from changeledger.session import temporary_settings
from changeledger.sources.scratch import materialize, staged

_LATTICE_CHARS_PER_TASK = 500_000
# Each slice's lookup scans the whole frequent-word table, so use larger slices than usual.
_LOOKUP_BYTES = 9 << 20
_WORD_IDS_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.list_(pa.int32())})
# Per-row overhead in the broadcast table, excluding the word and its ids.
_ROW_BYTES = 8
_LOW_DISK_USAGE_CONF = {
    # A step's shuffle files are never read again once its result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    "spark.sql.parquet.compression.codec": "zstd",
}


def encode_pieces(
    docs: DataFrame, model: PieceModel, broadcast_bytes: int = 32 << 20
) -> DataFrame:
    """Tokenize the full ``text`` into an ``ids`` column, matching the output of the ``sentencepiece`` library.

    ``broadcast_bytes`` limits the size of the broadcast word table and does not affect the result. Null and empty
    texts produce no ids, and duplicate rows produce identical ids. Runs of more than ``MAX_WORD_CHARS`` characters
    without a word boundary are encoded in chunks of that length. They decode to the same text, but the pieces may
    differ from the library's near chunk boundaries. An existing ``ids`` column is overwritten and all others pass
    through. Empty input produces empty output.
    """
    spark = docs.sparkSession
    boundaries = compute_word_boundaries(model)
    # Only used to join documents to their rare words. A collision just attaches extra words to a document.
    join_key = F.xxhash64("doc_id", "text").alias("key")
    texts_df = docs.select(join_key, text_or_empty().alias("text"))

    counts_df = texts_df.select("text").mapInArrow(
        partial(_count_words, boundaries=boundaries), "word string, uses long"
    )
    with (
        temporary_settings(spark, _LOW_DISK_USAGE_CONF),
        staged(
            counts_df.groupBy("word").agg(F.sum("uses").alias("uses")), "words"
        ) as words_df,
        staged(
            segment_words(_repartition_by_lattice_size(words_df), model), "word-ids"
        ) as word_ids_df,
    ):
        frequent = spark.sparkContext.broadcast(
            _collect_frequent_words(word_ids_df, broadcast_bytes)
        )
        find_rare = partial(_find_rare_words, boundaries=boundaries, frequent=frequent)
        joined_df = texts_df.mapInArrow(find_rare, "key long, word string").join(
            word_ids_df, "word"
        )
        rare_df = materialize(
            joined_df.groupBy("key").agg(
                F.collect_set(F.struct("word", "ids")).alias("rare")
            ),
            "rare",
        )

    @F.arrow_udf("array<int>")
    def assemble(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        frequent_words = _decompress(frequent.value)
        for texts, rare_words in batches:
            for chunk in iter_slices_by_size(texts, _LOOKUP_BYTES):
                yield _assemble_token_ids(
                    split_words(texts[chunk], boundaries),
                    frequent_words,
                    rare_words[chunk].flatten(),
                )

    keyed_df = docs.drop("ids").select(join_key, F.struct("*").alias("doc"))
    return keyed_df.join(rare_df, "key", "left").select(
        "doc.*", assemble(text_or_empty("doc.text"), "rare").alias("ids")
    )


def decode_pieces(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode the ``ids`` array into a ``decoded_text`` column, entirely within the JVM.

    The result matches the original text, except that the space marker (U+2581) decodes to a space. A null array
    decodes to null. Control ids decode to an empty string, null or invalid ids to the model's unknown piece, and
    invalid UTF-8 to U+FFFD. An existing ``decoded_text`` column is overwritten and all others pass through.
    """
    base64_surfaces = [base64.b64encode(surface).decode() for surface in model.surfaces]
    surfaces = nested_literal(base64_surfaces, "array<binary>").cast("array<string>")
    unk_surface = model.surfaces[model.unknown_id].decode()
    builder = RowExpressionBuilder(encoded_df)
    raw_text = builder.let(
        F.array_join(
            F.transform("ids", lambda piece_id: F.get(surfaces, piece_id)),
            "",
            unk_surface,
        )
    )
    text = F.substr(
        F.make_valid_utf8(raw_text), F.when(raw_text.startswith(" "), 2).otherwise(1)
    )
    return builder.result(decoded_text=text)


def encode_and_verify(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Encode and decode each document, adding ``n_tokens`` and ``round_trips`` (whether the decoded text matches)."""
    return decode_pieces(encode_pieces(docs, model), model).withColumns(
        {
            "n_tokens": F.size("ids").cast("long"),
            "round_trips": F.col("decoded_text") == text_or_empty(),
        }
    )


def _repartition_by_lattice_size(words_df: DataFrame) -> DataFrame:
    """Repartition by expected lattice size rather than input bytes, since each word expands to dozens of edges."""
    total_chars = words_df.agg(F.sum(F.length("word"))).first()[0] or 0
    num_partitions = max(
        total_chars // _LATTICE_CHARS_PER_TASK,
        words_df.sparkSession.sparkContext.defaultParallelism,
    )
    return words_df.repartition(num_partitions, "word")


def _collect_frequent_words(word_ids_df: DataFrame, max_bytes: int) -> list[bytes]:
    """Collect whole frequency buckets, most frequent first, while they fit within ``max_bytes``.

    Words that occur only once are skipped because they do not benefit from broadcasting.
    """
    repeated_df = word_ids_df.filter(F.col("uses") > 1).withColumn(
        "level", F.floor(4 * F.log2("uses"))
    )
    sizes_df = repeated_df.groupBy("level").agg(
        F.sum(F.octet_length("word") + 4 * F.size("ids") + _ROW_BYTES)
    )
    levels, remaining_bytes = [], max_bytes
    for level, size in sorted(sizes_df.collect(), reverse=True):
        remaining_bytes -= size
        if remaining_bytes >= 0:
            levels.append(level)
    frequent_df = repeated_df.filter(F.col("level").isin(levels)).select("word", "ids")
    return [
        bytes(row.packed)
        for row in frequent_df.mapInArrow(_compress, "packed binary").collect()
    ]


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize batches as compressed Arrow IPC to shrink the collected result and each executor's broadcast file."""
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as writer:
            writer.write_batch(batch.sort_by("word"))
        yield pa.record_batch({"packed": [sink.getvalue().to_pybytes()]})


def _decompress(payloads: list[bytes]) -> pa.Table:
    tables = (
        pa.ipc.open_stream(payload).read_all().cast(_WORD_IDS_SCHEMA)
        for payload in payloads
    )
    return pa.concat_tables([_WORD_IDS_SCHEMA.empty_table(), *tables]).combine_chunks()


def _count_words(
    batches: Iterator[pa.RecordBatch], boundaries: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_slices_by_size(batch["text"]):
            counts = split_words(batch["text"][chunk], boundaries).values.value_counts()
            yield pa.record_batch(counts.flatten(), names=["word", "uses"])


def _find_rare_words(
    batches: Iterator[pa.RecordBatch], boundaries: np.ndarray, frequent: Broadcast
) -> Iterator[pa.RecordBatch]:
    frequent_words = _decompress(frequent.value)["word"]
    for docs in (
        batch[chunk]
        for batch in batches
        for chunk in iter_slices_by_size(batch["text"], _LOOKUP_BYTES)
    ):
        words = split_words(docs["text"], boundaries)
        rare_indices = np.flatnonzero(
            _lookup_word_indices(words.values, frequent_words) < 0
        )
        doc_indices = (
            np.searchsorted(words.offsets.to_numpy(), rare_indices, side="right") - 1
        )
        yield pa.record_batch(
            {
                "key": docs["key"].take(doc_indices),
                "word": words.values.take(rare_indices),
            }
        )


def _assemble_token_ids(
    words: pa.ListArray, frequent: pa.Table, rare: pa.StructArray
) -> pa.ListArray:
    lookup_table = pa.concat_tables(
        [frequent, pa.Table.from_arrays(rare.flatten(), schema=frequent.schema)]
    )
    ids = (
        lookup_table["ids"]
        .combine_chunks()
        .take(_lookup_word_indices(words.values, lookup_table["word"]))
    )
    return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)


def _lookup_word_indices(words: pa.Array, known_words: pa.ChunkedArray) -> np.ndarray:
    """Return each word's index in ``known_words``, or -1. The hash table is built on ``words``, the smaller side."""
    dict_encoded = words.dictionary_encode()
    codes = pc.index_in(known_words, dict_encoded.dictionary).fill_null(-1).to_numpy()
    matched_indices = np.flatnonzero(codes >= 0)
    index_by_code = np.full(len(dict_encoded.dictionary), -1, np.int32)
    index_by_code[codes[matched_indices]] = matched_indices
    return index_by_code[dict_encoded.indices.to_numpy()]
