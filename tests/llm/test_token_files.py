"""Tests that token files store token IDs in order and that their metadata enables data skipping."""

from __future__ import annotations

import struct
import zlib
from itertools import accumulate
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from changeledger.llm import word_encoder
from changeledger.llm.inputs import WORD_TOKENIZER, get_tokenizer_path
from changeledger.llm.queries import token_file_round_trip
from changeledger.llm.token_files import read_token_files, write_token_files
from tests.comparing import index_by_key, get_query_plan, collect_records
from tests.llm.corpora import (
    make_document,
    create_df,
    make_edge_case_documents,
    generate_prose,
    read_rows,
    add_conflicting_columns,
    write_corpus,
)


def encode_with_reference_tokenizer(
    texts: list[str | None], tokenizer_name: str = WORD_TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def test_sample_round_trips(spark, sample_dir):
    rows = sorted(read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"])
    expected_ids = encode_with_reference_tokenizer([row["text"] for row in rows])
    assert index_by_key(
        token_file_round_trip(spark, sample_dir),
        "doc_id",
        "start",
        "n_tokens",
        "ids_crc32",
    ) == {
        row["doc_id"]: (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for row, ids, start in zip(
            rows, expected_ids, accumulate(map(len, expected_ids), initial=0)
        )
    }


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr(word_encoder, "_MAX_CACHE_BYTES", 10_000)
    rng = Random(0)
    fragments = [
        *" \t\n\x0b\x1c  .,'!1Σσßİ́̌😀中\x00Jé",
        "'s",
        "the",
        "The",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(15))) for _ in range(3_000)]
    encoder = word_encoder.WordEncoder(
        Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    )
    encoded_batches = [
        encoder.encode(pa.array(texts[start : start + 100]), 2).to_pylist()
        for start in range(0, len(texts), 100)
    ]
    assert sum(encoded_batches, []) == encode_with_reference_tokenizer(texts, name)


def test_files_are_sorted_striped_and_pruned_by_bloom_filters(spark, tmp_path):
    rows = [
        make_document(2 * n, generate_prose(n, 30))
        for n in Random(0).sample(range(9_000), 9_000)
    ]
    write_options = {"shards": 2, "stripe_bytes": 10_000, "rows_per_index_entry": 1_000}
    write_token_files(
        create_df(spark, "documents", rows),
        str(tmp_path),
        get_tokenizer_path(WORD_TOKENIZER),
        2,
        **write_options,
    )
    files = [orc.ORCFile(path) for path in sorted((tmp_path / "tokens").glob("*.orc"))]
    assert [
        doc_id for file in files for doc_id in file.read()["doc_id"].to_pylist()
    ] == list(range(0, 18_000, 2))
    assert [(file.nstripes > 1, file.row_index_stride) for file in files] == [
        (True, 1_000)
    ] * 2

    def count_scanned_rows(doc_id: int) -> int:
        filtered_df = spark.read.orc(str(tmp_path / "tokens")).filter(
            f"doc_id = {doc_id}"
        )
        filtered_df.collect()
        return (
            filtered_df._jdf.queryExecution()
            .executedPlan()
            .collectLeaves()
            .head()
            .longMetric("numOutputRows")
            .value()
        )

    # The odd ID is absent but within a row group's min/max range, so only the Bloom filter can prune that group.
    assert 0 < count_scanned_rows(5_000) <= 1_000 and count_scanned_rows(5_001) == 0
    document_df = read_token_files(spark, str(tmp_path)).filter("doc_id = 5000")
    assert "EqualTo(doc_id,5000)" in get_query_plan(document_df, "formatted")


def test_handles_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    edge_case_df = add_conflicting_columns(
        create_df(spark, "documents", make_edge_case_documents())
    )
    write_token_files(
        edge_case_df, str(tmp_path), get_tokenizer_path(WORD_TOKENIZER), 2
    )
    rows = collect_records(read_token_files(spark, str(tmp_path)).orderBy("start"))
    assert [row["doc_id"] for row in rows] == [None, None, *range(7), 20, 20, 20]
    assert [row["start"] for row in rows] == list(
        accumulate((row["n_tokens"] for row in rows[:-1]), initial=0)
    )
    assert sorted(row["ids"] for row in rows) == sorted(
        encode_with_reference_tokenizer(
            [row["text"] for row in make_edge_case_documents()]
        )
    )


def test_empty_table_round_trips(spark, tmp_path):
    assert token_file_round_trip(spark, write_corpus(tmp_path)).isEmpty()
