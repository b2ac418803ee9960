"""Tests that Order MinHash signatures match a naive implementation and reflect edits, order and repetition."""

from __future__ import annotations

import re
from random import Random

from pyspark.sql import Window
from pyspark.sql import functions as F

from changeledger.llm.fingerprints import signature_similarity, to_hex, with_signature
from tests.comparing import index_by_key, get_query_plan, collect_records
from tests.llm.corpora import (
    create_documents_df,
    create_df,
    make_edge_case_documents,
    generate_prose,
    add_conflicting_columns,
)


def compute_similarity_to_first(spark, texts: list[str]) -> list[float]:
    signatures_df = with_signature(create_documents_df(spark, texts), entries=512)
    first_signature = F.first("signature").over(Window.orderBy("doc_id"))
    paired_df = signatures_df.withColumn("first", first_signature)
    return [
        row[0]
        for row in paired_df.select(
            signature_similarity(F.col("signature"), F.col("first"))
        ).collect()
    ]


def test_signatures_match_naive_sort_based_implementation(spark):
    docs_df = create_documents_df(
        spark,
        [generate_prose(0, 200), "to be or not to be or not to be", "one two three"],
    )
    words = F.split("text", r"\s+")
    kmers_df = docs_df.select(
        "doc_id",
        words.alias("words"),
        F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("at"),
    )
    kmers_df = kmers_df.withColumn("kmer", F.xxhash64(F.slice("words", "at", 2)))
    occurrence = (
        F.row_number().over(Window.partitionBy("doc_id", "kmer").orderBy("at")) - 1
    )
    hashed_df = kmers_df.withColumn(
        "hashed", F.shiftrightunsigned(F.xxhash64("kmer", occurrence), 28)
    )
    points_df = hashed_df.withColumn(
        "point", F.explode(F.lit([n * 2**28 for n in range(16)]).cast("array<long>"))
    )
    ring_distance_window = Window.partitionBy("doc_id", "point").orderBy(
        F.pmod(F.col("hashed") - F.col("point") * 16, 2**36)
    )
    entries_df = (
        points_df.withColumn("rank", F.row_number().over(ring_distance_window))
        .filter("rank <= 2")
        .groupBy("doc_id", "point")
        .agg(
            F.hash(
                "point", F.sort_array(F.collect_list(F.struct("at", "kmer")))["kmer"]
            ).alias("entry")
        )
    )
    expected_df = entries_df.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("point", "entry")))["entry"]
    )
    assert index_by_key(
        with_signature(docs_df, entries=16), "doc_id", "signature"
    ) == dict(expected_df.collect())


def test_similarity_decreases_with_edit_count(spark):
    words = generate_prose(0, 2_000).split()
    edit_order = Random(0).sample(range(len(words)), len(words))
    variants = [
        [f"x{n}" if edit_order[n] < num_edits else word for n, word in enumerate(words)]
        for num_edits in (0, 40, 200, 800)
    ]
    similarities = compute_similarity_to_first(
        spark, [*map(" ".join, variants), generate_prose(1, 2_000)]
    )
    assert similarities == sorted(set(similarities), reverse=True)
    assert similarities[0] == 1 and similarities[1] > 0.75 and similarities[-1] < 0.02


def test_reordering_and_repetition_reduce_similarity_despite_shared_kmers(spark):
    passage_a = generate_prose(0, 1_000)
    passage_b = generate_prose(1, 1_000)
    _, reordered_similarity, repeated_similarity = compute_similarity_to_first(
        spark,
        [
            f"{passage_a} {passage_b}",
            f"{passage_b} {passage_a}",
            f"{passage_a} {passage_b} " * 2,
        ],
    )
    assert 0.4 < reordered_similarity < 0.65 and 0.15 < repeated_similarity < 0.35


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    signatures_df = with_signature(
        add_conflicting_columns(
            create_df(spark, "documents", make_edge_case_documents())
        )
    )
    fingerprints = [
        row["hex"]
        for row in collect_records(
            signatures_df.withColumn("hex", to_hex(F.col("signature")))
        )
    ]
    assert all(
        re.fullmatch("[0-9A-F]{1024}", fingerprint) for fingerprint in fingerprints
    )
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints] == [
        0,
        0,
        0,
        3,
        4,
        5,
        6,
        7,
        7,
        9,
        10,
        0,
    ]
    assert not re.search("Exchange|Python", get_query_plan(signatures_df))
    assert with_signature(create_documents_df(spark, [])).isEmpty()
