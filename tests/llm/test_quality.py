"""Tests for line filtering, document filtering and document-level text statistics."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from changeledger.llm import quality
from changeledger.llm.columns import map_windows
from changeledger.llm.inputs import read_corpus_table
from changeledger.llm.quality import clean_lines, with_text_statistics
from changeledger.llm.queries import line_quality
from changeledger.llm.queries_sql import TEXT_STATISTICS
from tests.comparing import (
    assert_same_rows,
    index_by_key,
    get_query_plan,
    collect_records,
    run_duckdb,
)
from tests.llm.corpora import (
    create_documents_df,
    create_df,
    make_edge_case_documents,
    generate_prose,
    read_rows,
    add_conflicting_columns,
    write_corpus,
)

# Synthetic low-quality lines, mapped to the rule that removes each one.
FAILING_LINES = {
    "Home | News | Sport | Weather.": "navigation",
    "» Sign in": "navigation",
    "Copyright 2020. All Rights Reserved.": "boilerplate",
    "BUY!! THIS!! NOW!!": "overpunctuated",
    "cheap. cheap. cheap. cheap. cheap. cheap.": "stuffed",
    "Yes. and then a list of words that never ends": "unpunctuated",
}
PASSING_LINES = [
    "",
    "It costs $5 & 10% more. Still, it sells well!",
    "Write to the office before the end of the month. info@example.com",
    "这是一个句子。",
    "The court read the privacy policy. " * 7,
]


def test_each_rule_removes_matching_lines_and_preserves_prose(spark):
    body = "\n".join([generate_prose(0), *PASSING_LINES])
    cleaned_rows = collect_records(
        clean_lines(
            create_documents_df(spark, [f"{line}\n{body}" for line in FAILING_LINES])
        )
    )
    assert [
        [rule for rule, count in row["lines_removed"].items() if count]
        for row in cleaned_rows
    ] == [[rule] for rule in FAILING_LINES.values()]
    assert {(row["clean_text"], row["kept"]) for row in cleaned_rows} == {(body, True)}


def test_rule_boundary_conditions(spark):
    # Synthetic lines, mapped to the rule that removes each one (None if the line is kept).
    expected = {
        **{f"Done{terminator}": None for terminator in ".!?…。！？؟।"},
        **{f"a {separator} b {separator} c.": "navigation" for separator in "|»›•·"},
        "a | b.": None,
        ".": None,
        "Done.\r": None,
        "ab.cde": None,
        "a.cdef": "unpunctuated",
        "go. go. go. go. go.": "stuffed",
        "a\tgo. go. go. go. go.\tb.": "stuffed",
        "go. go. go. go.": None,
        "ago. go. go. go. go.": None,
        "go. go. go.  go. go.": None,
    }
    cleaned_rows = collect_records(
        clean_lines(create_documents_df(spark, list(expected)))
    )
    actual = {
        row["text"]: next(
            (rule for rule, count in row["lines_removed"].items() if count), None
        )
        for row in cleaned_rows
    }
    assert actual == expected


@pytest.mark.parametrize(
    ("rule", "costly"),
    [
        ("unpunctuated", "reverse"),
        ("navigation", "regexp_count"),
        ("stuffed", "regexp_replace"),
    ],
)
def test_rules_short_circuit_expensive_checks_on_prose(
    spark, monkeypatch, rule, costly
):
    monkeypatch.setattr(F, costly, lambda *_: F.raise_error(F.lit("worked out")))
    cleaned_df = clean_lines(
        create_documents_df(spark, [generate_prose(0)]),
        {rule: quality.LINE_RULES[rule]},
    )
    assert index_by_key(cleaned_df, "doc_id", "clean_text") == {0: generate_prose(0)}


def test_splits_words_only_on_ascii_whitespace(spark):
    texts = [
        f"a{separator}b"
        for separator in " \t\n\x0b\x0c\r" + "\x08\x0e\x1c\x85\xa0\u2028\u3000"
    ]
    assert [
        row["n_words"]
        for row in collect_records(
            with_text_statistics(create_documents_df(spark, texts))
        )
    ] == 6 * [2] + 7 * [1]


def test_max_lost_share_is_inclusive(spark):
    cleaned_df = clean_lines(
        create_documents_df(spark, ["Stays.\ngoes", "Stay.\ngoes", "gone"]),
        max_lost_share=0.4,
    )
    assert index_by_key(cleaned_df, "doc_id", "lost_share", "kept") == {
        0: (0.4, True),
        1: (4 / 9, False),
        2: (1.0, False),
    }


def test_custom_rules_replace_defaults(spark):
    cleaned_df = clean_lines(
        create_documents_df(spark, ["> quoted\nno full stop"]),
        {"quote": lambda line: line.startswith(">")},
    )
    assert index_by_key(cleaned_df, "clean_text", "lines_removed") == {
        "no full stop": {"quote": 1}
    }


def test_counts_words_covered_by_repeated_ngrams(spark):
    ngram = "a b c d e f g h"
    texts = [
        f"{ngram} x {ngram}",
        f"{ngram} i y {ngram} i",
        "a b c d e f g x a b c d e f g",
        "z " * 9,
        "z " * 8,
    ]
    stats_df = with_text_statistics(
        create_documents_df(spark, [*texts, "#one\n\n#one\n \n \n#one\r"])
    )
    assert [row["n_repeat_words"] for row in collect_records(stats_df)] == [
        16,
        18,
        0,
        9,
        0,
        0,
    ]
    assert index_by_key(
        stats_df, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines"
    )[5] == (3, 12, 3, 1)


def generate_repetitive_texts() -> list[str | None]:
    """Generate texts from a two- or three-word vocabulary so that n-grams of any length repeat by chance."""
    rng = Random(0)
    return [
        None,
        *(" ".join(rng.choices(["a", "b", "ab"][: 2 + n % 2], k=n)) for n in range(80)),
    ]


def count_repeated_words(text: str | None, ngram_size: int) -> int:
    words = (text or "").split()
    ngrams = [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    return len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(ngram_size)
        }
    )


@pytest.mark.parametrize("window", [1, 2, 3, 5, 8, 11])
def test_repeated_word_count_matches_brute_force(spark, window):
    texts = generate_repetitive_texts()
    rows = collect_records(
        with_text_statistics(create_documents_df(spark, texts), window=window)
    )
    assert [row["n_repeat_words"] for row in rows] == [
        count_repeated_words(text, window) for text in texts
    ]


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark, monkeypatch):
    monkeypatch.setattr(
        quality,
        "_hash_windows",
        lambda words, _: F.array_repeat(F.lit(0), F.size(words)),
    )
    texts = generate_repetitive_texts()
    rows = collect_records(with_text_statistics(create_documents_df(spark, texts)))
    assert [row["n_repeat_words"] for row in rows] == [
        count_repeated_words(text, 8) for text in texts
    ]


def test_unique_ngrams_are_not_materialized(spark, monkeypatch):
    def guarded_map_windows(items, length, function, *starts):
        def raise_on_unique(ngram):
            return F.when(
                F.array_contains(ngram, "unique"), F.raise_error(F.lit("spelt out"))
            ).otherwise(function(ngram))

        return map_windows(items, length, raise_on_unique, *starts)

    monkeypatch.setattr(quality, "map_windows", guarded_map_windows)
    texts = ["a b c d e f g h unique a b c d e f g h", "a b c d e f g h unique"]
    assert index_by_key(
        with_text_statistics(create_documents_df(spark, texts)),
        "doc_id",
        "n_repeat_words",
    ) == {0: 16, 1: 0}


@pytest.mark.parametrize("corpus", ["sample", "odd", "empty"])
def test_statistics_match_reference_sql(spark, sample_dir, tmp_path, corpus):
    rows = make_edge_case_documents() if corpus == "odd" else []
    data_dir = (
        sample_dir if corpus == "sample" else write_corpus(tmp_path, documents=rows)
    )
    expected = run_duckdb(TEXT_STATISTICS, data_dir)
    assert_same_rows(
        line_quality(spark, data_dir).select(expected.column_names), expected
    )


def test_quality_filter_agrees_with_labels(spark, sample_dir):
    quality_df = line_quality(spark, sample_dir)
    flags_by_id = index_by_key(quality_df, "doc_id", "kept", "base_failed")
    high_quality, low_quality = (
        [
            flags_by_id[r["doc_id"]]
            for r in read_rows(sample_dir, "labels")
            if r["quality"] == q
        ]
        for q in (1, 0)
    )
    assert sum(kept or base_failed for kept, base_failed in high_quality) >= 0.99 * len(
        high_quality
    )
    assert sum(kept for kept, _ in low_quality) <= 0.05 * len(low_quality)


def test_plan_has_no_shuffles_or_python_udfs(spark, sample_dir):
    quality_df = with_text_statistics(
        clean_lines(read_corpus_table(spark, sample_dir, "documents"))
    )
    assert not re.search("Exchange|Python", get_query_plan(quality_df))


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    cleaned_rows = collect_records(
        clean_lines(
            add_conflicting_columns(
                create_df(spark, "documents", make_edge_case_documents())
            )
        )
    )
    assert [row["doc_id"] for row in cleaned_rows if row["kept"]] == [
        5,
        20,
        20,
        20,
        None,
    ]
    assert [row["clean_text"] for row in cleaned_rows[:2]] == ["", ""]
    assert {(row["a.b"], row["word"]) for row in cleaned_rows} == {("extra", "extra")}
