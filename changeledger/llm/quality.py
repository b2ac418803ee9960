"""Line-level quality filtering: rules remove lines, and a document that loses too much of its text is rejected.

All logic uses per-row expressions, so the plan is a scan with no shuffle. Expensive rules start with a cheap check
that short-circuits for most lines of prose.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeledger.llm.columns import (
    WORD_PATTERN,
    RowExpressionBuilder,
    bind,
    map_windows,
    ratio_or_zero,
    text_or_empty,
    total,
    extract_words,
)

LineRule = Callable[[Column], Column]

SYMBOL_PATTERN = r"[#*$%&|<>]"
# Sentence-ending punctuation in Latin, CJK, Arabic and Indic scripts.
_SENTENCE_ENDS = ".!?…。！？؟।"
_MENU_SEPARATORS = "|»›•·"
# Common menu and button labels.
_MENU_ITEMS = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "login",
    "menu",
    "next page",
    "previous page",
    "read more",
    "search",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
# Phrases found in legal notices, consent banners and placeholder text.
_BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)
# Longer lines are treated as prose that merely mentions a boilerplate phrase.
_MAX_NOTICE_CHARS = 200


def _is_unpunctuated(line: Column) -> Column:
    """Check whether most of the line is outside any sentence. This allows prose to end in an address or citation."""
    ends_with_terminator = reduce(or_, (line.endswith(char) for char in _SENTENCE_ENDS))
    terminator_pos_from_end = F.regexp_instr(
        F.reverse(line), F.lit(f"[{_SENTENCE_ENDS}]")
    )
    return ~(
        ends_with_terminator
        | terminator_pos_from_end.between(1, F.length(line) / 2 + 1)
    )


def _is_overpunctuated(line: Column) -> Column:
    """Check whether symbols and exclamation marks make up more than 10% of the line."""
    return F.regexp_count(line, F.lit(r"[#*$%&<>!]")) > F.greatest(
        F.length(line) / 10, F.lit(1)
    )


def _is_navigation(line: Column) -> Column:
    """Check whether the line is a delimited list of short items or a single menu label."""
    has_separator = reduce(or_, (line.contains(char) for char in _MENU_SEPARATORS))
    n_separators = F.regexp_count(line, F.lit(f"[{_MENU_SEPARATORS}]"))
    is_delimited_list = has_separator & (
        n_separators > F.greatest(F.length(line) / 40, F.lit(1))
    )
    return is_delimited_list | (
        (F.length(line) < 40) & line.rlike(rf"(?iU)^\W*(?:{'|'.join(_MENU_ITEMS)})\W*$")
    )


def _is_boilerplate(line: Column) -> Column:
    return (F.length(line) <= _MAX_NOTICE_CHARS) & line.rlike(
        f"(?i)©|{'|'.join(_BOILERPLATE_PHRASES)}"
    )


def _is_keyword_stuffed(line: Column) -> Column:
    """Check whether most of the line consists of words repeated five or more times in a row."""
    repeat_pattern = r"(?<!\S)(\S++)(?: \1(?!\S)){4,}+"
    precheck_pattern = r" (\S++) \1 \1 "
    return line.rlike(precheck_pattern) & (
        2 * F.length(F.regexp_replace(line, repeat_pattern, "")) < F.length(line)
    )


LINE_RULES: Mapping[str, LineRule] = {
    "navigation": _is_navigation,
    "boilerplate": _is_boilerplate,
    "overpunctuated": _is_overpunctuated,
    "stuffed": _is_keyword_stuffed,
    "unpunctuated": _is_unpunctuated,
}


def clean_lines(
    docs: DataFrame,
    rules: Mapping[str, LineRule] = LINE_RULES,
    max_lost_share: float = 0.4,
) -> DataFrame:
    """Remove the lines of ``text`` that match a rule, and flag which documents to keep based on the amount removed.

    Adds ``clean_text``, ``lines_removed`` (a count per rule; each line counts towards the first rule it matches),
    ``lost_share`` (the fraction of characters removed, ignoring blank lines) and ``kept`` (true if a word remains and
    ``lost_share`` is at most ``max_lost_share``). Existing columns with these names are replaced; others pass through.

    Blank lines are preserved. Null text is treated as empty and is not kept. Texts are not truncated and rows are
    evaluated independently, so duplicate rows get identical results and empty input produces empty output.
    """

    def evaluate_line(line: Column) -> Column:
        failures = [F.when(rule(line), name) for name, rule in rules.items()]
        is_blank = ~line.rlike(WORD_PATTERN)
        return F.struct(
            line.alias("line"),
            F.when(is_blank, 0).otherwise(F.length(line)).alias("chars"),
            F.when(~is_blank, F.coalesce(*failures, F.lit(None).cast("string"))).alias(
                "failed"
            ),
        )

    def count_failures(rule_name: str) -> Column:
        return F.size(F.filter(removed_lines, lambda line: line["failed"] == rule_name))

    builder = RowExpressionBuilder(docs)
    lines = builder.let(F.transform(F.split(text_or_empty(), "\n"), evaluate_line))
    removed_lines = builder.let(
        F.filter(lines, lambda line: line["failed"].isNotNull())
    )
    removed_chars = total(removed_lines["chars"])
    total_chars = total(lines["chars"])
    return builder.result(
        clean_text=F.array_join(
            F.filter(lines, lambda line: line["failed"].isNull())["line"], "\n"
        ),
        lines_removed=F.struct(*(count_failures(name).alias(name) for name in rules)),
        lost_share=ratio_or_zero(removed_chars, total_chars),
        kept=(removed_chars < total_chars)
        & (ratio_or_zero(removed_chars, total_chars) <= max_lost_share),
    )


def with_text_statistics(
    docs: DataFrame, min_words: int = 20, max_repeat_percent: int = 30, window: int = 8
) -> DataFrame:
    """Add statistics for the full ``text``, and a ``base_failed`` flag for documents that line cleaning cannot fix.

    ``n_words`` counts words split on ASCII whitespace and ``word_chars`` counts their code points. ``n_symbols`` counts
    ``SYMBOL_PATTERN`` matches. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by any n-gram of ``window`` words that occurs more than once. A document
    fails if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent`` of them are in such n-grams.

    Null text is treated as empty: all counts are 0 and it fails. Rows and columns are handled as in ``clean_lines``.
    """
    builder = RowExpressionBuilder(docs)
    text = builder.let(text_or_empty())
    words = builder.let(extract_words(text))
    n_repeat_words = _count_repeated_words(builder, words, window)
    lines = builder.let(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    )
    n_words = F.size(words).cast("long")
    return builder.result(
        n_words=n_words,
        word_chars=F.length(F.array_join(words, "")).cast("long"),
        n_symbols=F.regexp_count(text, F.lit(SYMBOL_PATTERN)).cast("long"),
        n_dup_lines=(F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        n_repeat_words=n_repeat_words,
        base_failed=(n_words < min_words)
        | (100 * n_repeat_words > max_repeat_percent * n_words),
    )


def _count_repeated_words(
    builder: RowExpressionBuilder, words: Column, window: int
) -> Column:
    """Count the words covered by duplicate n-grams.

    Candidates are found by hash. Only those are built as strings and compared, so collisions do not affect the result.
    """
    hashes = builder.let(_hash_windows(words, window))
    candidate_starts = _find_duplicate_ngram_starts(
        builder, hashes, F.sequence(F.lit(1), F.size(hashes))
    )
    ngrams = builder.let(
        map_windows(
            words, window, lambda ngram: F.concat_ws(" ", ngram), candidate_starts
        )
    )
    starts = _find_duplicate_ngram_starts(builder, ngrams, candidate_starts)
    newly_covered = F.transform(
        starts, lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(window))
    )
    return builder.let(F.coalesce(total(newly_covered), F.lit(0)))


def _hash_windows(words: Column, window: int) -> Column:
    """Hash the ``window`` words starting at each position by recursively combining the hashes of the two halves."""
    if window <= 1:
        return words

    def combine_hashes(half_hashes: Column) -> Column:
        shifted_hashes = F.slice(half_hashes, window // 2 + 1, F.size(half_hashes))
        return F.zip_with(
            half_hashes, shifted_hashes, lambda left, right: F.xxhash64(left, right)
        )

    return bind(_hash_windows(words, window - window // 2), combine_hashes)


def _find_duplicate_ngram_starts(
    builder: RowExpressionBuilder, runs: Column, starts: Column
) -> Column:
    """Return the ``starts`` of the duplicate n-grams in ``runs`` in ascending order, or null if there are none.

    Sorting makes duplicates adjacent. Most texts have no duplicates and skip the sort.
    """
    indexed_ngrams = F.arrays_zip(runs.alias("run"), starts.alias("start"))
    sorted_ngrams = builder.let(
        F.when(
            F.size(F.array_distinct(runs)) < F.size(runs), F.sort_array(indexed_ngrams)
        )
    )

    def is_duplicate(item: Column, i: Column) -> Column:
        return (item["run"] == F.get(sorted_ngrams, i - 1)["run"]) | (
            item["run"] == F.get(sorted_ngrams, i + 1)["run"]
        )

    return builder.let(F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"]))
