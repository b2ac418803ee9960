"""Candidate span generation and feature extraction for PII detection.

Patterns use possessive quantifiers and match only from the start of a character run. They find the same matches as
the naive patterns, but in linear time and without recursion, even on very long runs of letters or digits.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from changeledger.llm.columns import (
    RowExpressionBuilder,
    bind,
    nested_literal,
    prefix_scan,
    ratio_or_zero,
)

_CONTEXT_BYTES = 32


class CandidateGenerator(NamedTuple):
    """A rule that finds the leftmost non-overlapping matches of ``pattern`` in texts passing the ``needs`` prefilter.

    If ``certain`` is set, every ``well_formed`` match is treated as PII. ``cues`` are context keywords for the kind.
    """

    kind: str
    needs: str
    pattern: str
    well_formed: Callable[[Column], Column]
    cues: tuple[str, ...]
    certain: bool = False


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _has_digit_count(min_len: int, max_len: int) -> Callable[[Column], Column]:
    return lambda value: F.length(_extract_digits(value)).between(min_len, max_len)


def _passes_luhn(min_len: int, max_len: int) -> Callable[[Column], Column]:
    return lambda value: _has_digit_count(min_len, max_len)(value) & F.call_function(
        "luhn_check", _extract_digits(value)
    )


def _matches(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


def _has_valid_octets(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def iban_remainder(value: Column) -> Column:
    """Return the ISO 13616 mod-97 remainder of an IBAN, which is 1 if its check digits are valid."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.concat(F.substr(value, F.lit(5)), F.substring(value, 1, 4))
    return F.aggregate(
        F.regexp_extract_all(rotated, F.lit("[0-9A-Z]"), 0), F.lit(0), update_remainder
    )


# Context keywords for each PII kind, followed by keywords that indicate non-PII numbers and codes.
_EMAIL_CUES = ("contact", "correo", "courriel", "email", "mail", "reach", "write")
_HOST_CUES = ("address", "client", "from", "host", "ip", "server")
_CARD_CUES = (
    "amex",
    "card",
    "carte",
    "credit",
    "karte",
    "mastercard",
    "tarjeta",
    "visa",
)
_PHONE_CUES = (
    "call",
    "cell",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "teléfono",
    "téléphone",
)
_SSN_CUES = ("security", "social", "ssn", "taxpayer")
_BANK_CUES = ("account", "bank", "compte", "cuenta", "iban", "konto", "transfer")
_SECRET_CUES = (
    "apikey",
    "bearer",
    "key",
    "passwd",
    "password",
    "pwd",
    "secret",
    "token",
)
NEGATIVE_CUES = (
    "build",
    "checksum",
    "commit",
    "hash",
    "invoice",
    "isbn",
    "order",
    "part",
    "price",
    "serial",
    "sha",
    "sku",
    "ticket",
    "total",
    "tracking",
    "version",
)

_DIGIT = "[0-9]"
_AT_SIGN = "@"
_SPELT_AT = r"[\[(](?i:at)[\])]"
_ASSIGNMENT = "[:=]"

GENERATORS = (
    CandidateGenerator(
        "email",
        _AT_SIGN,
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _matches("@"),
        _EMAIL_CUES,
        certain=True,
    ),
    CandidateGenerator(
        "ip",
        _DIGIT,
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _has_valid_octets,
        _HOST_CUES,
        certain=True,
    ),
    CandidateGenerator(
        "card",
        _DIGIT,
        r"[0-9](?:[ -]?[0-9])++",
        _passes_luhn(16, 19),
        _CARD_CUES,
        certain=True,
    ),
    CandidateGenerator(
        "phone",
        _DIGIT,
        r"\+[0-9][ ().0-9-]+[0-9]",
        _has_digit_count(8, 15),
        _PHONE_CUES,
        certain=True,
    ),
    CandidateGenerator(
        "spelt_email",
        _SPELT_AT,
        r"(?i)(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        _matches(r"[A-Za-z]{2}$"),
        _EMAIL_CUES,
    ),
    CandidateGenerator(
        "ipv6",
        _ASSIGNMENT,
        r"(?<![\w:])\p{XDigit}{1,4}(?:::?\p{XDigit}{1,4}){2,7}(?![\w:])",
        _matches(r"::|^(?:\w+:){7}"),
        _HOST_CUES,
    ),
    CandidateGenerator(
        "loose_card",
        _DIGIT,
        r"(?<![0-9])[2-6][0-9]{3}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{1,4}|[0-9]{6}\1[0-9]{4,5})(?![0-9])",
        _passes_luhn(13, 16),
        _CARD_CUES,
    ),
    CandidateGenerator(
        "local_phone",
        _DIGIT,
        r"(?<![0-9])(?=(?:[ ()./-]{0,2}[0-9]){7})(?:\([0-9]{2,5}\) ?)?[0-9]{2,12}(?:[ ./-][0-9]{2,8}){0,4}(?![0-9])",
        _matches(r"^(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}$|^0\d(?:[ .]\d\d){4}$"),
        _PHONE_CUES,
    ),
    CandidateGenerator(
        "ssn",
        _DIGIT,
        r"(?<![0-9])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])",
        _matches(r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)"),
        _SSN_CUES,
    ),
    CandidateGenerator(
        "iban",
        _DIGIT,
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        lambda value: iban_remainder(value) == 1,
        _BANK_CUES,
    ),
    CandidateGenerator(
        "access_key",
        r"[0-9]|[A-Z]{16}",
        r"(?<![\w-])(?=[\w-]{20})(?=[A-Za-z_-]*+[0-9]|A[KS]IA)[\w-]++",
        _matches(r"^(?:A[KS]IA[0-9A-Z]{16}$|gh[ops]_|sk[_-]|xox[abp]-)"),
        _SECRET_CUES,
    ),
    CandidateGenerator(
        "password",
        _ASSIGNMENT,
        r"""(?<=[:=] ?["']?)[!#-&(-+\-.0-9<>-~]{6,}+""",
        _matches(r"^(?=[^A-Za-z]*+[A-Za-z])[A-Za-z.-]*+[^A-Za-z.-]"),
        _SECRET_CUES,
    ),
)
KINDS = tuple(generator.kind for generator in GENERATORS)
CERTAIN_KINDS = tuple(generator.kind for generator in GENERATORS if generator.certain)


def generate_candidates(builder: RowExpressionBuilder, text: Column) -> Column:
    """Return possibly overlapping matches from all generators. ``certain`` generators emit only well-formed matches.

    Each candidate has its ``generator`` index, ``start`` and ``end`` offsets in code points, and ``start_byte``, which
    allows slicing the surrounding context without scanning from the start of the text.
    """
    prefilters = dict.fromkeys(generator.needs for generator in GENERATORS)
    prefilter_hits = builder.let(
        F.array(*(text.rlike(pattern) for pattern in prefilters))
    )
    matches_by_generator = [
        F.when(
            prefilter_hits[list(prefilters).index(generator.needs)],
            _find_match_spans(text, index),
        )
        for index, generator in enumerate(GENERATORS)
    ]
    candidates = F.flatten(
        F.filter(F.array(*matches_by_generator), lambda matches: matches.isNotNull())
    )
    return builder.let(
        F.filter(
            candidates,
            lambda candidate: candidate["well_formed"] | ~candidate["certain"],
        )
    )


def extract_features(candidate: Column, text_bytes: Column) -> Column:
    """Return a candidate's kind, format and context features as an array of doubles."""
    value = candidate["value"]
    start = candidate["start_byte"]
    context_len = F.least(start, F.lit(_CONTEXT_BYTES))
    left_context = F.substring(text_bytes, start - context_len + 1, context_len).cast(
        "string"
    )
    right_context = F.substring(text_bytes, start + F.octet_length(value) + 1, 2).cast(
        "string"
    )
    reversed_words = F.reverse(
        F.regexp_extract_all(
            F.lower(F.make_valid_utf8(left_context)), F.lit(r"\p{L}+"), 0
        )
    )
    cues = F.get(
        nested_literal(
            [generator.cues for generator in GENERATORS], "array<array<string>>"
        ),
        candidate["generator"],
    )

    def char_ratio(pattern: str) -> Column:
        return ratio_or_zero(F.regexp_count(value, F.lit(pattern)), F.length(value))

    def build_features(words: Column) -> Column:
        def cue_proximity(keywords: Column) -> Column:
            return F.coalesce(
                1
                / F.array_position(words, F.get(F.array_intersect(words, keywords), 0)),
                F.lit(0.0),
            )

        features = [
            cue_proximity(cues)
            - cue_proximity(nested_literal(NEGATIVE_CUES, "array<string>")),
            left_context.rlike(r"(?:[\w+]|\d[.,/-])\z")
            | right_context.rlike(r"^(?:\w|[.,/-]\d)"),
            candidate["well_formed"],
            value.rlike(
                r"^(?:(?:19|20)\d\d[./-]\d\d[./-]\d\d|\d\d[./-]\d\d[./-](?:19|20)\d\d)"
            ),
            F.length(value),
            char_ratio("[0-9]"),
            char_ratio("[A-Z]"),
            char_ratio("[^0-9A-Za-z]"),
            *(
                candidate["generator"] == index
                for index, kind in enumerate(KINDS)
                if kind not in CERTAIN_KINDS
            ),
        ]
        return F.array(*(feature.cast("double") for feature in features))

    return bind(reversed_words, build_features)


def _find_match_spans(text: Column, generator_index: int) -> Column:
    """Return one generator's matches with their offsets.

    Spark does not return match offsets, so they are computed as prefix sums of the match and gap lengths.
    """
    generator = GENERATORS[generator_index]

    def locate_matches(matches: Column) -> Column:
        def end_offsets(gaps: Column, length: Callable[[Column], Column]) -> Column:
            return prefix_scan(
                F.transform(
                    matches, lambda value, i: length(F.get(gaps, i)) + length(value)
                ),
                operator.add,
            )

        def build_span(value: Column, end: Column, end_byte: Column) -> Column:
            return F.struct(
                F.lit(generator_index).alias("generator"),
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                (end_byte - F.octet_length(value)).alias("start_byte"),
                value.alias("value"),
                generator.well_formed(value).alias("well_formed"),
                F.lit(generator.certain).alias("certain"),
            )

        def build_spans(ends: Column) -> Column:
            return F.transform(
                matches,
                lambda value, i: build_span(
                    value, F.get(ends[0], i + 1), F.get(ends[1], i + 1)
                ),
            )

        gap_texts = F.split(text, generator.pattern)
        offsets = bind(
            gap_texts,
            lambda gaps: F.array(
                end_offsets(gaps, F.length), end_offsets(gaps, F.octet_length)
            ),
        )
        return F.when(F.size(matches) > 0, bind(offsets, build_spans))

    return bind(F.regexp_extract_all(text, F.lit(generator.pattern), 0), locate_matches)
