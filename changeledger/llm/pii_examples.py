"""Generate labeled sentences from templates to train the PII model when no annotated corpus is available.

All values are synthetic. Template placeholders are ``#`` (digit), ``^`` (uppercase letter), ``~`` (lowercase letter)
and ``%`` (hex digit).
"""

from __future__ import annotations

import string
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeledger.llm.columns import RowExpressionBuilder, nested_literal
from changeledger.llm.pii_candidates import NEGATIVE_CUES, GENERATORS, iban_remainder

_ALPHABETS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "~": string.ascii_lowercase,
    "%": "0123456789abcdef",
}


class _PiiFormats(NamedTuple):
    """Value templates: ``telling`` ones are PII unless after a negative cue, ``vague`` ones only after a PII cue."""

    telling: tuple[str, ...]
    vague: tuple[str, ...] = ()
    joints: tuple[str, ...] = (" ", ": ", " is ", " number ", " me on ")


_FORMATS = {
    "spelt_email": _PiiFormats(
        (
            "~~~~ [at] ~~~~~ [dot] com",
            "~~.~~~~##(at)~~~~~~.org",
            "~~~ (AT) ~~~~ (DOT) net",
        )
    ),
    "ipv6": _PiiFormats(
        (
            "2001:db8::%%%%:%%%",
            "fe80::%%%:%%%%:%%%%",
            "2001:db8:%%%%:%%:%%%%:%:%%%%:%%%%",
        )
    ),
    "loose_card": _PiiFormats(
        (
            "37## ###### #####",
            "34#############",
            "4###-####-####-####",
            "36############",
        ),
        (
            "2### #### #### ####",
            "6###############",
            "5### ###### #####",
            "2#############",
        ),
    ),
    "local_phone": _PiiFormats(
        ("(###) ###-####", "###-###-####", "###.###.####", "0# ## ## ## ##"),
        ("###-####", "0### #######", "##########", "0## #### ####", "### ### ###"),
    ),
    "ssn": _PiiFormats(("1##-1#-1###", "5##-4#-7###"), ("2########", "4## ## ####")),
    "iban": _PiiFormats(
        (
            "DE00 #### #### #### #### ##",
            "GB00^^^^##############",
            "FR00 #### #### #### #### #### ###",
        ),
        ("^^1# #### #### #### #### ##", "^^7#^^^^##############"),
    ),
    "access_key": _PiiFormats(
        (
            "AKIA^^#^^^^#^^^^^#^^",
            "AKIA" + "^" * 16,
            "ghp_" + "~^#" * 12,
            "sk-" + "^#~~" * 8,
        ),
        ("#" + "%" * 39, "#" + "%" * 31, "~^#~" * 6),
        (" ", "=", ": ", ' = "'),
    ),
    "password": _PiiFormats(
        (),
        ("^~~~~~##!", "~~~~~~#", "a#" + "%" * 16, "~^#~$~^#~~"),
        ("=", ": ", ' = "', "='"),
    ),
}
# Dates, times, amounts, ranges, ISBNs, identifiers and plain words.
_NON_PII_TEMPLATES = (
    "20##-0#-1#",
    "1#.0#.19##",
    "1#:2#:3#",
    "1#:0#:5#:##",
    "## ### ###.##",
    "19##-20##",
    "978-#-###-#####-#",
    "#.##########",
    "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
    "~~~~~_~~~~~~_~~~~~~~_v#",
    "~~~~~~~~",
    "17###########",
)
_NEUTRAL_WORDS = ("", "and", "es war", "et", "see", "it", "note", "value", "y luego")
_ENDINGS = ("", ".", " and so on.", ", thanks", "\nNext line", '" here')


def generate_synthetic_examples(
    spark: SparkSession, num_rows: int = 6_000
) -> DataFrame:
    """Generate ``num_rows`` deterministic rows of ``text`` and ``spans``."""
    cases = [
        [
            {"format": template, "lead": word + sep}
            for template, word, sep in _build_negative_cases()
        ]
    ]
    for generator in GENERATORS:
        if generator.kind in _FORMATS:
            cases += _build_cases_for_kind(generator.kind, generator.cues)

    def choose_by_hash(choices: Column, salt: str) -> Column:
        return F.get(choices, F.pmod(F.hash("id", F.lit(salt)), F.size(choices)))

    builder = RowExpressionBuilder(spark.range(num_rows, numPartitions=4))
    groups = nested_literal(
        cases, "array<array<struct<format:string, lead:string, kind:string>>>"
    )
    case = builder.let(choose_by_hash(choose_by_hash(groups, "group"), "case"))
    value = builder.let(_with_check_digits(builder.let(_fill_template(case["format"]))))
    start = F.length(case["lead"])
    span = F.struct(
        case["kind"].alias("kind"),
        start.alias("start"),
        (start + F.length(value)).alias("end"),
    )
    return builder.result(
        text=F.concat(
            case["lead"],
            value,
            choose_by_hash(nested_literal(_ENDINGS, "array<string>"), "ending"),
        ),
        spans=F.filter(F.array(span), lambda s: s["kind"].isNotNull()),
    ).drop("id")


def _build_negative_cases() -> list[tuple[str, str, str]]:
    return list(
        product(
            _NON_PII_TEMPLATES, _NEUTRAL_WORDS + NEGATIVE_CUES[::4], (" ", ": ", "=")
        )
    )


def _build_cases_for_kind(kind: str, cues: tuple[str, ...]) -> list[list[dict]]:
    """Build three groups of cases, prefixing a kind's templates with its cues, neutral words and negative cues."""
    distinctive, ambiguous, separators = _FORMATS[kind]
    return [
        [
            {
                "format": template,
                "lead": word + sep,
                "kind": kind if template in positives else None,
            }
            for template, word, sep in product(
                distinctive + ambiguous, words, separators
            )
        ]
        for words, positives in (
            (cues, distinctive + ambiguous),
            (_NEUTRAL_WORDS, distinctive),
            (NEGATIVE_CUES, ()),
        )
    ]


def _fill_template(template: Column) -> Column:
    def fill_placeholder(char: Column, index: Column) -> Column:
        alphabet = F.coalesce(
            F.try_element_at(nested_literal(_ALPHABETS, "map<string,string>"), char),
            char,
        )
        return F.substring(
            alphabet, F.pmod(F.hash("id", index), F.length(alphabet)) + 1, 1
        )

    return F.array_join(F.transform(F.split(template, ""), fill_placeholder), "")


def _with_check_digits(value: Column) -> Column:
    """Set valid check digits on ``telling`` IBANs and card numbers. Most ``vague`` ones still fail their checksums."""
    check_digits = F.lpad((98 - iban_remainder(value)).cast("string"), 2, "0")
    prefix = F.left(value, F.length(value) - 1)
    candidates = F.transform(
        F.split(F.lit(string.digits), ""), lambda digit: F.concat(prefix, digit)
    )
    valid_cards = F.filter(
        candidates,
        lambda card: F.call_function("luhn_check", F.translate(card, " -", "")),
    )
    return (
        F.when(value.rlike("^[A-Z]{2}00"), F.overlay(value, check_digits, 3))
        .when(value.rlike(r"^[34]\d{3}(?:[ -]?\d){10,12}$"), F.get(valid_cards, 0))
        .otherwise(value)
    )
