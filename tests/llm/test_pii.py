"""Tests for PII detection: rule-based kinds match reference regexes, and model-scored kinds depend on context.

All addresses, numbers and credentials in this file are synthetic test data.
"""

from __future__ import annotations

import hashlib
import re
from random import Random

import pytest

from changeledger.llm import queries
from changeledger.llm.pii import default_span_model, detect_pii
from changeledger.llm.pii_candidates import CERTAIN_KINDS, KINDS
from tests.comparing import index_by_key, get_query_plan, collect_records
from tests.llm.corpora import (
    make_document,
    create_documents_df,
    create_df,
    make_edge_case_documents,
    read_rows,
    add_conflicting_columns,
    write_corpus,
)


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + n % 2), 10))
            for n, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, _: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, _: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda _, digits: 16 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 8 <= len(digits) <= 15),
}

EXPECTED_REDACTIONS = {
    "😀 Mail jo@mail.example.com or +1 (202) 555-0143.": "😀 Mail [EMAIL] or [PHONE].",
    "root@192.0.2.1 paid with 4111 1111 1111 1111": "[EMAIL] paid with [CARD]",
    "Just call 555-0143 tonight": "Just call [LOCAL_PHONE] tonight",
    "The office has (202) 555-0143.": "The office has [LOCAL_PHONE].",
    "Find me at jo [at] example [dot] org": "Find me at [SPELT_EMAIL]",
    "SSN: 123-45-6789": "SSN: [SSN]",
    "It was charged to 3782 822463 10005.": "It was charged to [LOOSE_CARD].",
    "I mistyped my card 4111 1111 1111 1112": "I mistyped my card [LOOSE_CARD]",
    "Pay into DE89 3704 0044 0532 0130 00 today": "Pay into [IBAN] today",
    "seen at 2001:db8::8a2e:370:7334": "seen at [IPV6]",
    'password = "Tr0ub4dor!"': 'password = "[PASSWORD]"',
    f"token={'3f9a' * 10} works": "token=[ACCESS_KEY] works",
}
NON_PII_TEXTS = [
    "Your order 555-0143 has shipped",
    "Invoice 202-555-0143 is due",
    "On 2024-03-15 at 12:30:45, 1914-1918 was discussed.",
    "The total is 12 345 678.90 and pi is 3.1415926535",
    f"commit {'3f9a' * 10}",
    "Note: something happened",
    "Host 300.1.2.3 has 4111 1111 1111 1112 rows",
]


@pytest.fixture(scope="module")
def model(spark):
    return default_span_model(spark)


def find_reference_spans(text: str) -> list[str]:
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def test_rule_based_spans_match_reference_regexes(spark, sample_dir, tmp_path):
    rng = Random(0)
    fragments = [
        *"@.. --+()_a1é😀\n",
        "a@b.c",
        "255",
        "0256",
        "1.2.3",
        "4111111111111111",
        "+1 202 555",
        "0" * 12,
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(600)]
    texts += [None, *(row["text"] for row in read_rows(sample_dir, "documents"))]
    data_dir = write_corpus(
        tmp_path,
        documents=[make_document(*id_and_text) for id_and_text in enumerate(texts)],
    )
    spans_df = queries.personal_data_spans(spark, data_dir)
    assert not re.search("Python|Arrow|UDF", get_query_plan(spans_df))
    for row in collect_records(spans_df):
        expected = find_reference_spans(texts[row["doc_id"]] or "")
        assert [
            span
            for span in row["spans"].split(",")
            if span.split(":")[0] in CERTAIN_KINDS
        ] == expected
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
            for kind in CERTAIN_KINDS
        )


def test_redacts_only_pii_in_unseen_sentences(spark, model):
    result_df = detect_pii(
        create_documents_df(spark, [*EXPECTED_REDACTIONS, *NON_PII_TEXTS]), model
    )
    assert index_by_key(result_df, "text", "redacted_text") == EXPECTED_REDACTIONS | {
        text: text for text in NON_PII_TEXTS
    }
    assert "Exchange" not in get_query_plan(result_df)


def test_thresholds_do_not_filter_rule_based_spans(spark, model):
    result_df = detect_pii(
        create_documents_df(spark, ["call 555-0143, jo@example.com"]),
        model,
        dict.fromkeys(KINDS, 2.0),
    )
    assert result_df.first().redacted_text == "call 555-0143, [EMAIL]"


def test_handles_long_repetitive_texts_and_many_matches(spark, model):
    repetitive_texts = [
        "1" * 200_000,
        "1 " * 50_000,
        "a." * 100_000 + "@",
        "+1" + "(" * 100_000,
        "=" + "a1" * 50_000,
    ]
    rows = collect_records(
        detect_pii(
            create_documents_df(spark, [*repetitive_texts, "é 192.0.2.1 " * 3_000]),
            model,
        )
    )
    assert not [
        span
        for row in rows[:-1]
        for span in row["spans"]
        if span["kind"] in CERTAIN_KINDS
    ]
    assert rows[-1]["redacted_text"] == "é [IP] " * 3_000


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    rows = collect_records(
        detect_pii(
            add_conflicting_columns(
                create_df(spark, "documents", make_edge_case_documents())
            ),
            model,
        )
    )
    assert [(row["redacted_text"], row["spans"]) for row in rows] == [
        (row["text"], []) for row in make_edge_case_documents()
    ]
    assert detect_pii(create_documents_df(spark, []), model).isEmpty()
