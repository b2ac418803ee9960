"""Tests that pages round-trip through WARC archives and that corrupt records do not affect other records."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from random import Random

import pytest

from changeledger.llm.queries import archive_round_trip
from changeledger.llm.queries_sql import ARCHIVE_RECORDS
from changeledger.llm.warc import read_archives, write_archives
from changeledger.llm.warc_format import (
    serialize_record,
    scan_records,
    format_sha1_digest,
)
from tests.comparing import (
    assert_same_rows,
    to_multiset,
    index_by_key,
    collect_records,
    run_duckdb,
)
from tests.llm.corpora import (
    create_df,
    read_rows,
    add_conflicting_columns,
    write_corpus,
)

# Synthetic page content that mimics a WARC record boundary.
EMBEDDED_WARC_HEADER = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"


def make_page(
    page_id: int | None, html: str | None, url: str | None = "http://a.example/"
) -> dict:
    return {"page_id": page_id, "url": url, "html": html}


def make_gzip_member(payload: bytes) -> bytes:
    return serialize_record(
        {"WARC-Type": "resource", "WARC-Payload-Digest": format_sha1_digest(payload)},
        payload,
    )


def make_corrupted_member(old: bytes, new: bytes) -> bytes:
    return gzip.compress(
        gzip.decompress(make_gzip_member(b"middle")).replace(old, new, 1)
    )


@pytest.mark.parametrize("corpus", ["sample", "copies", "empty"])
def test_records_match_reference_sql(spark, sample_dir, tmp_path, corpus, tiny_slices):
    rows = [
        make_page(n, [None, "", "same", "same", f"own {n}"][n % 5])
        for n in range(40, 0, -1)
        if corpus == "copies"
    ]
    data_dir = sample_dir if corpus == "sample" else write_corpus(tmp_path, pages=rows)
    actual = archive_round_trip(spark, data_dir).toArrow()
    expected = run_duckdb(ARCHIVE_RECORDS, data_dir)
    assert_same_rows(actual.select(expected.column_names), expected)
    assert index_by_key(actual, "page_id", "payload_digest", "fault") == {
        row["page_id"]: (
            base64.b32encode(
                hashlib.sha1((row["html"] or "").encode()).digest()
            ).decode(),
            None,
        )
        for row in read_rows(data_dir, "pages")
    }


def test_edge_case_rows_and_conflicting_columns_round_trip(spark, tmp_path):
    archive_dir = tmp_path / "some archives"
    long_page = Random(0).randbytes(500_000).hex()
    rows = [
        make_page(1, EMBEDDED_WARC_HEADER, "http://a.example/x y\r\nWARC-Type: none"),
        make_page(2, long_page),
        make_page(None, None, None),
    ]
    rows += [
        make_page(3, "twice"),
        make_page(3, "twice"),
        make_page(None, "twice"),
        make_page(3, "other"),
    ]
    assert (
        write_archives(
            add_conflicting_columns(create_df(spark, "pages", rows)),
            str(archive_dir),
            file_bytes=1,
        )
        == 7
    )
    actual = read_archives(spark, str(archive_dir)).toArrow()
    assert set(to_multiset(actual, "page_id", "payload", "refers_to")) == {
        *(
            (1, EMBEDDED_WARC_HEADER.encode(), None),
            (2, long_page.encode(), None),
            (None, b"", None),
        ),
        *((3, b"twice", None), (3, None, 3), (None, None, 3), (3, b"other", None)),
    }
    assert ("http://a.example/x%20y%0D%0AWARC-Type:%20none", "response") in to_multiset(
        actual, "url", "record_type"
    )
    headers = [dict(row["headers"]) for row in collect_records(actual)]
    types_by_id = {fields["warc-record-id"]: fields["warc-type"] for fields in headers}
    assert len(types_by_id) == 7 and {
        types_by_id[h["warc-refers-to"]] for h in headers if "warc-refers-to" in h
    } == {"response"}
    assert [
        gzip.decompress(path.read_bytes())[:10] for path in archive_dir.iterdir()
    ] == [b"WARC/1.1\r\n"] * 7
    with pytest.raises(FileExistsError):
        write_archives(create_df(spark, "pages", rows), str(archive_dir))


def test_small_payloads_are_not_written_as_revisit_records(spark, tmp_path):
    pages_df = create_df(
        spark,
        "pages",
        [make_page(n, html) for n, html in enumerate(["é", "é", "a", "a"])],
    )
    write_archives(pages_df, str(tmp_path), min_revisit_bytes=2)
    assert index_by_key(
        read_archives(spark, str(tmp_path)), "page_id", "refers_to"
    ) == {0: None, 1: 0, 2: None, 3: None}


# Intentionally corrupted records.
@pytest.mark.parametrize(
    ("fault", "damaged"),
    [
        ("bad_gzip", make_gzip_member(b"middle")[:40]),
        ("bad_gzip", b"junk \x1f\x8b\x08 junk" * 9_000),
        ("bad_header", make_corrupted_member(b"WARC/1.1", b"HTTP/1.1")),
        ("bad_length", make_corrupted_member(b"Length: 6", b"Length: 5")),
        ("bad_block_digest", make_corrupted_member(b"middle", b"muddle")),
        ("bad_payload_digest", make_corrupted_member(b"sha1:", b"sha1:A")),
    ],
    ids=lambda value: value if isinstance(value, str) else len(value),
)
def test_scan_resumes_after_corrupt_record(fault, damaged):
    first_member = make_gzip_member(b"first")
    records = list(
        scan_records(io.BytesIO(first_member + damaged + make_gzip_member(b"last")))
    )
    assert [(r.offset, r.fault) for r in records] == [
        (0, None),
        (len(first_member), fault),
        (len(first_member + damaged), None),
    ]
    assert records[-1].payload == b"last"


def test_handles_truncated_archive_and_third_party_headers():
    header = f"WARC/1.0\r\nwarc-block-digest:\r\n sha256:{hashlib.sha256(b'ok').hexdigest()}\r\nCONTENT-LENGTH:2"
    archive = (
        gzip.compress(f"{header}\r\n\r\nok\r\n\r\n".encode())
        + make_gzip_member(b"cut")[:-1]
    )
    assert [(r.payload, r.fault) for r in scan_records(io.BytesIO(archive))] == [
        (b"ok", None),
        (None, "bad_gzip"),
    ]
