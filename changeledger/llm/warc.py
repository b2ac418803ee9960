"""Write pages to compressed WARC archives and read archives into a DataFrame.

Spark identifies duplicate payloads and distributes pages and files across tasks. Spark has no sink for raw bytes,
so each task streams its own files through Arrow's file systems (local, HDFS, S3 and others).
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from changeledger.llm.batches import iter_slices_by_size
from changeledger.llm.warc_format import (
    serialize_record,
    scan_records,
    format_sha1_digest,
)
from changeledger.operators.skew import salted_join
from changeledger.sources import files

_SUFFIX = ".warc.gz"
# Standard WARC profile for a revisit record whose payload is already archived.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_BATCH_BYTES = 8 << 20
_BATCH_ROWS = 2_000
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "fault": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
) -> int:
    """Write one record per page to a new folder, rolling files at about ``file_bytes``. Return the record count.

    The payload is the full ``html`` in UTF-8, or empty if null. Identical payloads of at least ``min_revisit_bytes``
    are deduplicated: the page with the smallest ``page_id`` becomes the response record and the rest become revisit
    records. Null ids sort last, ties are broken by ``url``, and among duplicate rows only one is the response. A null
    URL is written as ``about:blank``. Other columns are ignored, and empty input produces an empty folder.

    Each file is renamed from a temporary path once complete, and a retried task produces the same file names.
    """
    spark = pages.sparkSession
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    folder = files.qualify_path(spark, folder)
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(_write_files, folder=folder, date=date, file_bytes=file_bytes)
    record_counts = _assign_revisit_targets(pages, min_revisit_bytes).mapInArrow(
        write, "records long"
    )
    return record_counts.agg(F.sum("records")).first()[0] or 0


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``.warc.gz`` files into one row per record, validating lengths and digests.

    ``fault`` is null for a valid record, else ``bad_gzip``, ``bad_header``, ``bad_length``, ``bad_block_digest`` or
    ``bad_payload_digest``. Corrupt records do not affect other records. A revisit record has no ``payload``, but has
    the original's ``payload_bytes`` and ``payload_digest``. ``page_id`` and ``refers_to`` come from custom headers
    added by ``write_archives``, and are null for other archives. An empty folder returns no rows.
    """
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=f"*{_SUFFIX}"
    )
    records = (
        reader.load(folder)
        .select("path")
        .mapInArrow(_read_files, from_arrow_schema(_RECORD_SCHEMA))
    )
    headers = F.col("headers")
    return records.select(
        "*",
        headers["warc-type"].alias("record_type"),
        headers["warc-target-uri"].alias("url"),
        headers["page-id"].try_cast("long").alias("page_id"),
        headers["refers-to-page-id"].try_cast("long").alias("refers_to"),
        F.coalesce(
            F.octet_length("payload"), headers["payload-length"].try_cast("long")
        ).alias("payload_bytes"),
        F.substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
    )


def _assign_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add an ``original`` column identifying the page that each row revisits, if any.

    Duplicates are grouped by digest only. Payloads are shuffled once, by page key, so a common payload causes no skew.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    url = F.make_valid_utf8(F.coalesce("url", F.lit("about:blank")))
    keyed = pages.select(
        "page_id",
        url.alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    keyed = keyed.withColumn("key", F.concat_ws(":", "page_id", "digest"))

    candidates = keyed.filter(F.octet_length("payload") >= min_revisit_bytes).drop(
        "payload"
    )
    first_page = F.min(
        F.struct(F.col("page_id").isNull().alias("no_id"), "page_id", "url", "key")
    )
    originals = (
        candidates.groupBy("digest")
        .agg(first_page.alias("original"), F.count("*").alias("pages"))
        .filter("pages > 1")
    )
    duplicates = salted_join(
        candidates.select("key", "digest"),
        originals.drop("pages"),
        ["digest"],
        ["key"],
        "inner",
    )
    revisit_targets = duplicates.groupBy("key").agg(
        F.first("original").alias("original")
    )

    duplicate_index = F.row_number().over(Window.partitionBy("key").orderBy("url")) - 1
    numbered = keyed.join(revisit_targets, "key", "left").withColumn(
        "repeat", duplicate_index
    )
    is_revisit = (F.col("key") != F.col("original.key")) | (F.col("repeat") > 0)
    return numbered.withColumn("original", F.when(is_revisit, F.col("original"))).drop(
        "digest"
    )


def _serialize_page(page: dict, date: str) -> bytes:
    def make_record_id(key: str, duplicate_index: int) -> str:
        return (
            f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{key}/{duplicate_index}').urn}>"
        )

    def escape_url(url: str) -> str:
        return _INVALID_HEADER_CHARS.sub(lambda match: quote(match[0]), url)

    payload = page["payload"]
    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page["key"], page["repeat"]),
        "WARC-Date": date,
        "WARC-Target-URI": escape_url(page["url"]),
        "WARC-Payload-Digest": format_sha1_digest(payload),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if not original:
        return serialize_record(headers, _HTTP_HEADER_TEMPLATE % len(payload) + payload)
    headers |= {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": make_record_id(original["key"], 0),
        "WARC-Refers-To-Target-URI": escape_url(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
        "Payload-Length": len(payload),
    }
    return serialize_record(headers, _HTTP_HEADER_TEMPLATE % len(payload))


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    filesystem, path = _resolve_filesystem(folder)
    task = TaskContext.get()
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices_by_size(batch["payload"])
    )
    members = (
        _serialize_page(page, date) for chunk in chunks for page in chunk.to_pylist()
    )
    for file_index, first_member in enumerate(members):
        file_name = f"part-{task.partitionId():05d}-{file_index:04d}{_SUFFIX}"
        temp_path = f"{path}/.{file_name}.{task.taskAttemptId()}"
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            n_bytes, n_records = stream.write(first_member), 1
            while n_bytes < file_bytes and (member := next(members, None)):
                n_bytes, n_records = n_bytes + stream.write(member), n_records + 1
        filesystem.move(temp_path, f"{path}/{file_name}")
        yield pa.record_batch({"records": [n_records]})


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for location in (
        location for batch in batches for location in batch["path"].to_pylist()
    ):
        filesystem, path = _resolve_filesystem(location)
        with filesystem.open_input_file(path) as stream:
            for record in scan_records(stream):
                rows.append({"file": location, **record._asdict()})
                n_bytes += len(record.payload or b"")
                if n_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop location to an Arrow file system and path.

    Unlike Arrow URIs, Hadoop locations are not percent-encoded and use the ``s3a`` or ``s3n`` scheme for S3.
    """
    return fs.FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", location), safe=":/@")
    )
