"""Extract the main text of web pages using wrapper induction over pages from the same host.

Each host's pages are hash-partitioned into cohorts of a few dozen, and a wrapper is induced from all pages in each
cohort. Every page is therefore shuffled, parsed and aligned once, and large hosts are distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from changeledger.llm.batches import iter_slices_by_size
from changeledger.llm.columns import text_or_empty
from changeledger.llm.dom import parse_page
from changeledger.llm.wrappers import extract_articles
from changeledger.operators.skew import salted_join
from changeledger.sources.scratch import materialize

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_ARTICLES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
)


def extract_main_text(pages: DataFrame, cohort_pages: int = 48) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` for every page, with blocks separated by blank lines.

    The full ``html`` is parsed. Character references are decoded and whitespace within a block is collapsed. The
    text is empty for null or empty HTML and for pages without an article. If a host has only one page, there is no
    template to compare against, so extraction relies on markup and text weights. Pages whose URL is null or has no
    host are grouped as one host. Duplicate rows each produce a result, other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    host = F.lower(F.regexp_extract(text_or_empty("url"), _HOST_PATTERN, 1)).alias(
        "host"
    )
    url = F.make_valid_utf8("url").alias("url")
    pages_with_host = pages.select(
        F.col("page_id").cast("long"), url, host, text_or_empty("html").alias("html")
    )
    cohort_counts = pages_with_host.groupBy("host").agg(
        F.ceil(F.count("*") / cohort_pages).alias("cohorts")
    )
    large_hosts = materialize(cohort_counts.filter(F.col("cohorts") > 1), "large-hosts")
    cohort = F.pmod(F.xxhash64("page_id", "url"), F.coalesce("cohorts", F.lit(1)))
    return (
        salted_join(pages_with_host, large_hosts, ["host"], ["page_id", "url"])
        .select("host", cohort.alias("cohort"), "page_id", "url", "html")
        .repartition("host", "cohort")
        .sortWithinPartitions("host", "cohort", "page_id", "url", "html")
        .mapInArrow(
            partial(_extract_page_groups, max_pages=2 * cohort_pages),
            from_arrow_schema(_ARTICLES_SCHEMA),
        )
    )


def _extract_page_groups(
    batches: Iterator[pa.RecordBatch], max_pages: int
) -> Iterator[pa.RecordBatch]:
    """Extract articles per cohort, in chunks of ``max_pages`` to bound memory when duplicate rows skew a cohort."""
    rows = (
        row
        for batch in batches
        for chunk in iter_slices_by_size(batch["html"])
        for row in batch[chunk].to_pylist()
    )
    for _, cohort in groupby(rows, itemgetter("host", "cohort")):
        while pages := list(islice(cohort, max_pages)):
            texts = extract_articles([parse_page(page.pop("html")) for page in pages])
            yield pa.RecordBatch.from_pylist(
                [page | {"text": text} for page, text in zip(pages, texts)],
                _ARTICLES_SCHEMA,
            )
