"""Small synthetic text corpora and the edge-case rows that every operator must handle."""

from __future__ import annotations

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from changeledger.llm.inputs import SCHEMAS

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va".split()
# Names that collide with the operators' output or intermediate columns, and names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "Score",
    "kept",
    "ids",
    "key",
    "doc",
    "node",
    "word",
    "spans",
    "rate",
    "copy",
    "host",
    "digest",
    "payload",
    "signature",
    "shard",
    "identity",
    "rare",
    "label",
    "_salt",
    "a.b",
    "c`d",
)


def generate_prose(seed: int, num_words: int = 60) -> str:
    """Generate synthetic text with ten words per sentence and five sentences per line."""
    rng = Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    sentences = [
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, num_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 5]) for start in range(0, len(sentences), 5)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\r\x0b\x0c ",
    "word",
    "😀 中文 é \x00\x1c İß",
    generate_prose(1, 30_000),
    "a" * 20_000,
]


def make_document(
    doc_id: int | None, text: str | None, source: str | None = "web"
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": "en",
        "source": source,
        "n_chars": text and len(text) or 0,
    }


def make_edge_case_documents() -> list[dict]:
    """Build rows for the edge-case texts, plus a duplicate row, a duplicate ID, a null ID and an all-null row."""
    rows = [make_document(doc_id, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *rows,
        *2 * [make_document(20, generate_prose(2))],
        make_document(20, generate_prose(3)),
        make_document(None, generate_prose(4), None),
        _NULL_DOCUMENT,
    ]


_NULL_DOCUMENT = dict.fromkeys(make_document(0, ""))


def create_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table_name, rows))


def create_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return create_df(
        spark,
        "documents",
        [make_document(doc_id, text) for doc_id, text in enumerate(texts)],
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def write_corpus(data_dir: Path, **tables: list[dict]) -> str:
    """Write every corpus table to ``data_dir`` and return its path. Tables not provided are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def _to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )
