"""Input tables and tokenizer files for the built-in text queries."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from changeledger.sources import files
from changeledger.sources.inputs import get_input_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_input_path(data_dir, table_name)
    )


def read_documents_repartitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read documents for CPU-intensive operators, repartitioning if the input is a single small file.

    Such a file has one row group, so it would otherwise be processed by a single task.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    path = get_input_path(data_dir, "documents")
    is_one_row_group = (
        files.is_file(spark, path)
        and files.get_size_bytes(spark, path) <= files.TARGET_FILE_BYTES
    )
    return (
        docs.repartition(spark.sparkContext.defaultParallelism)
        if is_one_row_group
        else docs
    )


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Pass the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(folder, name))
