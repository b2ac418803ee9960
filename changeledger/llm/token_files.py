"""Store token ids in ORC files: one row per document, in ascending ``doc_id`` order across all files.

ORC run-length encodes and bit-packs the integers. Stripes are read independently and in parallel. Statistics, row
indexes and Bloom filters on ``doc_id`` let readers skip files, stripes and row groups that lack the requested document.

    <folder>/tokens    doc_id, shard, shard_offset, n_tokens, ids    one file per shard
    <folder>/shards    shard, shard_start                            written last
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeledger.llm.batches import get_shuffle_partitions, iter_slices_by_size
from changeledger.llm.columns import text_or_empty
from changeledger.llm.word_encoder import WordEncoder

MAX_SHARDS = 1_000_000

_TOKENS_SCHEMA = (
    "doc_id bigint, shard int, shard_offset bigint, n_tokens bigint, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, shard_start bigint"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shards: int | None = None,
    stripe_bytes: int = 32 << 20,
    rows_per_index_entry: int = 1_000,
) -> None:
    """Encode each full ``text`` with a ``tokenizers`` file, append ``end_id`` and write the ids to a new folder.

    Writes at most ``shards`` files, by default one per shuffle partition. Null or empty text encodes to just
    ``end_id``. Every row is written: null ``doc_id`` values sort first, and ties are broken by a hash of the text.
    Other columns are ignored, and empty input produces files with no rows.

    Texts are sorted before encoding because sampling the range partition bounds evaluates the upstream plan twice.
    """
    spark = docs.sparkSession
    sort_keys = ["doc_id", F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    partitioned = texts.repartitionByRange(
        min(shards or get_shuffle_partitions(spark), MAX_SHARDS), *sort_keys
    )
    tokenizer = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )
    encode = partial(_encode_shard, tokenizer=tokenizer, end_id=end_id)
    options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": rows_per_index_entry,
        "orc.row.index.stride": rows_per_index_entry,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        encode, _TOKENS_SCHEMA
    ).write.options(**options).orc(f"{folder}/tokens")

    tokens = spark.read.schema(_TOKENS_SCHEMA).orc(f"{folder}/tokens")
    shard_sizes = tokens.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shard_start = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.orc(
        f"{folder}/shards"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC reader. Only the shards table (at most ``MAX_SHARDS`` rows) is
    broadcast. An incomplete write leaves no shards table, so its output cannot be read.
    """
    tokens = spark.read.schema(_TOKENS_SCHEMA).orc(f"{folder}/tokens")
    shards = spark.read.schema(_SHARDS_SCHEMA).orc(f"{folder}/shards")
    start = (F.col("shard_start") + F.col("shard_offset")).alias("start")
    return tokens.join(F.broadcast(shards), "shard").select(
        "doc_id", start, "n_tokens", "ids"
    )


def _encode_shard(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, end_id: int
) -> Iterator[pa.RecordBatch]:
    # Python workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
    if "encoder" not in tokenizer.value:
        tokenizer.value["encoder"] = WordEncoder(tokenizer.value["definition"])
    shard = pa.scalar(TaskContext.get().partitionId(), pa.int32())
    tokens_written = 0
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices_by_size(batch["text"])
    ):
        ids = tokenizer.value["encoder"].encode(docs["text"], end_id)
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "shard": pa.repeat(shard, len(docs)),
                "shard_offset": pc.add(
                    ids.offsets[:-1].cast(pa.int64()), tokens_written
                ),
                "n_tokens": ids.value_lengths().cast(pa.int64()),
                "ids": ids,
            }
        )
        tokens_written += len(ids.values)
