"""Jaccard similarity self-join on word n-grams, using MinHash LSH banding.

1. Documents with the same n-gram set are deduplicated into one node, so exact duplicates cost no more than one text.
2. Nodes are shuffled on their band keys. Nodes that share a bucket are candidates.
3. Candidates are partitioned into cells of bounded size, co-locating near-duplicates where they fit. A tile is a pair
   of cells, and a text is sent to one of its cell's tiles only if it shares a bucket with a member of the other cell.
4. Each tile verifies its pairs on the full sets. Every pair belongs to one tile, however many bands it matches in.

Buckets are never capped, expanded into pairs or collected in one task. A large group of near-duplicates spans many
tiles, each of which returns one row per member.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from changeledger.llm.batches import iter_slices_by_size
from changeledger.llm.columns import text_or_empty
from changeledger.llm.components import component_roots
from changeledger.llm.minhash import (
    compute_band_keys,
    choose_banding,
    generate_permutations,
    hash_ngrams,
    compute_jaccard_similarities,
)
from changeledger.operators.skew import salted_join
from changeledger.sources.scratch import materialize, staged

_NODE_TYPE = "struct<no_id:boolean, doc_id:bigint, text_hash:bigint>"
# A text occupies one cell slot per this many n-grams, with a minimum of one slot.
_NGRAMS_PER_SLOT = 1_000
# Log base for binning bucket sizes. Buckets in the same bin rank equally when choosing a node's ``home`` key.
_SIZE_CLASS_FACTOR = 16.0


@dataclass(frozen=True)
class JoinSettings:
    """Similarity join settings. Texts match if their word ``n``-gram sets have a similarity of at least ``threshold``.

    A pair exactly at the threshold is found with probability ``recall``, and more similar pairs with higher
    probability. There are no false positives. ``cell_texts`` bounds the memory used per tile.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 300
    cell_texts: int = 1_000


def cluster_by_similarity(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``class_id``, ``n_links`` and ``copy_of`` for every row.

    ``n_links`` counts the other matching rows, including exact duplicates. ``class_id`` is the smallest id in the
    row's connected component, and ``copy_of`` the smallest id with the same n-grams. Either may be the row's own id.

    Full texts are compared, lowercased and split on ASCII whitespace. A text with fewer than ``n`` words matches only
    the same words; null, empty and blank texts match each other. Repeated rows are exact duplicates, rows that share
    only an id are separate documents, and null ids sort last. Other columns are ignored, and empty input returns an
    empty DataFrame.
    """
    return _assign_clusters(docs, settings).select(
        "key.doc_id",
        F.col("root.doc_id").alias("class_id"),
        "n_links",
        F.col("node.doc_id").alias("copy_of"),
    )


def keep_one_per_class(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Deduplicate by keeping the row with the smallest id in each cluster from ``cluster_by_similarity``.

    All columns are preserved, whatever their names. Ties on id are broken by a hash of the text, then of the row.
    """
    roots = (
        _assign_clusters(docs, settings)
        .filter(F.col("key") == F.col("root"))
        .select("key")
    )
    root_docs = docs.select(_row_key(), F.struct("*").alias("doc")).join(
        roots, "key", "left_semi"
    )
    metadata_json = F.to_json(F.col("doc").dropFields("text"))
    return (
        root_docs.groupBy("key")
        .agg(F.min_by("doc", F.xxhash64(metadata_json)).alias("doc"))
        .select("doc.*")
    )


def find_similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return matching pairs of distinct n-gram sets: ``doc_id``, a larger ``other_id`` and their exact ``similarity``.

    Each set is represented by its ``copy_of`` id from ``cluster_by_similarity``, which also documents the edge cases.
    A group of near-duplicates has quadratically many pairs, so prefer clustering when such groups are large.
    """
    schema = f"node {_NODE_TYPE}, other {_NODE_TYPE}, similarity double"
    with _verify_candidates(docs, settings, _list_pairs, schema) as (_, _, pairs):
        min_id = F.least("node", "other")["doc_id"]
        max_id = F.greatest("node", "other")["doc_id"]
        return materialize(
            pairs.select(
                min_id.alias("doc_id"), max_id.alias("other_id"), "similarity"
            ),
            "pairs",
        )


def _row_key() -> Column:
    """Build a composite key that sorts by id and distinguishes rows even when ids are null or duplicated."""
    doc_id = F.col("doc_id").cast("long")
    fields = (
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )
    return F.struct(*fields).alias("key")


def _assign_clusters(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each row's ``key``, the keys of its ``node`` and cluster ``root``, and ``n_links``."""
    schema = f"node {_NODE_TYPE}, other {_NODE_TYPE}, links bigint"
    with (
        _verify_candidates(docs, settings, _summarise_links, schema) as (
            sketches,
            nodes,
            links,
        ),
        component_roots(links) as roots,
    ):
        link_counts = (
            links.groupBy("node")
            .agg(F.sum("links").alias("links"))
            .join(roots, "node", "left")
        )
        clusters = nodes.join(link_counts, "node", "left").select(
            "digest",
            "node",
            F.coalesce("root", "node").alias("root"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
        return materialize(
            salted_join(
                sketches.select("key", "digest"), clusters, ["digest"], ["key"]
            ).drop("digest"),
            "classes",
        )


@contextmanager
def _verify_candidates(
    docs: DataFrame,
    settings: JoinSettings,
    verify: Callable[[pa.Table, JoinSettings], pa.Table],
    schema: str,
) -> Iterator[tuple[DataFrame, DataFrame, DataFrame]]:
    """Yield the row sketches, the nodes and the ``verify`` output for each tile, all staged until the context exits."""
    texts = docs.select(_row_key(), text_or_empty().alias("text"))
    sketch_aggs = [F.first(name).alias(name) for name in ("ngrams", "buckets")]
    node_aggs = F.min("key").alias("node"), F.count("*").alias("copies"), *sketch_aggs
    with (
        staged(_compute_sketches(texts, settings), "sketches") as sketches,
        staged(sketches.groupBy("digest").agg(*node_aggs), "nodes") as nodes,
        staged(_find_shared_buckets(nodes), "buckets") as members,
        staged(_with_cells(members, settings.cell_texts), "cells") as node_cells,
    ):
        tiles = _assign_to_tiles(texts, node_cells).groupBy("tile")
        with staged(
            tiles.applyInArrow(lambda tile: verify(tile, settings), schema), "verified"
        ) as verified:
            yield sketches, nodes, verified


def _compute_sketches(texts: DataFrame, settings: JoinSettings) -> DataFrame:
    permutations = generate_permutations(
        choose_banding(settings.threshold, settings.recall, settings.max_hashes)
    )

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in (
            batch[chunk]
            for batch in batches
            for chunk in iter_slices_by_size(batch["text"])
        ):
            ngram_sets = [
                hash_ngrams(text, settings.n) for text in docs["text"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "key": docs["key"],
                    "digest": [xxh3_128_digest(ngrams) for ngrams in ngram_sets],
                    "ngrams": [len(ngrams) for ngrams in ngram_sets],
                    "buckets": list(compute_band_keys(ngram_sets, permutations)),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        f"key {_NODE_TYPE}, digest binary, ngrams bigint, buckets array<bigint>",
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return one row per member of each multi-node bucket, with the bucket's ``size`` and minimum id (``anchor``)."""
    members = nodes.select(
        "node", "copies", "ngrams", F.explode("buckets").alias("bucket")
    )
    bucket_stats = members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("node.doc_id").alias("anchor")
    )
    return salted_join(
        members, bucket_stats.filter(F.col("size") > 1), ["bucket"], ["node"], "inner"
    )


def _with_cells(members: DataFrame, slots_per_cell: int) -> DataFrame:
    """Assign each node to a cell.

    Nodes are grouped by ``home``, a hash of the smallest ``anchor`` among their largest buckets. Each group is then
    hash-partitioned into as many cells as its size requires.
    """
    size_class = F.floor(F.log(_SIZE_CLASS_FACTOR, F.col("size")))
    node_groups = members.groupBy("node", "copies", "ngrams").agg(
        F.xxhash64(F.min_by("anchor", F.struct(-size_class, "anchor"))).alias("home"),
        F.collect_list("bucket").alias("buckets"),
    )
    slots = F.greatest(F.col("ngrams") / _NGRAMS_PER_SLOT, F.lit(1.0))
    cell_counts = node_groups.groupBy("home").agg(
        F.ceil(F.sum(slots) / slots_per_cell).alias("cells")
    )
    cell = F.xxhash64("home", F.pmod(F.xxhash64("node"), F.col("cells")))
    return salted_join(node_groups, cell_counts, ["home"], ["node"], "inner").select(
        "node", "copies", cell.alias("cell"), "buckets"
    )


def _assign_to_tiles(texts: DataFrame, node_cells: DataFrame) -> DataFrame:
    members = node_cells.withColumn("bucket", F.explode("buckets"))
    cells_in_bucket = members.select(
        "bucket", F.col("cell").alias("other_cell")
    ).distinct()
    bucket_matches = salted_join(
        members.drop("buckets"), cells_in_bucket, ["bucket"], ["node"], "inner"
    )
    assignments = bucket_matches.select(
        "node", "copies", "cell", "other_cell"
    ).distinct()
    # The candidate set grows with the corpus, so it is never broadcast. A shuffle hash join avoids sorting the texts.
    candidate_keys = node_cells.select("node").hint("shuffle_hash")
    candidates = (
        texts.withColumnRenamed("key", "node")
        .join(candidate_keys, "node", "left_semi")
        .dropDuplicates(["node"])
    )
    tile = F.struct(
        F.least("cell", "other_cell").alias("low"),
        F.greatest("cell", "other_cell").alias("high"),
    )
    return assignments.join(candidates, "node").select(
        tile.alias("tile"), "cell", "node", "copies", "text"
    )


def _compare_tile(
    tile: pa.Table, settings: JoinSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both row indices and the similarity of each match between a tile's two cells, or within its only cell."""
    cells = tile["cell"].to_numpy()
    cell_pair = tile["tile"][0].as_py()
    left = np.flatnonzero(cells == cell_pair["low"])
    right = np.flatnonzero(cells == cell_pair["high"])
    similarities = compute_jaccard_similarities(
        [hash_ngrams(text, settings.n) for text in tile["text"].to_pylist()],
        left,
        right,
    )
    if cell_pair["low"] == cell_pair["high"]:
        similarities = np.triu(similarities, 1)
    left_idx, right_idx = np.nonzero(similarities >= settings.threshold)
    return left[left_idx], right[right_idx], similarities[left_idx, right_idx]


def _list_pairs(tile: pa.Table, settings: JoinSettings) -> pa.Table:
    left, right, similarity = _compare_tile(tile, settings)
    return pa.table(
        {
            "node": tile["node"].take(left),
            "other": tile["node"].take(right),
            "similarity": similarity,
        }
    )


def _summarise_links(tile: pa.Table, settings: JoinSettings) -> pa.Table:
    """Return each matched node with its component representative and matching document count within the tile."""
    left, right, _ = _compare_tile(tile, settings)
    sources = np.concatenate([left, right])
    targets = np.concatenate([right, left])
    link_counts = np.bincount(
        sources, tile["copies"].to_numpy()[targets], len(tile)
    ).astype(np.int64)
    roots = np.arange(len(tile))
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, sources, roots[targets])
        roots = roots[roots]
    matched = np.flatnonzero(link_counts)
    nodes = tile["node"]
    return pa.table(
        {
            "node": nodes.take(matched),
            "other": nodes.take(roots[matched]),
            "links": link_counts[matched],
        }
    )
