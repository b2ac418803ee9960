"""Segment words into pieces by joining substrings to the vocabulary and running Viterbi on the resulting lattice.

For a unigram model, the best path maximizes the total score. BPE has no additive score, but Viterbi still applies.
BPE always applies the best-ranked merge, leftmost first on ties, so it selects the path whose merge list, sorted by
rank and position, is lexicographically smallest. Adding the same merges to two lists preserves their relative order,
which is all Viterbi requires, so the ids match those produced by iterative merging.
"""

from __future__ import annotations

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeledger.llm.columns import bind, nested_literal
from changeledger.llm.piece_model import PieceModel

# Sentinel that terminates every merge list, so a path with an extra merge sorts before one without it.
_NO_MORE_MERGES = 2**31 - 1
# Bits per field of an edge (end, start, id), packed into one integer as collecting structs costs several times more.
_FIELD_BITS = 21
_NO_PIECE = 2**_FIELD_BITS - 1


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add token ``ids`` to distinct rows whose ``word`` has 1 to ``MAX_WORD_CHARS`` characters.

    Out-of-vocabulary characters fall back to byte ids. Only the vocabulary is broadcast, and input already
    partitioned by ``word`` is not shuffled.
    """
    max_piece_len = pc.max(pc.utf8_length(model.pieces["piece"])).as_py()
    vocab = words.sparkSession.createDataFrame(model.pieces.select(["piece", "id"]))
    word = F.col("word")
    start = F.col("start")
    end = F.col("end")
    substrings = (
        words.withColumn("start", F.explode(F.sequence(F.lit(0), F.length(word) - 1)))
        .withColumn(
            "end",
            F.explode(
                F.sequence(start + 1, F.least(start + max_piece_len, F.length(word)))
            ),
        )
        .withColumn("piece", F.substring(word, start + 1, end - start))
    )
    edges = substrings.join(F.broadcast(vocab), "piece", "left").filter(
        F.col("id").isNotNull() | (end == start + 1)
    )
    packed_span = F.shiftleft(end.cast("long"), _FIELD_BITS) + start
    packed_edge = F.shiftleft(packed_span, _FIELD_BITS) + F.coalesce(
        "id", F.lit(_NO_PIECE)
    )
    lattices = edges.groupBy(*words.columns).agg(
        F.collect_list(packed_edge).alias("edges")
    )
    return lattices.select(
        *words.columns, _find_best_path(word, F.col("edges"), model).alias("ids")
    )


def _find_best_path(word: Column, edges: Column, model: PieceModel) -> Column:
    """Run Viterbi over a word. Accumulator element n holds the ``cost`` and ``ids`` of the best path to position n."""
    weights = _weights_by_id(model)

    def add_piece_cost(cost: Column, start: Column, piece_id: Column) -> Column:
        if not model.by_merges:
            return F.coalesce(cost - F.get(weights, piece_id), cost)
        merges = F.transform(F.get(weights, piece_id), lambda merge: merge + start)
        return F.coalesce(F.sort_array(F.concat(merges, cost)), cost)

    def viterbi_step(paths: Column, end: Column) -> Column:
        def score_edge(edge: Column) -> Column:
            def score_from_start(start: Column) -> Column:
                cost = add_piece_cost(
                    F.get(paths, start)["cost"], start, _unpack_field(edge, 0)
                )
                return F.struct(cost.alias("cost"), edge.alias("edge"))

            return bind(_unpack_field(edge, 1), score_from_start)

        def extend_path(best: Column) -> Column:
            piece_id = _unpack_field(best["edge"], 0)
            prev_path = F.get(paths, _unpack_field(best["edge"], 1))
            fallback_ids = _byte_ids(F.substring(word, end, 1), model.first_byte_id)
            edge_ids = F.when(piece_id == _NO_PIECE, fallback_ids).otherwise(
                F.array(piece_id)
            )
            return _path(best["cost"], F.concat(prev_path["ids"], edge_ids))

        incoming_edges = F.filter(
            edges, lambda edge: F.shiftright(edge, 2 * _FIELD_BITS) == end
        )
        return F.concat(
            paths,
            F.array(
                bind(F.array_min(F.transform(incoming_edges, score_edge)), extend_path)
            ),
        )

    initial_cost = (
        F.array(F.lit(_NO_MORE_MERGES)) if model.by_merges else F.lit(0).cast("float")
    )
    initial_paths = F.array(_path(initial_cost, F.array().cast("array<int>")))
    end_positions = F.sequence(F.lit(1).cast("long"), F.length(word))
    return F.aggregate(
        end_positions,
        initial_paths,
        viterbi_step,
        lambda paths: F.element_at(paths, -1)["ids"],
    )


def _weights_by_id(model: PieceModel) -> Column:
    """Return BPE merges or unigram scores indexed by piece id, with null for pieces that add no cost."""
    col_name, data_type = (
        ("merges", "array<int>") if model.by_merges else ("score", "float")
    )
    weights = dict(
        zip(model.pieces["id"].to_pylist(), model.pieces[col_name].to_pylist())
    )
    return nested_literal(
        [weights.get(i) or None for i in range(len(model.surfaces))],
        f"array<{data_type}>",
    )


def _unpack_field(edge: Column, index_from_right: int) -> Column:
    return (
        F.shiftright(edge, index_from_right * _FIELD_BITS)
        .bitwiseAND(_NO_PIECE)
        .cast("int")
    )


def _path(cost: Column, ids: Column) -> Column:
    return F.struct(cost.alias("cost"), ids.alias("ids"))


def _byte_ids(character: Column, first_byte_id: int) -> Column:
    hex_bytes = F.regexp_extract_all(F.hex(character), F.lit(".."), 0)
    return F.transform(
        hex_bytes, lambda hex_byte: F.conv(hex_byte, 16, 10).cast("int") + first_byte_id
    )
