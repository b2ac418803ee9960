"""Word-level Order MinHash fingerprints (Marçais, DeBlasio, Pandey and Kingsford, 2019).

Each k-mer is tagged with its occurrence number so that repeats count. For each permutation, the few smallest tagged
k-mers are sorted by text position and hashed as a tuple. Two texts match on a signature entry only if they share
those k-mers in the same order, so similarity decreases with edit distance, even if passages were only reordered.

The permutations are rotations of one hash ring: the smallest k-mers of permutation j are the first after offset j,
so one sort serves all entries. Everything is a per-row expression, with no shuffle and no Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeledger.llm.columns import (
    RowExpressionBuilder,
    bind,
    count_below,
    map_windows,
    text_or_empty,
)

# Matches words, or single characters in scripts that are written without spaces.
_TOKEN_PATTERN = r"[^\s぀-鿿]+|[぀-鿿]"
# Pack a k-mer's position into the low bits of its hash to sort plain integers instead of structs.
_POSITION_MASK = 2**28 - 1
_HEX_DIGITS = 8


def with_signature(
    docs: DataFrame, k: int = 2, tuple_size: int = 2, entries: int = 128
) -> DataFrame:
    """Add ``signature``: ``entries`` integers, each a hash of ``tuple_size`` k-mers of ``k`` words from ``text``.

    The signature depends only on the words of the full text, so duplicate rows get the same one. A text with fewer
    than ``k`` words has a single short k-mer, and null, empty and blank texts share one signature. An existing
    ``signature`` column is replaced, other columns pass through, and empty input returns an empty DataFrame.
    """
    builder = RowExpressionBuilder(docs)
    words = builder.let(F.regexp_extract_all(text_or_empty(), F.lit(_TOKEN_PATTERN), 0))
    kmers = builder.let(map_windows(words, k, F.xxhash64))
    sorted_kmers = builder.let(
        F.sort_array(F.transform(kmers, _pack_hash_and_position))
    )

    def hash_with_occurrence(packed: Column, idx: Column) -> Column:
        hash_bits = packed.bitwiseAND(~_POSITION_MASK)
        position = _unpack_position(packed)
        occurrence = F.when(
            F.get(sorted_kmers, idx - 1) >= hash_bits,
            idx - count_below(sorted_kmers, hash_bits),
        ).otherwise(0)
        return _pack_hash_and_position(
            F.xxhash64(F.get(kmers, position), occurrence), position
        )

    ring = builder.let(F.sort_array(F.transform(sorted_kmers, hash_with_occurrence)))

    def compute_entry(offset: Column) -> Column:
        def hash_tuple(start: Column) -> Column:
            positions = [
                _unpack_position(F.get(ring, (start + i) % F.size(ring)))
                for i in range(tuple_size)
            ]
            return F.hash(
                offset,
                F.transform(
                    F.sort_array(F.array(*positions)), lambda idx: F.get(kmers, idx)
                ),
            )

        return bind(count_below(ring, F.shiftleft(offset, 32)), hash_tuple)

    spacing = 2**32 // entries
    offsets = F.sequence(
        F.lit(0).cast("long"), F.lit(spacing * (entries - 1)), F.lit(spacing)
    )
    return builder.result(signature=builder.let(F.transform(offsets, compute_entry)))


def signature_similarity(signature: Column, other: Column) -> Column:
    """Return the fraction of matching signature entries: 1 for identical texts, about 0 for unrelated ones."""
    matches = F.filter(signature, lambda entry, idx: entry == F.get(other, idx))
    return F.size(matches) / F.size(signature)


def to_hex(signature: Column) -> Column:
    """Encode a signature as a hex string with eight digits per entry."""
    hex_entries = F.transform(
        signature,
        lambda entry: F.lpad(F.hex(entry.bitwiseAND(2**32 - 1)), _HEX_DIGITS, "0"),
    )
    return F.array_join(hex_entries, "")


def _pack_hash_and_position(hashed: Column, position: Column) -> Column:
    return hashed.bitwiseAND(~_POSITION_MASK).bitwiseOR(position)


def _unpack_position(packed: Column) -> Column:
    return packed.bitwiseAND(_POSITION_MASK).cast("int")
