"""Word n-gram hashing, MinHash LSH band keys, and exact Jaccard similarity for a bounded batch of sets."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

# The odd integer nearest to 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NGRAMS_PER_STEP = 2_048


class Banding(NamedTuple):
    """LSH parameters. Two sets are candidates if all ``rows`` MinHash values match in any of the ``bands``."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands


def choose_banding(threshold: float, recall: float, max_hashes: int) -> Banding:
    """Choose the most rows per band that still reach ``recall`` at ``threshold``, to minimise false candidates."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must lie in (0, 1] and the recall in (0, 1)")
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if Banding(bands, rows).recall(threshold) >= recall:
                return Banding(bands, rows)
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
    )


def generate_permutations(banding: Banding) -> np.ndarray:
    """Generate deterministic odd multipliers, each of which defines a permutation of the 32-bit integers."""
    multipliers = [
        xxh3_64_intdigest(b"permutation", seed) >> 32 | 1
        for seed in range(math.prod(banding))
    ]
    return np.array(multipliers, np.uint32).reshape(banding)


def hash_ngrams(text: str, n: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the lowercased word n-grams.

    A text with fewer than ``n`` words yields a single hash.
    """
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, text.lower().encode().split()), np.uint64
    )
    hashes = np.zeros(max(len(word_hashes) - n + 1, 1), np.uint64)
    for offset in range(min(n, len(word_hashes))):
        hashes = _mix_hashes(hashes, word_hashes[offset : offset + len(hashes)])
    hashes.sort()
    return hashes[_run_start_mask(hashes)]


def compute_band_keys(
    ngram_sets: Sequence[np.ndarray], permutations: np.ndarray
) -> np.ndarray:
    """Return a matrix of 64-bit LSH keys with one row per set and one column per band."""
    signatures = np.full(
        (len(ngram_sets), *permutations.shape), np.iinfo(np.uint32).max, np.uint32
    )
    for signature, ngrams in zip(signatures, ngram_sets):
        for start in range(0, len(ngrams), _NGRAMS_PER_STEP):
            permuted = permutations[..., None] * ngrams[
                start : start + _NGRAMS_PER_STEP
            ].astype(np.uint32)
            np.minimum(signature, permuted.min(axis=-1), out=signature)
    keys = np.arange(len(permutations), dtype=np.uint64) * _HASH_MULTIPLIER
    for values in np.moveaxis(signatures, -1, 0):
        keys = _mix_hashes(keys, values)
    return keys.view(np.int64)


def compute_jaccard_similarities(
    ngram_sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the exact Jaccard similarity matrix between the sets indexed by ``left`` and by ``right``.

    Intersection sizes are computed by multiplying incidence matrices, restricted to n-grams found in multiple sets.
    """
    sizes = np.array([len(ngrams) for ngrams in ngram_sets])
    ngrams = np.concatenate(ngram_sets)
    order = np.argsort(ngrams)
    is_first = _run_start_mask(ngrams[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    set_ids = np.repeat(np.arange(len(ngram_sets), dtype=np.int32), sizes)[order][
        is_shared
    ]
    ngram_ids = np.cumsum(is_first[is_shared]) - 1

    intersections = np.zeros((len(left), len(right)))
    for start in range(0, ngram_ids[-1] + 1 if len(ngram_ids) else 0, _NGRAMS_PER_STEP):
        chunk = slice(*np.searchsorted(ngram_ids, [start, start + _NGRAMS_PER_STEP]))
        incidence = np.zeros((len(ngram_sets), _NGRAMS_PER_STEP), np.float32)
        incidence[set_ids[chunk], ngram_ids[chunk] - start] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections / (sizes[left, None] + sizes[right] - intersections)


def _mix_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    mixed = (hashes ^ values) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(32))


def _run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]])
