"""Load a SentencePiece model as a vocabulary table and pre-tokenize text at boundaries that no piece crosses."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

# Caps the per-word lattice, whose cost is quadratic in word length.
MAX_WORD_CHARS = 512

_SPACE_MARKER = "▁"
_NORMALIZER_PROBE = " Ａ  ﬁ\n"
_PIECES_SCHEMA = pa.schema(
    {
        "piece": pa.string(),
        "id": pa.int32(),
        "score": pa.float32(),
        "merges": pa.list_(pa.int32()),
    }
)


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary. ``pieces`` has one row per usable piece, with space markers replaced by spaces.

    A unigram model ranks paths by piece ``score``. A BPE model (``by_merges``) ranks them by the ``merges`` that
    build each piece, encoded as ``rank * MAX_WORD_CHARS + offset within the piece``. ``surfaces`` maps each id to its
    decoded bytes, and ``first_byte_id`` is the id of byte 0.
    """

    pieces: pa.Table
    by_merges: bool
    surfaces: list[bytes]
    first_byte_id: int
    unknown_id: int


def load_piece_model(model_file: str) -> PieceModel:
    """Load a lossless model, which must have byte fallback and no normalization other than prepending a space."""
    model = SentencePieceProcessor(model_file=model_file)
    first_byte_id = model.piece_to_id("<0x00>")
    preserves_text = model.normalize(
        _NORMALIZER_PROBE
    ) == f" {_NORMALIZER_PROBE}".replace(" ", _SPACE_MARKER)
    if not preserves_text or not model.is_byte(first_byte_id):
        raise ValueError(
            f"{model_file} is not lossless: it normalizes text or has no byte fallback"
        )

    surfaces, ids = [], {}
    for piece_id in range(model.vocab_size()):
        if model.is_byte(piece_id):
            surfaces.append(bytes([piece_id - first_byte_id]))
        elif model.is_control(piece_id) or model.is_unknown(piece_id):
            surfaces.append(model.decode([piece_id]).encode())
        else:
            piece = model.id_to_piece(piece_id).replace(_SPACE_MARKER, " ")
            surfaces.append(piece.encode())
            ids[piece] = piece_id
    scores = {piece: model.get_score(piece_id) for piece, piece_id in ids.items()}
    # BPE scores are negated integer ranks, whereas unigram scores are log probabilities.
    is_bpe = all(score.is_integer() for score in scores.values())
    rank_by_score = {
        score: rank
        for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
    }
    ranks = {piece: rank_by_score[score] for piece, score in scores.items()}
    rows = (
        {
            "piece": piece,
            "id": ids[piece],
            "score": score,
            "merges": _compute_bpe_merges(piece, ranks) if is_bpe else [],
        }
        for piece, score in scores.items()
    )
    pieces = pa.Table.from_pylist(
        [row for row in rows if row["merges"] is not None], _PIECES_SCHEMA
    )
    return PieceModel(pieces, is_bpe, surfaces, first_byte_id, model.unk_id())


def compute_word_boundaries(model: PieceModel) -> np.ndarray:
    """Return a byte-pair mask, indexed by ``first * 256 + second``, of character boundaries that no piece crosses."""
    is_boundary = np.ones((256, 256), bool)
    is_boundary[:, 0x80:0xC0] = False
    for pair in {
        pair
        for piece in model.pieces["piece"].to_pylist()
        for pair in pairwise(piece.encode())
    }:
        is_boundary[pair] = False
    return is_boundary.ravel()


def split_words(texts: pa.Array, boundaries: np.ndarray) -> pa.ListArray:
    """Split each text into words that can be encoded independently, prepending a space to non-empty texts."""
    normalized = pc.replace_substring(texts.cast(pa.string()), _SPACE_MARKER, " ")
    prefixed = pc.binary_join_element_wise(
        "", normalized, pc.if_else(pc.equal(normalized, ""), "", " ")
    )
    _, offset_buffer, data_buffer = prefixed.buffers()
    text_offsets = np.frombuffer(offset_buffer, np.int32, len(prefixed) + 1)
    data = np.frombuffer(data_buffer, np.uint8, text_offsets[-1])

    is_word_start = np.ones(len(data) + 1, bool)
    is_word_start[1:-1] = boundaries[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_word_start[text_offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    for long_word_idx in np.flatnonzero(np.diff(word_offsets) > MAX_WORD_CHARS):
        start, end = word_offsets[long_word_idx : long_word_idx + 2]
        char_offsets = start + np.flatnonzero(data[start:end] & 0xC0 != 0x80)
        is_word_start[char_offsets[::MAX_WORD_CHARS]] = True
    word_offsets = np.flatnonzero(is_word_start).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), data_buffer
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(word_offsets, text_offsets).astype(np.int32), words
    )


def _compute_bpe_merges(piece: str, ranks: dict[str, int]) -> list[int] | None:
    """Return the BPE merges that build a piece from its characters, or None if the piece is unreachable."""
    symbols, merges = list(piece), []
    while len(symbols) > 1:
        candidates = [
            (ranks[left + right], i)
            for i, (left, right) in enumerate(pairwise(symbols))
            if left + right in ranks
        ]
        if not candidates:
            return None
        rank, i = min(candidates)
        merges.append(rank * MAX_WORD_CHARS + sum(map(len, symbols[:i])))
        symbols[i : i + 2] = ["".join(symbols[i : i + 2])]
    return merges
