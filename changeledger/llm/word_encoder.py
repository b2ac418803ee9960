"""Text encoding with the ``tokenizers`` library, using a per-word cache to avoid repeated tokenization."""

from __future__ import annotations

import re
from array import array
from itertools import accumulate

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

_MAX_CACHE_BYTES = 256 << 20
# Python's memory overhead for a dict entry and its key and value objects, excluding their content.
_ENTRY_BYTES = 128
_PROBE_TEXT = " It's 1984:  Two\twords,\nÉté -- x\r\n\n(y)\x0b\x0cz camelCase. NASA; qzxvkw! so? a: ".encode()
_PUNCTUATION = b".,;:!?"


class WordEncoder(dict):
    """Size-bounded cache from words to packed token IDs that calls the tokenizer on a miss.

    Word-level encoding is only correct if the tokenizer drops whitespace, ignores case and splits punctuation from
    words. This is checked with a probe text; tokenizers that fail the check encode whole texts instead.
    """

    def __init__(self, definition: str) -> None:
        super().__init__()
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._cached_bytes = 0
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        all_bracketed = all(
            re.fullmatch(r"[<\[]\S+[>\]]", token) for token in added_tokens
        )
        self._goes_by_words = all_bracketed and self._ask(
            _PROBE_TEXT
        ) == self._by_words(_PROBE_TEXT)

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """Return each text's token IDs, without the tokenizer's special tokens and with ``end_id`` appended."""
        encode_text = self._by_words if self._goes_by_words else self._ask
        end_token = array("i", [end_id])
        packed_ids = [
            encode_text(text) + end_token.tobytes()
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        offsets = list(
            accumulate(
                (len(ids) // end_token.itemsize for ids in packed_ids), initial=0
            )
        )
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), np.frombuffer(b"".join(packed_ids), np.int32)
        )

    def __missing__(self, word: bytes) -> bytes:
        if self._cached_bytes > _MAX_CACHE_BYTES:
            self.clear()
            self._cached_bytes = 0
        ids = self[word] = self._encode_word(word)
        self._cached_bytes += _ENTRY_BYTES + len(word) + len(ids)
        return ids

    def _encode_word(self, word: bytes) -> bytes:
        """Encode one word. Words of ASCII letters skip normalization and pre-tokenization, which dominate runtime."""
        if word.isalpha():
            return array(
                "i", [token.id for token in self._model.tokenize(word.lower().decode())]
            ).tobytes()
        if word[-1] in _PUNCTUATION and word[-2:-1].isalpha():
            return self[word[:-1]] + self[word[-1:]]
        return self._ask(word)

    def _by_words(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))

    def _ask(self, text: bytes) -> bytes:
        return array(
            "i", self._tokenizer.encode(text.decode(), add_special_tokens=False).ids
        ).tobytes()
