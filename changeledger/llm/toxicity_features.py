"""Extract terms and dense features from a batch of texts. Each distinct token is analysed once per batch."""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Second-person pronouns in English, French, German and Spanish.
_SECOND_PERSON_PRONOUNS = (
    "you",
    "your",
    "yours",
    "yourself",
    "tu",
    "toi",
    "vous",
    "du",
    "dich",
    "dir",
    "euch",
    "tú",
    "usted",
    "ustedes",
)
# Matches a digit or symbol between letters, a word spelt out with dots or dashes, or a letter repeated four times.
_OBFUSCATION_PATTERN = r"\pL[013457@$*]{1,2}\pL|(?:[._-]\pL){3}|" + "|".join(
    4 * letter for letter in string.ascii_lowercase
)
# Maps leetspeak digits and symbols back to letters.
_LEETSPEAK_TABLE = str.maketrans("013457@$", "oieastas")
_PADDING = re.compile(r"(\w)\1{3,}|\b(\w)[.-](?=\w\b)")
# Word prefixes also count as terms, to cover inflections that are missing from the training data.
_STEM_LENGTHS = range(4, 8)
_MAX_TOKEN_DISTANCE = 50


class Tokens:
    """Whitespace-tokenized texts. Token n belongs to text ``owners[n]`` and has dictionary index ``codes[n]``."""

    def __init__(self, texts: pa.Array) -> None:
        token_lists = pc.utf8_split_whitespace(texts)
        encoded = token_lists.flatten().dictionary_encode()
        self.n_texts = len(texts)
        self.distinct = encoded.dictionary
        self.owners = pc.list_parent_indices(token_lists).to_numpy()
        self.codes = encoded.indices.to_numpy()

        lowercased = pc.utf8_lower(self.distinct)
        self.is_obfuscated = pc.match_substring_regex(lowercased, _OBFUSCATION_PATTERN)
        obfuscated = lowercased.filter(self.is_obfuscated).to_pylist()
        normalized = pa.array(
            [
                _PADDING.sub(r"\1\2", token.translate(_LEETSPEAK_TABLE))
                for token in obfuscated
            ],
            lowercased.type,
        )
        words = pc.split_pattern_regex(
            pc.replace_with_mask(lowercased, self.is_obfuscated, normalized),
            r"[^\pL\pM]+",
        )
        self.words = words.flatten()
        self.word_codes = pc.list_parent_indices(words).to_numpy()
        self.terms = [
            self.words,
            *(
                pc.utf8_slice_codeunits(self.words, 0, length)
                for length in _STEM_LENGTHS
            ),
        ]

    def count_texts_with_terms(
        self, group_ids: np.ndarray, n_groups: int
    ) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct terms and their document frequency in each group."""
        encoded = pa.concat_arrays(self.terms).dictionary_encode()
        token_terms = pa.table(
            {"code": np.tile(self.word_codes, len(self.terms)), "term": encoded.indices}
        )
        text_tokens = _distinct(
            pa.table({"text": self.owners, "code": self.codes.astype(np.int64)})
        )
        text_terms = _distinct(
            text_tokens.join(
                token_terms, "code", join_type="inner", use_threads=False
            ).drop_columns("code")
        )
        flat_indices = (
            text_terms["term"].to_numpy() * n_groups
            + group_ids[text_terms["text"].to_numpy()]
        )
        return encoded.dictionary, np.bincount(
            flat_indices, minlength=len(encoded.dictionary) * n_groups
        ).reshape(-1, n_groups)

    def features(self, lexicon: Sequence[Sequence[str]]) -> np.ndarray:
        """Return a feature matrix with one row per text.

        The columns are the match counts and densities for each term list, proximity to a second-person pronoun, and
        the rates of uppercase letters, exclamation and question marks, and obfuscated tokens.
        """
        match_masks = [self._tokens_with(self.terms, terms) for terms in lexicon]
        n_tokens = np.maximum(np.bincount(self.owners, minlength=self.n_texts), 1)
        counts = [self._sum(mask) for mask in match_masks]
        n_chars = np.maximum(self._sum(pc.utf8_length(self.distinct)), 1)
        return np.column_stack(
            [
                *counts,
                *(count / n_tokens for count in counts),
                1
                / (
                    1
                    + self._least_distance(
                        np.any(match_masks, axis=0),
                        self._tokens_with([self.words], _SECOND_PERSON_PRONOUNS),
                    )
                ),
                self._sum(pc.count_substring_regex(self.distinct, r"\p{Lu}")) / n_chars,
                self._sum(pc.count_substring_regex(self.distinct, "[!?]")) / n_tokens,
                self._sum(self.is_obfuscated) / n_tokens,
            ]
        )

    def _tokens_with(
        self, word_forms: list[pa.Array], terms: Sequence[str]
    ) -> np.ndarray:
        """Return a mask over the distinct tokens that is true where any of a token's ``word_forms`` is in ``terms``."""
        has_term = np.zeros(len(self.distinct), bool)
        value_set = pa.array(terms, self.words.type)
        for form in word_forms:
            has_term[self.word_codes[np.asarray(pc.is_in(form, value_set))]] = True
        return has_term

    def _sum(self, per_distinct_token: pa.Array | np.ndarray) -> np.ndarray:
        return np.bincount(
            self.owners, np.asarray(per_distinct_token)[self.codes], self.n_texts
        )

    def _least_distance(self, mask_a: np.ndarray, mask_b: np.ndarray) -> np.ndarray:
        """Return each text's minimum distance between a token in ``mask_a`` and a token in ``mask_b``.

        The closest pair is always adjacent among the tokens in either mask, so only adjacent matches are compared.
        """
        positions = np.flatnonzero((mask_a | mask_b)[self.codes])
        text_indices = self.owners[positions]
        is_candidate_pair = (np.diff(text_indices) == 0) & np.diff(
            mask_a[self.codes[positions]]
        )
        distances = np.full(self.n_texts, _MAX_TOKEN_DISTANCE)
        np.minimum.at(
            distances,
            text_indices[1:][is_candidate_pair],
            np.diff(positions)[is_candidate_pair],
        )
        return distances


def _distinct(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate([])
