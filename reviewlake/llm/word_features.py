"""Word-level features for language identification: character n-grams, affixes and lexicon entries."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reviewlake.llm import ragged, words

BUCKET_BITS = 18
MAX_NGRAM_LENGTH = 3
MAX_AFFIX_LENGTH = 4

# Minimum occurrences for a word to be included in the lexicon. Its entry records which of the thresholds below its
# dominant language's share exceeds.
LEXICON_MIN_COUNT = 3
_LEXICON_SHARE_THRESHOLDS = (0.6, 0.9)

# Fibonacci hashing multiplier: the odd integer nearest to 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Lexicon(NamedTuple):
    """Sorted hashes of known words, each with a positive code for its dominant language and confidence level."""

    word_hashes: np.ndarray
    entries: np.ndarray

    @classmethod
    def of(cls, vocabulary: pa.StringArray, counts: np.ndarray) -> Lexicon:
        """Build a lexicon from a count matrix with one row per word and one column per language."""
        is_frequent = counts.sum(axis=1) >= LEXICON_MIN_COUNT
        rates = (counts / np.maximum(counts.sum(axis=0), 1))[is_frequent]
        confidence_levels = np.searchsorted(
            _LEXICON_SHARE_THRESHOLDS, rates.max(axis=1) / rates.sum(axis=1)
        )
        entries = (
            1
            + rates.argmax(axis=1) * (len(_LEXICON_SHARE_THRESHOLDS) + 1)
            + confidence_levels
        )
        word_hashes = words.hash_strings(vocabulary.filter(is_frequent))
        sort_order = np.argsort(word_hashes)
        return cls(
            word_hashes[sort_order], np.append(entries[sort_order], 0).astype(np.uint32)
        )


class WordFeatures(NamedTuple):
    """Hashed features as rows of bucket indices: ``grams`` has one column per character, ``whole`` one per word."""

    grams: np.ndarray
    bounds: np.ndarray
    whole: np.ndarray

    @classmethod
    def of(cls, lowercase_words: pa.StringArray, lexicon: Lexicon) -> WordFeatures:
        padded = pc.binary_join_element_wise("", lowercase_words, "", " ")
        code_points = words.to_code_points(ragged.to_bytes(padded)[0])
        offsets = ragged.sizes_to_offsets(pc.utf8_length(padded).to_numpy())
        word_starts = offsets[:-1]
        word_ends = offsets[1:] - 1
        positions = np.arange(len(code_points))
        word_end_per_char = np.repeat(word_ends, np.diff(offsets))
        affix_steps = range(1, MAX_AFFIX_LENGTH + 1)
        word_hashes = words.hash_strings(lowercase_words)

        ngram_buckets = _rolling_hash_buckets(
            1,
            [
                code_points[np.minimum(positions + step, word_end_per_char)]
                for step in range(MAX_NGRAM_LENGTH)
            ],
        )
        word_buckets = [
            *_rolling_hash_buckets(
                2,
                [
                    code_points[np.minimum(word_starts + step, word_ends)]
                    for step in affix_steps
                ],
            ),
            *_rolling_hash_buckets(
                3,
                [
                    code_points[np.maximum(word_ends - step, word_starts)]
                    for step in affix_steps
                ],
            ),
            *_rolling_hash_buckets(
                4,
                [
                    lexicon.entries[ragged.find(lexicon.word_hashes, word_hashes)],
                    word_hashes,
                ],
            ),
        ]
        return cls(np.array(ngram_buckets), offsets, np.array(word_buckets))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return each word's score per language, scaling its n-gram contribution by 1 / sqrt(padded word length)."""
        ngram_scores = sum(weights.take(buckets, axis=0) for buckets in self.grams)
        word_scores = sum(weights.take(buckets, axis=0) for buckets in self.whole)
        return (
            ragged.segment_sums(ngram_scores, self.bounds) * self._gram_values()
            + word_scores
        )

    def gradient(self, score_grads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the active buckets and their weight gradients, given the gradient with respect to :meth:`scores`."""
        ngram_grads = np.repeat(
            score_grads * self._gram_values(), np.diff(self.bounds), axis=0
        )
        feature_grads = np.vstack(
            [ngram_grads] * len(self.grams) + [score_grads] * len(self.whole)
        )
        active_buckets = pa.array(
            np.concatenate([*self.grams, *self.whole])
        ).dictionary_encode()
        bucket_grads = [
            np.bincount(active_buckets.indices.to_numpy(), language_grads)
            for language_grads in feature_grads.T
        ]
        return active_buckets.dictionary.to_numpy(), np.column_stack(bucket_grads)

    def _gram_values(self) -> np.ndarray:
        return 1 / np.sqrt(np.diff(self.bounds), dtype=np.float32)[:, None]


def _rolling_hash_buckets(seed: int, parts: list[np.ndarray]) -> list[np.ndarray]:
    """Return the hash buckets for each prefix of ``parts``: the first part, the first two, and so on."""
    state, buckets = np.uint64(seed << 32), []
    for part in parts:
        state = (state + part) * _HASH_MULTIPLIER
        buckets.append((state >> np.uint64(64 - BUCKET_BITS)).view(np.int64))
    return buckets
