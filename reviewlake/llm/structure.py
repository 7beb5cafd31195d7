"""Language-independent text statistics that separate prose from menus, all-caps text, symbol noise and repetition."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reviewlake.llm import ragged, words

STATISTIC_NAMES = (
    "upper_case_share",
    "digit_share",
    "sentence_mark_share",
    "symbol_share",
    "blank_share",
    "log_words",
    "log_word_length",
    "short_word_share",
    "letterless_word_share",
    "stutter_share",
    "repeated_pair_share",
    "repeated_line_share",
    "log_words_per_line",
)

_LETTER, _UPPER_CASE, _DIGIT, _SENTENCE_MARK, _SYMBOL, _BLANK = range(6)
_SENTENCE_PUNCTUATION = ".,;:?'\"-。、，"
_SHORT_WORD_LENGTH = 3


def compute_text_statistics(
    texts: pa.Array, vocabulary: pa.StringArray, codes: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return a matrix with one row per text and one column per entry in ``STATISTIC_NAMES``.

    Words are dictionary-encoded as ``codes`` into ``vocabulary``. Empty texts produce all zeros.
    """
    data, byte_offsets = ragged.to_bytes(texts)
    byte_classes = words.classify_bytes(data, _classify_character)
    text_indices = ragged.parent_indices(offsets)
    word_counts = np.diff(offsets)
    word_lengths = pc.utf8_length(vocabulary).to_numpy()[codes]
    has_letter = pc.match_substring_regex(vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )[codes]
    previous_codes = np.where(
        ragged.local_indices(offsets) > 0, np.roll(codes, 1), len(vocabulary)
    )
    bigram_codes = codes.astype(np.int64) * (len(vocabulary) + 1) + previous_codes
    line_text_indices, line_codes = _encode_lines(texts)
    line_counts = np.maximum(np.bincount(line_text_indices, minlength=len(texts)), 1)

    def byte_fraction(char_class: int) -> np.ndarray:
        return ragged.segment_sums(
            byte_classes == char_class, byte_offsets, np.int32
        ) / np.maximum(np.diff(byte_offsets), 1)

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return ragged.segment_sums(values, offsets, np.int64) / np.maximum(
            word_counts, 1
        )

    columns = [
        *map(byte_fraction, (_UPPER_CASE, _DIGIT, _SENTENCE_MARK, _SYMBOL, _BLANK)),
        np.log1p(word_counts),
        np.log1p(mean_over_words(word_lengths)),
        mean_over_words(has_letter & (word_lengths <= _SHORT_WORD_LENGTH)),
        mean_over_words(~has_letter),
        mean_over_words(codes == previous_codes),
        _count_duplicates(text_indices, bigram_codes, len(texts))
        / np.maximum(word_counts, 1),
        _count_duplicates(line_text_indices, line_codes, len(texts)) / line_counts,
        np.log1p(word_counts / line_counts),
    ]
    return np.column_stack(columns)


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _UPPER_CASE if category == "Lu" else _LETTER
    if category[0] == "N":
        return _DIGIT
    if character.isspace():
        return _BLANK
    return _SENTENCE_MARK if character in _SENTENCE_PUNCTUATION else _SYMBOL


def _encode_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and dictionary code of each non-empty line. Identical lines share a code."""
    lines = pc.split_pattern(texts, "\n")
    non_empty = pc.binary_length(lines.values).to_numpy() > 0
    return (
        lines.value_parent_indices().to_numpy()[non_empty],
        lines.values.dictionary_encode().indices.to_numpy()[non_empty],
    )


def _count_duplicates(
    text_indices: np.ndarray, values: np.ndarray, num_texts: int
) -> np.ndarray:
    """Count the duplicate values within each text, excluding first occurrences."""
    sorted_keys = np.sort(values.astype(np.int64) * num_texts + text_indices)
    return np.bincount(
        sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] % num_texts,
        minlength=num_texts,
    )
