"""Vectorised tokenisation of text batches that avoids creating a Python object per token."""

import unicodedata
from collections.abc import Callable, Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_count,
)

from reviewlake.functions.hashing import SEED
from reviewlake.llm import ragged

# Word delimiters, for use in a regex character class.
ASCII_WHITESPACE = r"\x20\x09-\x0D"

# Bytes of text a task processes per chunk. The intermediate arrays use about 20 times as much memory.
CHUNK_BYTES = 3 * 1024 * 1024


class TokenisedTexts(NamedTuple):
    """Flattened tokens for a batch of texts. The tokens of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.StringArray
    bounds: np.ndarray

    def distinct(self) -> tuple[pa.StringArray, np.ndarray]:
        """Dictionary-encode the tokens, returning the vocabulary and each token's index in it."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(f"[^{ASCII_WHITESPACE}]+")), lit(0)).cast(
        "bigint"
    )


def sanitise_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with the Unicode replacement character."""
    return make_valid_utf8(coalesce(text, lit("")))


def apply_text_udf(
    func: Callable[..., pa.Array],
    result_type: str,
    text: Column | str,
    *extra_cols: Column,
) -> Column:
    """Run ``func`` as an Arrow UDF over size-limited chunks of sanitised texts and the matching ``extra_cols``."""

    @arrow_udf(result_type)
    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[chunk] for column in columns))
            for chunk in chunk_texts(columns[0])
        ]
        release_memory()
        return pa.concat_arrays(results)

    return apply_in_chunks(sanitise_text(text), *extra_cols)


def release_memory() -> None:
    """Release unused memory to the OS. Arrow and NumPy do not share freed memory, and idle workers retain both pools."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def chunk_texts(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts totalling at most ``max_bytes``. An oversized text gets its own slice."""
    return ragged.chunk_slices(pc.binary_length(texts).to_numpy(), max_bytes)


def split_words(texts: pa.Array) -> TokenisedTexts:
    """Tokenise texts on ASCII whitespace."""
    data, offsets = ragged.to_bytes(texts)
    return _extract_tokens(
        data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )


def split_terms(texts: pa.Array, categories: str) -> TokenisedTexts:
    """Tokenise texts into runs of characters in the given major Unicode categories, e.g. ``L`` for letters."""
    data, offsets = ragged.to_bytes(texts)
    return _extract_tokens(
        data,
        offsets,
        classify_bytes(data, lambda char: unicodedata.category(char)[0] in categories)
        > 0,
    )


def classify_bytes(data: np.ndarray, classifier: Callable[[str], int]) -> np.ndarray:
    """Label each UTF-8 byte with its character's class. ``classifier`` runs per distinct character, not per occurrence."""
    classes = np.frombuffer(
        bytearray(data).translate(bytes(classifier(chr(code)) for code in range(256))),
        np.uint8,
    )
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    code_points = to_code_points(data[non_ascii_indices])
    lookup = np.bincount(code_points)
    distinct_code_points = np.flatnonzero(lookup)
    lookup[distinct_code_points] = [
        classifier(chr(code)) for code in distinct_code_points
    ]
    classes[non_ascii_indices] = np.repeat(
        lookup[code_points], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return classes


def to_code_points(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")


def hash_strings(values: pa.Array, seed: int = SEED) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string's UTF-8 bytes."""
    encoded = values.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(seed)), np.uint64, len(encoded)
    )


def _extract_tokens(
    data: np.ndarray, offsets: np.ndarray, token_mask: np.ndarray
) -> TokenisedTexts:
    start_mask = token_mask.copy()
    start_mask[1:] &= ~token_mask[:-1]
    text_starts = offsets[offsets < len(data)]
    start_mask[text_starts] = token_mask[text_starts]
    token_bytes = data[token_mask]
    tokens = ragged.to_binary_array(
        token_bytes, np.append(np.flatnonzero(start_mask[token_mask]), len(token_bytes))
    )
    return TokenisedTexts(
        tokens.view(pa.string()), np.searchsorted(np.flatnonzero(start_mask), offsets)
    )
