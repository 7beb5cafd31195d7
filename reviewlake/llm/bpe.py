"""Byte-pair encoding (BPE) and decoding of a corpus, run per partition without a shuffle."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from reviewlake.llm import ragged, token_ids, words
from reviewlake.llm.bpe_vocabulary import Vocabulary
from reviewlake.llm.pair_index import apply_merges

# Chunk sizes: bytes of a partition encoded at a time, and symbols of its distinct words per pair index.
ENCODED_BYTES = 36 * 1024 * 1024
INDEXED_SYMBOLS = 2_000_000

_CUT_AT_ONCE = 500_000
_DECODED_AT_ONCE = 500_000


def encode(
    documents: DataFrame, vocabulary: Vocabulary, token_bytes: int | None = None
) -> DataFrame:
    """Replace the ``text`` column with ``token_ids``, matching the ``tokenizers`` library without added tokens.

    The ids are an array of ints or, if ``token_bytes`` is set, a binary value of little-endian integers of that width.
    Each task indexes every symbol pair in the distinct words of its texts, then applies the merges that occur in
    ascending rank order, each to all of its positions at once.

    Every input row produces one output row, including duplicates, and texts are never truncated. Null and blank texts
    have no ids. A special token that appears literally in a text is encoded as that token. Other columns pass
    through, except that an existing ``token_ids`` is replaced.
    """
    return _apply_transforms(
        _with_sanitised_text(documents),
        [_build_encoder(vocabulary, token_bytes)],
        drop="text",
    )


def decode(
    encoded_df: DataFrame, vocabulary: Vocabulary, token_bytes: int | None = None
) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column by joining tokens with spaces, as is standard for such vocabularies.

    ``token_bytes`` is the width of packed ids. Special tokens are kept, null and unknown ids are skipped, and a null
    row decodes to an empty string. Other columns pass through, except that an existing ``text`` is replaced.
    """
    return _apply_transforms(encoded_df, [_build_decoder(vocabulary, token_bytes)])


def round_trip(
    documents: DataFrame, vocabulary: Vocabulary, token_bytes: int | None = None
) -> DataFrame:
    """Run :func:`encode` followed by :func:`decode`, using one Python worker per task instead of two."""
    steps = [
        _build_encoder(vocabulary, token_bytes),
        _build_decoder(vocabulary, token_bytes),
    ]
    return _apply_transforms(_with_sanitised_text(documents), steps)


class _ColumnTransform(NamedTuple):
    """Computes the ``result`` column from the ``source`` column in consecutive chunks."""

    source: str
    result: StructField
    compute: Callable[[pa.Array], Iterator[pa.Array]]

    def apply(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.select(
                [
                    i
                    for i, name in enumerate(batch.schema.names)
                    if name != self.result.name
                ]
            )
            for values in self.compute(batch[self.source]):
                yield passthrough[: len(values)].append_column(self.result.name, values)
                passthrough = passthrough[len(values) :]


def _build_encoder(vocabulary: Vocabulary, token_bytes: int | None) -> _ColumnTransform:
    def encode_texts(texts: pa.Array) -> Iterator[pa.Array]:
        for chunk in words.chunk_texts(texts, ENCODED_BYTES):
            for ids in _encode_texts(texts[chunk], vocabulary):
                yield (
                    token_ids.pack(*token_ids.unpack(ids, None), token_bytes)
                    if token_bytes
                    else ids
                )
            words.release_memory()

    output_type = BinaryType() if token_bytes else ArrayType(IntegerType())
    return _ColumnTransform("text", StructField("token_ids", output_type), encode_texts)


def _build_decoder(vocabulary: Vocabulary, token_bytes: int | None) -> _ColumnTransform:
    def decode_ids(column: pa.Array) -> Iterator[pa.Array]:
        all_ids, all_offsets = token_ids.unpack(column, token_bytes)
        for chunk in ragged.chunk_slices(np.diff(all_offsets), _DECODED_AT_ONCE):
            offsets = all_offsets[chunk.start : chunk.stop + 1]
            ids = all_ids[offsets[0] : offsets[-1]]
            valid_idx = np.flatnonzero((ids >= 0) & (ids < len(vocabulary.tokens)))
            tokens = ragged.to_list_array(
                vocabulary.tokens.take(ids[valid_idx]),
                np.searchsorted(valid_idx, offsets - offsets[0]),
            )
            yield pc.binary_join(tokens, " ")

    return _ColumnTransform("token_ids", StructField("text", StringType()), decode_ids)


def _with_sanitised_text(documents: DataFrame) -> DataFrame:
    return documents.withColumn("text", words.sanitise_text("text"))


def _apply_transforms(
    rows: DataFrame, steps: Sequence[_ColumnTransform], drop: str | None = None
) -> DataFrame:
    """Apply ``steps``, streaming output in chunks so that a task never holds a large column for a whole batch."""

    def apply_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in steps:
            batches = step.apply(batches)
        return (batch.drop_columns(drop or []) for batch in batches)

    result_schema = StructType([step.result for step in steps])
    passthrough_fields = [
        field for field in rows.schema if field.name not in (drop, *result_schema.names)
    ]
    return rows.mapInArrow(
        apply_steps, StructType([*passthrough_fields, *result_schema])
    )


def _encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> Iterator[pa.ListArray]:
    """Encode each distinct word once, then concatenate the words' token ids for each text."""
    distinct_words, text_chunks = _dictionary_encode(
        words.split_words(texts[chunk]) for chunk in words.chunk_texts(texts)
    )
    word_ids = _encode_words(distinct_words, vocabulary)
    words.release_memory()
    for indices, offsets in text_chunks:
        yield ragged.gather_and_concat(word_ids, indices, offsets)


def _encode_words(
    distinct_words: pa.StringArray, vocabulary: Vocabulary
) -> pa.ListArray:
    """Encode each distinct pre-tokenised piece once, then concatenate the pieces' token ids for each word."""
    pre_tokenised = (
        vocabulary.pieces(distinct_words[chunk])
        for chunk in words.chunk_texts(distinct_words, _CUT_AT_ONCE)
    )
    pieces, word_chunks = _dictionary_encode(pre_tokenised)
    piece_ids = _concat_list_arrays(
        _encode_pieces(pieces[chunk], vocabulary)
        for chunk in words.chunk_texts(pieces, INDEXED_SYMBOLS)
    )
    return _concat_list_arrays(
        ragged.gather_and_concat(piece_ids, indices, offsets)
        for indices, offsets in word_chunks
    )


def _encode_pieces(pieces: pa.StringArray, vocabulary: Vocabulary) -> pa.ListArray:
    words.release_memory()
    return ragged.to_list_array(
        *apply_merges(*vocabulary.symbols(pieces), vocabulary.merges)
    )


def _dictionary_encode(
    chunks: Iterable[words.TokenisedTexts],
) -> tuple[pa.StringArray, list[tuple[np.ndarray, np.ndarray]]]:
    """Return the distinct strings across all chunks, and each chunk's dictionary indices and offsets."""
    chunks = list(chunks)
    encoded = (
        pa.chunked_array([chunk.values for chunk in chunks], pa.string())
        .dictionary_encode()
        .combine_chunks()
    )
    chunk_indices = np.split(
        encoded.indices.to_numpy(),
        np.cumsum([len(chunk.values) for chunk in chunks], dtype=int),
    )
    return encoded.dictionary, [
        (indices, chunk.bounds)
        for indices, chunk in zip(chunk_indices[:-1], chunks, strict=True)
    ]


def _concat_list_arrays(arrays: Iterable[pa.ListArray]) -> pa.ListArray:
    return pa.chunked_array(list(arrays), pa.list_(pa.int32())).combine_chunks()
