"""A BPE vocabulary with end-of-word suffixes, loaded from a JSON file in the ``tokenizers`` library's format."""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, normalizers, pre_tokenizers

from reviewlake.llm import ragged
from reviewlake.llm.pair_index import Merges
from reviewlake.llm.words import TokenisedTexts, classify_bytes

# The normalisers and pre-tokenisers a file must declare, and the bytes that the byte-level alphabet maps to themselves.
_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENISERS = ["Split", "ByteLevel"]
_PIECE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Simple words contain only ASCII and precomposed Latin letters, which are stable across Unicode versions. They
# exclude the apostrophe, and the dotted capital I because it lower-cases to two characters.
_NON_SIMPLE_CHAR_PATTERN = r"[^!-&(-~\x{C0}-\x{12F}\x{131}-\x{24F}]"
_LETTER, _DIGIT, _OTHER = range(3)


@dataclass(frozen=True)
class Vocabulary:
    """Tokens indexed by id, each byte's word-internal and word-final token id, merge rules and special token ids."""

    tokens: pa.StringArray
    inner_bytes: np.ndarray
    final_bytes: np.ndarray
    merges: Merges
    special_ids: dict[str, int]

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a tokeniser file local to the driver. The vocabulary is serialised to the executors with the job."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokeniser_steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
        if (
            not model.get("end_of_word_suffix")
            or (config["normalizer"] or {}).get("normalizers") != _NORMALISERS
            or [step["type"] for step in pre_tokeniser_steps] != _PRE_TOKENISERS
            or pre_tokeniser_steps[0]["pattern"] != {"Regex": _PIECE_PATTERN}
            or config["decoder"]
        ):
            raise ValueError(
                f"{path} is not a lower-casing byte-level BPE with word ends"
            )

        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        token_to_id = model["vocab"] | special_ids
        id_to_token = {token_id: token for token, token_id in token_to_id.items()}
        substitute_chars = (chr(code_point) for code_point in range(256, 512))
        alphabet = [
            chr(byte) if byte in _PRINTABLE_BYTES else next(substitute_chars)
            for byte in range(256)
        ]
        return cls(
            tokens=pa.array(
                [id_to_token[token_id] for token_id in range(len(id_to_token))]
            ),
            inner_bytes=np.array([token_to_id[char] for char in alphabet], np.int32),
            final_bytes=np.array(
                [token_to_id[char + model["end_of_word_suffix"]] for char in alphabet],
                np.int32,
            ),
            merges=Merges.of(
                [
                    (token_to_id[left], token_to_id[right], token_to_id[left + right])
                    for left, right in model["merges"]
                ]
            ),
            special_ids=special_ids,
        )

    def pieces(self, words: pa.StringArray) -> TokenisedTexts:
        """Normalise and pre-tokenise each word into pieces that are merged independently. A special token is one piece.

        Simple words take a vectorised fast path. The rest go one at a time through the ``tokenizers`` normaliser and
        splitter, whose Unicode tables define the result.
        """
        special_patterns = [
            re.escape(token)
            for token in sorted(self.special_ids, key=len, reverse=True)
        ]
        special_token_regex = re.compile(f"({'|'.join([*special_patterns, ' '])})")
        normaliser = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        splitter = pre_tokenizers.Split(Regex(_PIECE_PATTERN), "removed", invert=True)

        def pre_tokenise(word: str) -> Iterator[str]:
            for part in special_token_regex.split(word):
                if part in self.special_ids:
                    yield part
                else:
                    yield from (
                        piece
                        for piece, _ in splitter.pre_tokenize_str(
                            normaliser.normalize_str(part)
                        )
                    )

        needs_fallback = pc.match_substring_regex(
            words, "|".join([_NON_SIMPLE_CHAR_PATTERN, *special_patterns])
        ).to_numpy(zero_copy_only=False)
        simple_pieces = _pre_tokenise_simple_words(words.filter(~needs_fallback))
        fallback_pieces = pa.array(
            [
                list(pre_tokenise(word))
                for word in words.filter(needs_fallback).to_pylist()
            ],
            simple_pieces.type,
        )
        input_order = (
            np.where(
                needs_fallback,
                len(simple_pieces) + np.cumsum(needs_fallback),
                np.cumsum(~needs_fallback),
            )
            - 1
        )
        pieces_by_word = pa.concat_arrays([simple_pieces, fallback_pieces]).take(
            input_order
        )
        return TokenisedTexts(pieces_by_word.values, pieces_by_word.offsets.to_numpy())

    def symbols(self, pieces: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pieces' pre-merge symbol ids and offsets: one id per byte, or a single id for a special token."""
        data, offsets = ragged.to_bytes(pieces)
        symbols = self.inner_bytes[data]
        last_byte_idx = offsets[1:] - 1
        symbols[last_byte_idx] = self.final_bytes[data[last_byte_idx]]

        is_special = pc.is_in(
            pieces, pa.array(list(self.special_ids), pa.string())
        ).to_numpy(zero_copy_only=False)
        symbols[last_byte_idx[is_special]] = [
            self.special_ids[token] for token in pieces.filter(is_special).to_pylist()
        ]
        keep_mask = np.repeat(~is_special, np.diff(offsets))
        keep_mask[last_byte_idx] = True
        return symbols[keep_mask], ragged.sizes_to_offsets(
            np.where(is_special, 1, np.diff(offsets))
        )


def _pre_tokenise_simple_words(words: pa.StringArray) -> pa.ListArray:
    """Split simple words as ``_PIECE_PATTERN`` does: into letter runs, single digits and runs of other characters."""
    data, word_offsets = ragged.to_bytes(pc.utf8_lower(words))
    char_classes = classify_bytes(
        data,
        lambda char: (
            _LETTER if char.isalpha() else _DIGIT if char.isdigit() else _OTHER
        ),
    )
    is_boundary = np.append(
        (char_classes == _DIGIT) | (char_classes != np.roll(char_classes, 1)), True
    )
    is_boundary[word_offsets] = True
    piece_offsets = np.flatnonzero(is_boundary)
    pieces = ragged.to_binary_array(data, piece_offsets).view(pa.string())
    return ragged.to_list_array(pieces, np.searchsorted(piece_offsets, word_offsets))
