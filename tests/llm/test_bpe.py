"""Tests for BPE encoding and decoding, with the ``tokenizers`` package as the reference. All texts are synthetic."""

import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from reviewlake.llm import bpe, queries, ragged
from reviewlake.llm.bpe_vocabulary import Vocabulary
from reviewlake.llm.pair_index import Merges, apply_merges
from tests.builders import make_df, read_table_rows
from tests.compare import values
from tests.llm import corpus

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "aaaaaaaaaaa !!!!!!!!! hahahahaha",
    "It's THEY'RE 'll x'd ''s 12345",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "ΟΔΟΣ İstanbul ǅ é Å ß\xa0x\x85y\x1cz  \x00 日本語 😀",
    "twin",
    "twin",
    "ab" * 20_000,
    corpus.generate_text(1, 30_000, "south"),
]

fragments = st.sampled_from([*"aehrt' \n!1Éİ", "<|endoftext|>", "́"]) | st.characters(
    codec="utf-8"
)


def encode_to_ids(tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_merges_apply_lowest_rank_first_and_left_to_right():
    merges = Merges.of([(1, 2, 10), (0, 1, 11), (0, 0, 12), (12, 12, 13)])
    merged = apply_merges(
        np.array([0, 1, 2, 0, 0, 0, 0, 0, 1, 2], np.int32),
        np.array([0, 3, 8, 9, 10]),
        merges,
    )
    assert ragged.to_list_array(*merged).to_pylist() == [[0, 10], [13, 0], [1], [2]]


@settings(deadline=None, database=None, max_examples=150)
@given(st.lists(st.lists(fragments, max_size=30).map("".join), min_size=1, max_size=5))
def test_encoding_matches_reference_for_arbitrary_text(vocabulary, tokenizer, texts):
    (encoded,) = bpe._encode_texts(pa.array(texts), vocabulary)
    assert encoded.to_pylist() == [encode_to_ids(tokenizer, text) for text in texts]


def test_encoding_matches_reference_for_latin_characters(vocabulary, tokenizer):
    texts = [
        f"{chr(code)} a{chr(code)}{chr(code)}1 '{chr(code)}" for code in range(0x260)
    ]
    (encoded,) = bpe._encode_texts(pa.array(texts), vocabulary)
    assert encoded.to_pylist() == [encode_to_ids(tokenizer, text) for text in texts]


@pytest.mark.parametrize("token_bytes", [None, 2, 4])
def test_encodes_and_decodes_edge_cases_in_small_batches(
    spark, vocabulary, tokenizer, monkeypatch, token_bytes
):
    for limit_name in (
        "ENCODED_BYTES",
        "INDEXED_SYMBOLS",
        "_CUT_AT_ONCE",
        "_DECODED_AT_ONCE",
    ):
        monkeypatch.setattr(bpe, limit_name, 100)
    df = (
        corpus.with_conflicting_columns(
            corpus.make_numbered_documents(spark, EDGE_CASE_TEXTS)
        )
        .withColumn("token_ids", lit("old"))
        .coalesce(1)
    )
    decoded_df = bpe.decode(
        bpe.encode(df, vocabulary, token_bytes), vocabulary, token_bytes
    )
    actual = values(decoded_df, "doc_id", "token_ids", "text", "row")
    for text, (_, ids, decoded_text, extra) in zip(
        EDGE_CASE_TEXTS, actual, strict=True
    ):
        expected = encode_to_ids(tokenizer, text)
        assert (
            np.frombuffer(ids, f"<u{token_bytes}").tolist() if token_bytes else ids
        ) == expected
        assert (decoded_text, extra) == (
            tokenizer.decode(expected, skip_special_tokens=False),
            "extra",
        )


def test_decoding_skips_null_and_unknown_ids(spark, vocabulary):
    df = make_df(
        spark,
        [(1, None), (2, [None, 320, -1, 10**6, 321])],
        "doc_id int, token_ids array<int>",
    )
    assert values(bpe.decode(df, vocabulary), "doc_id", "text") == [
        (1, ""),
        (2, "a</w> b</w>"),
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        bpe.decode(
            bpe.encode(corpus.make_numbered_documents(spark, []), vocabulary),
            vocabulary,
        ).collect()
        == []
    )


def test_rejects_unsupported_vocabulary_type():
    with pytest.raises(ValueError, match="word ends"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_token_digests_match_reference_on_sample_data(spark, small_dir, tokenizer):
    def compute_expected_digests(row: dict) -> tuple:
        ids = encode_to_ids(tokenizer, row["text"])
        payloads = (
            np.array(ids, "<u4").tobytes(),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    actual = values(
        queries.token_digests(spark, small_dir),
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    assert actual == sorted(
        map(compute_expected_digests, read_table_rows(small_dir, "documents"))
    )
