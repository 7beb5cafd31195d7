"""Tests that shards contain every token exactly once, in keyed shuffle order, regardless of partitioning or retries."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewlake.llm import queries
from reviewlake.llm.feistel import FeistelPermutation
from reviewlake.llm.training_order import ShardLayout, ShardedDataset, write_shards
from tests.builders import make_df, read_table_rows
from tests.compare import values
from tests.faults import inject_task_failures
from tests.llm import corpus

EOS_TOKEN_ID = 999
LAYOUT = ShardLayout(EOS_TOKEN_ID, sequence_tokens=8, shard_sequences=5)
ENCODED_SCHEMA = "doc_id bigint, token_ids array<int>"

# Edge-case input rows and the token stream they should produce.
ROWS = [
    (5, [7, 8]),
    (None, [1]),
    (3, None),
    (5, [7, 8]),
    (4, list(range(100, 190))),
    (2, []),
    (6, [None, 9]),
]
EXPECTED_TOKENS = [
    1,
    EOS_TOKEN_ID,
    EOS_TOKEN_ID,
    EOS_TOKEN_ID,
    *range(100, 190),
    EOS_TOKEN_ID,
    7,
    8,
    EOS_TOKEN_ID,
    7,
    8,
    EOS_TOKEN_ID,
    9,
    EOS_TOKEN_ID,
]


def read_sequences(folder: Path) -> np.ndarray:
    return np.frombuffer(
        b"".join(path.read_bytes() for path in sorted(folder.glob("*.bin"))), "<u2"
    ).reshape(-1, 8)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("shards") / "with space"
    write_shards(
        corpus.with_conflicting_columns(make_df(spark, ROWS, ENCODED_SCHEMA)),
        str(output_dir),
        LAYOUT,
    )
    return output_dir


@settings(deadline=None, database=None)
@given(st.integers(0, 3000), st.text("ab", max_size=4))
def test_permutation_is_bijective_and_invertible(size, key):
    slots = FeistelPermutation(size, key).forward(np.arange(size))
    assert sorted(slots) == list(range(size))
    assert FeistelPermutation(size, key).backward(slots).tolist() == list(range(size))


def test_permutation_is_uniform_uncorrelated_and_key_dependent():
    size, indices = 10**13, np.arange(20_000)
    slots, other_key_slots = (
        FeistelPermutation(size, key).forward(indices) for key in "ab"
    )
    assert np.histogram(slots, 10, (0, size))[0] == pytest.approx(2_000, rel=0.1)
    assert (
        max(
            abs(np.corrcoef(slots, series)[0, 1])
            for series in (indices, other_key_slots, np.roll(slots, 1))
        )
        < 0.03
    )


def test_shards_contain_token_stream_in_permuted_order(folder):
    slots = FeistelPermutation(13, LAYOUT.key).forward(np.arange(13))
    assert [path.stat().st_size for path in sorted(folder.glob("*.bin"))] == [
        80,
        80,
        48,
    ]
    assert read_sequences(folder)[slots].ravel().tolist() == [
        *EXPECTED_TOKENS,
        EOS_TOKEN_ID,
    ]


def test_index_matches_stored_sequences(spark, folder):
    index = (
        ShardedDataset.open(spark, str(folder))
        .index(spark)
        .orderBy("sequence")
        .collect()
    )
    assert [row.n_tokens for row in index] == [8] * 12 + [7]
    assert (index[0].doc_ids, index[-1].doc_ids) == ([None, 2, 3, 4], [5, 5, 6])
    for row in index:
        stored_bytes = (folder / f"shard-{row.shard:07d}.bin").read_bytes()[
            row.byte_offset :
        ][: LAYOUT.stride]
        assert row.checksum == xxhash.xxh64_hexdigest(stored_bytes)


@pytest.mark.parametrize("first_slot", [0, 7, 10, 13, 99])
def test_read_resumes_from_any_slot(spark, folder, first_slot):
    resumed_rows = (
        ShardedDataset.open(spark, str(folder)).read(spark, first_slot).collect()
    )
    assert resumed_rows == list(enumerate(read_sequences(folder).tolist()))[first_slot:]


@pytest.mark.usefixtures("as_if_large", "many_tasks")
def test_output_is_independent_of_partitioning_join_strategy_and_task_retries(
    spark, folder, tmp_path
):
    write_shards(
        inject_task_failures(make_df(spark, ROWS[::-1], ENCODED_SCHEMA).repartition(3)),
        str(tmp_path),
        LAYOUT,
    )
    assert read_sequences(tmp_path).tolist() == read_sequences(folder).tolist()


def test_empty_input_writes_no_shards(spark, tmp_path):
    dataset = write_shards(make_df(spark, [], ENCODED_SCHEMA), str(tmp_path), LAYOUT)
    assert (
        dataset.index(spark).collect()
        == dataset.read(spark).collect()
        == list(tmp_path.glob("*.bin"))
        == []
    )


def test_large_token_ids_require_four_byte_layout(spark, tmp_path):
    df = make_df(spark, [(1, [70_000])], ENCODED_SCHEMA)
    with pytest.raises(Exception, match="does not fit 2"):
        write_shards(df, str(tmp_path / "narrow"), LAYOUT)
    dataset = write_shards(df, str(tmp_path / "wide"), replace(LAYOUT, token_bytes=4))
    assert values(dataset.read(spark), "token_ids") == [[70_000, *[EOS_TOKEN_ID] * 7]]


def test_does_not_overwrite_existing_shards(spark, folder):
    with pytest.raises(FileExistsError):
        write_shards(make_df(spark, ROWS, ENCODED_SCHEMA), str(folder), LAYOUT)


def test_packed_sequences_match_reference_on_sample_data(spark, small_dir, tokenizer):
    eos_id = tokenizer.token_to_id("<|endoftext|>")
    texts = [
        row["text"]
        for row in sorted(
            read_table_rows(small_dir, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    token_stream = [
        token
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        for token in (*encoding.ids, eos_id)
    ]
    sequences = np.array(
        token_stream + [eos_id] * (-len(token_stream) % 2048), "<u2"
    ).reshape(-1, 2048)
    actual = values(queries.training_shards(spark, small_dir), "sequence", "checksum")
    assert actual == list(enumerate(map(xxhash.xxh64_hexdigest, sequences)))
