"""Tests for SimHash fingerprints and near-duplicate clustering, against brute-force pure-Python references."""

import random
import re
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewlake.llm import components, popcount_grid, queries, simhash
from reviewlake.llm.components import LINKS, connected_components, to_star_edges
from reviewlake.llm.simhash import find_near_duplicates
from reviewlake.session import session_defaults
from reviewlake.settings import BROADCAST_BYTES
from tests.builders import make_df, read_table_rows
from tests.compare import values
from tests.llm import corpus
from tests.llm.corpus import make_document


def reference_simhash(text: str | None, shingle_words: int = 3) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - shingle_words + 1, min(len(words), 1)))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + shingle_words]), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def reference_star_edges(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> list[tuple[int, int]]:
    return sorted(
        (node, root)
        for node, root in reference_components(nodes, edges).items()
        if node != root
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aAbÉé \n\xa0", max_size=25), min_size=1, max_size=6),
    st.integers(1, 4),
)
def test_fingerprints_are_bitwise_majority_of_shingle_hashes(texts, shingle_words):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(simhash, "_SHINGLES_AT_ONCE", 4)
        actual = simhash._compute_fingerprints(
            pa.array(texts), shingle_words
        ).to_pylist()
    assert [fingerprint % 2**64 for fingerprint in actual] == [
        reference_simhash(text, shingle_words) for text in texts
    ]


@settings(deadline=None, database=None)
@given(
    st.sets(st.integers(0, 63), max_size=3), st.integers(1, popcount_grid.MAX_OVERLAY)
)
def test_points_differing_in_up_to_three_bits_share_a_cell_in_some_grid(
    differing_bits, overlay
):
    assert any(
        not mask & sum(1 << bit for bit in differing_bits)
        for mask in popcount_grid.build_grid_masks(3, overlay)
    )


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(-9, 9), st.integers(-9, 9))))
def test_star_contraction_matches_reference(edges):
    star_edges = to_star_edges(np.array(edges, np.int64).reshape(-1, 2).T)
    assert list(map(tuple, star_edges.T.tolist())) == reference_star_edges(
        range(-9, 10), edges
    )


def test_segment_popcounts_are_unary_encoded(spark):
    df = make_df(spark, [(0b1010_1000_1111_0000 - 2**63,)], "bits bigint")
    assert (
        df.select(popcount_grid.segment_popcounts("bits", 4)).first()[0]
        == 0b0011_0001_1111_0000 + 2**60
    )


@pytest.mark.parametrize(
    ("distance", "segment_bits", "block_rows", "cell_mates"),
    [(3, 2, 16, 256), (4, 8, 4096, 16)],
)
def test_grid_join_yields_same_components_as_brute_force(
    spark, monkeypatch, distance, segment_bits, block_rows, cell_mates
):
    monkeypatch.setattr(popcount_grid, "CELL_MATES", cell_mates)
    rng = random.Random(5)
    unsigned = {0, 2**64 - 1, 2**63}
    for cluster_size in (300, *[4] * 60):
        centre = rng.getrandbits(64)
        unsigned |= {
            centre ^ sum(1 << bit for bit in rng.sample(range(64), n % 6))
            for n in range(cluster_size)
        }
    signed = np.array(list(unsigned), np.uint64).view(np.int64).tolist()
    near_pairs = [
        (a, b)
        for a, b in combinations(signed, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]

    fingerprints_df = make_df(spark, zip(signed), "fingerprint bigint")
    edges = popcount_grid.find_near_duplicate_edges(
        fingerprints_df, distance, segment_bits, block_rows
    ).collect()
    assert reference_star_edges(signed, edges) == reference_star_edges(
        signed, near_pairs
    )


@pytest.mark.usefixtures("many_tasks")
def test_connected_components_of_long_chain_and_large_star_across_tasks_and_batches(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "CONTRACTED_LINKS", 20)
    chain = random.Random(6).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((1_000, leaf) for leaf in range(500, 800)),
        (7, 7),
        (900, 901),
        (901, 900),
    ]
    with session_defaults(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 20}):
        actual = values(
            connected_components(make_df(spark, edges, LINKS)), "node", "root"
        )
    assert actual == reference_star_edges(range(1_001), edges)


@pytest.mark.parametrize("strategies", [[], ["as_if_large"]])
def test_clusters_and_deduplicates_edge_case_documents(spark, request, strategies):
    for fixture_name in strategies:
        request.getfixturevalue(fixture_name)
    long_text = corpus.generate_text(1, 150_000)
    rows = [
        *(
            make_document(doc_id, text)
            for doc_id, text in [
                (3, None),
                (2, ""),
                (4, " \n"),
                (6, long_text),
                (5, f"{long_text} end"),
            ]
        ),
        *[make_document(7, "One two")] * 30,
        make_document(None, "one\tTWO"),
        make_document(None, "all alone"),
    ]
    df = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    clusters = find_near_duplicates(df)
    expected = [
        (None, None),
        (None, 7),
        (2, 2),
        (3, 2),
        (4, 2),
        (5, 5),
        (6, 5),
        *[(7, 7)] * 30,
    ]
    assert values(clusters.components(), "doc_id", "component_id") == expected
    deduplicated_df = clusters.representatives()
    assert deduplicated_df.dtypes == df.dtypes
    assert values(deduplicated_df, "doc_id", "n_chars") == [
        (None, 9),
        (2, 0),
        (5, len(long_text) + 4),
        (7, 7),
    ]


def test_deduplication_avoids_shuffle_when_duplicates_fit_in_broadcast(
    spark, set_limit
):
    set_limit(BROADCAST_BYTES, 500)
    df = corpus.make_numbered_documents(
        spark, [corpus.generate_text(doc_id % 200) for doc_id in range(210)]
    )
    with session_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        deduplicated_df = find_near_duplicates(df).representatives()
        assert not corpus.count_shuffles(deduplicated_df)
        assert values(deduplicated_df, "doc_id") == list(range(200))


def test_components_match_reference_on_sample_data(spark, small_dir):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_table_rows(small_dir, "documents")
    }
    near_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    component_ids = reference_components(fingerprints, near_pairs)
    actual = values(
        queries.simhash_components(spark, small_dir),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert actual == [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert len(set(component_ids.values())) < len(fingerprints)


def test_empty_corpus_has_no_clusters(spark):
    clusters = find_near_duplicates(corpus.make_numbered_documents(spark, []))
    assert clusters.components().collect() == clusters.representatives().collect() == []
