"""Tests for exact and approximate vector search against a brute-force baseline."""

from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from reviewlake.llm import (
    neighbours,
    projected_search,
    queries,
    queries_sql,
    segment_search,
)
from reviewlake.llm.kd_tree import KdTree
from reviewlake.llm.neighbours import TopKCandidates
from reviewlake.llm.projected_search import ProjectedIndex, chi_square_quantile
from reviewlake.llm.segment_search import exact_top_k, segment_statistics
from tests.builders import make_df, read_table_rows
from tests.compare import assert_same_rows, values
from tests.llm import corpus

RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")

EDGE_CASE_VECTORS = [
    (0, [1.0, 0.0]),
    (0, [1.0, 0.0]),
    (1, [1.0, 2.0]),
    (1, [1.0, 1.0]),
    (2, [1.0, -1.0]),
    (3, [4.0]),
    (4, [0.0, 0.0]),
    (5, None),
    (6, [None, 1.0]),
    (7, [float("nan"), 1.0]),
    (100, [float("-inf"), 1.0]),
    (None, [1.0, 0.0]),
]


def brute_force_top_k(costs: np.ndarray, query_ids: range, k: int = 10) -> list[tuple]:
    results = []
    for query_id in query_ids:
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(costs[query_id], kind="stable").tolist()
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, costs[query_id, vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        ]
    return results


def make_clustered_vectors(num_rows: int, dim: int = 32) -> np.ndarray:
    """Generate noisy vectors clustered around 20 random-walk centroids."""
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(20, dim)).cumsum(axis=1)
    return centroids[rng.integers(20, size=num_rows)] + 0.3 * rng.normal(
        size=(num_rows, dim)
    )


def measure_verified_fraction(search, vectors: np.ndarray, **options) -> float:
    candidates = TopKCandidates(np.arange(20), np.full(20, np.inf), 10, vectors.dtype)
    with patch.object(candidates, "offer", wraps=candidates.offer) as offer_spy:
        search(candidates, vectors[:20], np.arange(len(vectors)), vectors, **options)
    return sum(len(call.args[0]) for call in offer_spy.call_args_list) / (
        20 * len(vectors)
    )


@settings(deadline=None, database=None)
@given(
    arrays(
        np.int64,
        st.tuples(st.just(2), st.integers(1, 40)),
        elements=st.integers(-1000, 1000),
    )
)
def test_finer_segments_give_tighter_lower_bounds(pair):
    bounds = [
        np.square(np.diff(segment_statistics(pair, length), axis=0)).sum()
        for length in (16, 4, 2, 1)
    ]
    assert (np.diff(bounds) >= -1e-6).all()
    assert bounds[-1] == pytest.approx(np.square(pair[0] - pair[1]).sum())


def test_segment_bounds_prune_most_distance_computations():
    options = {"measure": "squared_distance", "segment_lengths": (16, 4)}
    assert (
        measure_verified_fraction(
            segment_search.search_block, make_clustered_vectors(10_000), **options
        )
        < 0.1
    )


@pytest.mark.parametrize("measure", ["inner_product", "squared_distance"])
def test_exact_search_matches_brute_force_across_blocks_with_ties_and_skew(
    spark, monkeypatch, measure
):
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 12)
    monkeypatch.setattr(neighbours, "QUERIES_AT_ONCE", 5)
    vectors = np.random.default_rng(1).integers(-3, 4, (600, 19))
    vectors[::3] = vectors[0]
    df = make_df(
        spark, enumerate(vectors.tolist()), "vec_id bigint, embedding array<int>"
    )
    actual = values(
        exact_top_k(df.filter("vec_id % 20 = 0"), df, measure=measure, block_rows=150),
        *RESULT_COLUMNS,
    )
    sign = -1 if measure == "inner_product" else 1
    scores = (
        vectors @ vectors.T
        if sign < 0
        else np.square(vectors[:, None] - vectors).sum(axis=2)
    )
    assert [(*row[:3], sign * row[3]) for row in actual] == brute_force_top_k(
        sign * scores, range(0, 600, 20)
    )


@pytest.mark.usefixtures("as_if_large")
def test_exact_search_handles_edge_case_vectors(spark):
    df = corpus.with_conflicting_columns(
        make_df(spark, EDGE_CASE_VECTORS, corpus.EMBEDDING_SCHEMA)
    )
    actual = values(
        exact_top_k(df.filter("vec_id % 100 = 0"), df, block_rows=2), *RESULT_COLUMNS
    )
    assert actual == [(0, 1, 3, 4.0), (0, 2, 1, 1.0), (0, 3, 2, 1.0), (0, 4, 4, 0.0)]


def test_large_integer_scores_are_exact_and_saturate_on_overflow(spark):
    vectors = [[2**30, 1], [2**30, 0], [2**30, 1], [2**62, 0], [-(2**62), 0]]
    df = make_df(spark, enumerate(vectors), "vec_id bigint, embedding array<bigint>")
    actual = values(exact_top_k(df.filter("vec_id = 0"), df), "rank", "vec_id", "score")
    assert actual == [
        (1, 3, 2**63 - 1),
        (2, 2, 2**60 + 1),
        (3, 1, 2**60),
        (4, 4, 1 - 2**63),
    ]


def test_top_inner_products_match_reference_sql_on_sample_data(spark, small_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = pa.table(connection.sql(queries_sql.TOP_INNER_PRODUCTS_SQL))
    assert_same_rows(queries.top_inner_products(spark, small_dir), expected)


def test_chi_square_quantiles_match_reference_values():
    actual = [
        chi_square_quantile(*args)
        for args in [(0.95, 1), (0.95, 12), (0.99, 7), (0.5, 100)]
    ]
    assert actual == pytest.approx([3.841, 21.026, 18.475, 99.334], abs=0.001)


def test_kd_tree_radius_query_covers_points_in_range_and_prunes_leaves():
    points = np.random.default_rng(2).integers(0, 30, (500, 3)).astype(float)
    tree, _ = KdTree.build(points, 5)
    query_leaf_pairs = set(
        zip(*tree.leaves_within(points[:50], np.full(50, 16.0)), strict=True)
    )
    query_indices, point_indices = np.nonzero(
        np.square(points[:50, None] - points).sum(axis=2) <= 16
    )
    assert (
        set(zip(query_indices, tree.leaves_of(points[point_indices]), strict=True))
        <= query_leaf_pairs
    )
    assert len(query_leaf_pairs) < 50 * 32 / 3


def test_early_termination_skips_most_distance_computations():
    options = {
        "projection": np.random.default_rng(0).normal(size=(12, 32)),
        "stretch": chi_square_quantile(0.96, 12),
    }
    assert (
        measure_verified_fraction(
            projected_search.search_block, make_clustered_vectors(10_000), **options
        )
        < 0.1
    )


@pytest.mark.parametrize("shape", ["clustered", "even", "hot"])
def test_projected_index_achieves_90_percent_recall_with_exact_distances(spark, shape):
    vectors = (
        make_clustered_vectors(2_000)
        if shape == "clustered"
        else np.random.default_rng(4).normal(size=(2_000, 32))
    )
    vectors = vectors.astype(np.float32).astype(float)
    if shape == "hot":
        vectors[::3] = vectors[0]
    df = make_df(spark, enumerate(vectors.tolist()), corpus.EMBEDDING_SCHEMA)
    index = ProjectedIndex.build(df, sample_rows=500, block_rows=250)
    actual = values(index.search(df.filter("vec_id < 50")), *RESULT_COLUMNS)

    distances = np.linalg.norm(vectors[:50, None] - vectors, axis=2)
    true_pairs = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_top_k(distances, range(50))
    }
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in range(50) for rank in range(1, 11)
    ]
    assert [row[3] for row in actual] == pytest.approx(
        [distances[query_id, vec_id] for query_id, _, vec_id, _ in actual], abs=1e-12
    )
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    recall = len(
        true_pairs & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) / len(true_pairs)
    assert recall >= 0.9
    if shape == "even":
        assert index.recall(df.filter("vec_id < 50")) == pytest.approx(recall)
    assert (
        max(values(index.rows.groupBy(index.cells.block()).count(), "count")) < 2 * 250
    )


@pytest.mark.usefixtures("as_if_large")
def test_projected_index_handles_edge_case_vectors(spark):
    df = corpus.with_conflicting_columns(
        make_df(spark, EDGE_CASE_VECTORS, corpus.EMBEDDING_SCHEMA)
    )
    result_df = ProjectedIndex.build(df, block_rows=2).search(
        df.filter("vec_id % 4 = 0")
    )
    assert values(result_df, *RESULT_COLUMNS) == [
        (0, 1, 1, 1.0),
        (0, 2, 2, 1.0),
        (0, 3, 3, 3.0),
    ]


def test_nearest_neighbours_recall_on_sample_data(spark, small_dir):
    embedding_rows = sorted(
        read_table_rows(small_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in embedding_rows])
    expected = brute_force_top_k(
        np.linalg.norm(vectors[:, None] - vectors, axis=2), range(0, len(vectors), 100)
    )
    actual = set(
        values(queries.nearest_neighbours(spark, small_dir), "query_id", "vec_id")
    )
    assert len(
        actual & {(query_id, vec_id) for query_id, _, vec_id, _ in expected}
    ) >= 0.9 * len(expected)


@pytest.mark.parametrize(
    "query", [queries.top_inner_products, queries.nearest_neighbours]
)
def test_empty_table_returns_no_neighbours(spark, tmp_path, query):
    assert query(spark, corpus.write_corpus(tmp_path)).collect() == []
