"""Exact top-k search with coarse-to-fine pruning on the means and standard deviations of vector segments.

Over a segment of ``n`` values, two vectors with means ``m`` and standard deviations ``s`` have a squared distance of at
least ``n * ((m1 - m2)^2 + (s1 - s2)^2)``. Shorter segments give tighter bounds. Since the inner product equals
``(|a|^2 + |b|^2 - |a - b|^2) / 2``, the same statistics also give an upper bound on it.
"""

from collections.abc import Sequence
from functools import partial
from typing import Literal

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from reviewlake.llm import neighbours, ragged
from reviewlake.llm.neighbours import TopKCandidates
from reviewlake.workspace import stage

Metric = Literal["inner_product", "squared_distance"]

SEGMENT_LENGTHS = (16, 4, 2)

# Bounds are relaxed by this fraction of the squared norms, which far exceeds any floating-point rounding error.
_TOLERANCE = 1e-9
_TILE_ROWS = 1024
_INT64_MAX = 2**63 - 1


def exact_top_k(
    queries: DataFrame,
    vectors_df: DataFrame,
    k: int = 10,
    measure: Metric = "inner_product",
    segment_lengths: Sequence[int] = SEGMENT_LENGTHS,
    block_rows: int = neighbours.BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` rows, excluding its own id: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Integer vectors get exact bigint scores,
    which saturate on overflow, and other vectors get double scores. Ties are broken by the smaller id.

    Rows with a null id, a null vector, or a null or non-finite element are dropped. Shorter vectors are zero-padded.
    Duplicate ids are deduplicated: results keep the best score, and queries keep the smallest vector. A query returns
    fewer than ``k`` rows only if no more exist, so an empty input gives an empty result.
    """
    if measure not in ("inner_product", "squared_distance"):
        raise ValueError(f"Unknown measure {measure}")
    queries, vectors_df = neighbours.filter_valid_vectors(queries), stage(
        neighbours.filter_valid_vectors(vectors_df)
    )
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, vectors_df)
    ]
    is_integral = all(
        isinstance(element_type, IntegralType) for element_type in element_types
    )
    shapes = [
        df.agg(count("*"), F.max(size("embedding"))).first()
        for df in (vectors_df, queries)
    ]
    num_blocks = max(1, -(-shapes[0][0] // block_rows))
    embedding = neighbours.pad_embedding(max(dim or 1 for _, dim in shapes))
    columns = {
        "embedding": embedding.cast(
            "array<bigint>" if is_integral else "array<double>"
        ),
        "block": pmod(xxhash64("vec_id"), lit(num_blocks)),
    }
    top_k_df = neighbours.two_phase_top_k(
        vectors_df.withColumns(columns),
        neighbours.deduplicate_queries(queries).withColumns(columns),
        lambda df: df.withColumn(
            "block", explode(sequence(lit(0), lit(num_blocks - 1)))
        ),
        partial(search_block, measure=measure, segment_lengths=segment_lengths),
        k,
    )
    score = lit(0) - col("cost") if measure == "inner_product" else col("cost")
    return top_k_df.select("query_id", "rank", "vec_id", score.alias("score"))


def segment_statistics(vectors: np.ndarray, segment_length: int) -> np.ndarray:
    """Return each segment's mean and standard deviation, scaled by the square root of its length.

    The distance between two output rows is a lower bound on the distance between the original vectors.
    """
    starts = np.arange(0, vectors.shape[1], segment_length)
    sizes = np.diff(starts, append=vectors.shape[1])
    means = np.add.reduceat(vectors, starts, axis=1, dtype=np.float64) / sizes
    sum_sq_deviations = np.add.reduceat(
        np.square(vectors - np.repeat(means, sizes, axis=1)), starts, axis=1
    )
    return np.hstack([means * np.sqrt(sizes), np.sqrt(sum_sq_deviations)])


def search_block(
    shortlists: TopKCandidates,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    measure: Metric,
    segment_lengths: Sequence[int],
) -> None:
    """Scan a block in tiles. Each level computes bounds only for queries and rows that still have a candidate pair."""
    levels = [
        (segment_statistics(queries, n), segment_statistics(vectors, n))
        for n in segment_lengths
    ]
    query_sq_norms, row_sq_norms = (
        np.square(matrix, dtype=np.float64).sum(axis=1) for matrix in (queries, vectors)
    )
    norm_weight, product_weight = (
        (1 - _TOLERANCE, 2) if measure == "squared_distance" else (-_TOLERANCE, 1)
    )
    overflows = (
        vectors.dtype.kind == "i"
        and query_sq_norms.max() + row_sq_norms.max() > _INT64_MAX / 4
    )

    # The first tile is small because it only serves to initialise each query's pruning threshold.
    for tile in np.split(
        np.arange(len(ids)), range(4 * shortlists.k, len(ids), _TILE_ROWS)
    ):
        active = np.arange(len(queries))
        is_candidate = np.ones((len(queries), len(tile)), bool)
        for query_statistics, row_statistics in levels:
            products = query_statistics[active] @ row_statistics[tile].T
            thresholds = (
                shortlists.limits[active] - norm_weight * query_sq_norms[active]
            )
            lower_bounds = norm_weight * row_sq_norms[tile] - product_weight * products
            is_candidate &= (
                lower_bounds
                <= np.where(shortlists.limits[active] < _INT64_MAX, thresholds, np.inf)[
                    :, None
                ]
            )
            query_mask = is_candidate.any(axis=1)
            row_mask = is_candidate.any(axis=0)
            active = active[query_mask]
            tile = tile[row_mask]
            is_candidate = is_candidate[query_mask][:, row_mask]
        query_pos, row_pos = np.nonzero(is_candidate)
        for chunk in ragged.chunk_slices(
            np.full(len(query_pos), vectors.shape[1]), neighbours.VALUES_AT_ONCE
        ):
            query_idx = active[query_pos[chunk]]
            row_idx = tile[row_pos[chunk]]
            shortlists.offer(
                query_idx,
                ids[row_idx],
                _compute_costs(
                    queries[query_idx], vectors[row_idx], measure, overflows
                ),
            )


def _compute_costs(
    queries: np.ndarray, vectors: np.ndarray, measure: Metric, overflows: bool
) -> np.ndarray:
    if overflows:
        exact_costs = _compute_costs(
            queries.astype(object), vectors.astype(object), measure, overflows=False
        )
        return np.clip(exact_costs, -_INT64_MAX, _INT64_MAX).astype(np.int64)
    if measure == "inner_product":
        return -(queries * vectors).sum(axis=1)
    return np.square(queries - vectors).sum(axis=1)
