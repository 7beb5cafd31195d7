"""Approximate nearest neighbour search using a kd-tree over Gaussian projections and a chi-square stopping test.

Gaussian projections are 2-stable: the squared distance of two projected vectors, divided by their true squared
distance, follows the chi-square distribution with one degree of freedom per projection. A query scans the tree's
leaves in order of distance and computes exact distances for their candidates. It terminates once any vector as close
as its current k-th best would, at the chosen confidence, have been projected closer than every unvisited leaf.

The top levels of the tree partition the rows across Spark tasks, and each task builds the subtree for its own block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    exists,
    isnotnull,
    lit,
    pmod,
    size,
    xxhash64,
)

from reviewlake.functions.hashing import SEED
from reviewlake.functions.vectors import from_matrix, to_matrix
from reviewlake.llm import neighbours, ragged
from reviewlake.llm.kd_tree import KdTree
from reviewlake.llm.ledger import array_literal
from reviewlake.llm.neighbours import TopKCandidates
from reviewlake.llm.segment_search import exact_top_k
from reviewlake.workspace import stage

NUM_PROJECTIONS = 12
CONFIDENCE = 0.96
SAMPLE_ROWS = 200_000
LEAF_ROWS = 128

_SAMPLED_ROWS_PER_CELL = 8
_PROBE_BATCH_SIZE = 100_000


class CellPartitioning(NamedTuple):
    """The top levels of the kd-tree. Leaf (cell) ``c`` is stored in blocks ``range(blocks[c], blocks[c + 1])``."""

    projection: np.ndarray
    tree: KdTree
    blocks: np.ndarray

    def cell(self) -> Column:
        @arrow_udf("bigint")
        def assign_cell(vectors: pa.Array) -> pa.Array:
            return pa.array(
                self.tree.leaves_of(_project(to_matrix(vectors), self.projection))
            )

        return assign_cell("embedding")

    def block(self) -> Column:
        """Assign each row to one of the blocks of its ``cell`` by hashing its id."""
        block_offsets = array_literal(self.blocks)
        start, end = (
            block_offsets[(col("cell") + shift).cast("int")] for shift in (0, 1)
        )
        return start + pmod(xxhash64("vec_id"), end - start)


@dataclass(frozen=True)
class ProjectedIndex:
    """A reusable index of all valid vectors and their cells, staged in the shared folder."""

    rows: DataFrame
    cells: CellPartitioning

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        num_projections: int = NUM_PROJECTIONS,
        sample_rows: int = SAMPLE_ROWS,
        block_rows: int = neighbours.BLOCK_ROWS,
    ) -> ProjectedIndex:
        """Index all ``vectors`` (``vec_id``, ``embedding``); other columns are ignored.

        The top levels of the tree split at the medians of a sample of up to roughly ``sample_rows`` projected vectors.
        A cell larger than ``block_rows``, for example one with many duplicate vectors, is split into blocks by id.
        Rows with a null id, a null or zero vector, or a null or non-finite element are dropped. Shorter vectors are
        zero-padded.
        """
        valid_df = _filter_nonzero_vectors(vectors)
        num_rows, dim = valid_df.agg(count("*"), F.max(size("embedding"))).first()
        projection = np.random.default_rng(SEED).standard_normal(
            (num_projections, dim or 1)
        )
        valid_df = valid_df.select(
            "vec_id",
            neighbours.pad_embedding(dim or 1).cast(
                valid_df.schema["embedding"].dataType
            ),
        )

        sample_df = valid_df.filter(
            pmod(xxhash64(lit(SEED), "vec_id"), lit(max(num_rows, 1))) < sample_rows
        )
        points = _collect_points(sample_df.limit(2 * sample_rows), projection)
        target_depth = math.ceil(math.log2(max(1.0, num_rows / block_rows)))
        depth = min(
            target_depth, int(math.log2(max(1.0, len(points) / _SAMPLED_ROWS_PER_CELL)))
        )
        cells = CellPartitioning(
            projection,
            KdTree.build(points[np.lexsort(points.T)], depth)[0],
            np.arange(2**depth + 1),
        )

        indexed_df = stage(valid_df.withColumn("cell", cells.cell()))
        cell_sizes = dict(indexed_df.groupBy("cell").count().collect())
        block_counts = [
            max(1, round(cell_sizes.get(cell, 0) / block_rows))
            for cell in range(2**depth)
        ]
        return cls(
            indexed_df,
            cells._replace(blocks=ragged.sizes_to_offsets(np.array(block_counts))),
        )

    def search(
        self, queries: DataFrame, k: int = 10, confidence: float = CONFIDENCE
    ) -> DataFrame:
        """Return each query's approximate ``k`` nearest neighbours: ``query_id``, ``rank``, ``vec_id``, ``score``.

        Rows with the query's own id are excluded. ``score`` is the exact Euclidean distance, with ties broken by the
        smaller id. Each true neighbour is found with a probability of at least ``confidence``. A query returns fewer
        than ``k`` rows only if no more exist. Queries are filtered and padded like indexed rows, and one longer than
        the index dimension raises an error. Duplicate ids are deduplicated: results keep the minimum distance, and
        queries keep the smallest vector.
        """
        cells = self.cells
        stretch = chi_square_quantile(confidence, len(cells.projection))
        padded_embedding = neighbours.pad_embedding(cells.projection.shape[1]).cast(
            "array<double>"
        )
        queries_df = neighbours.deduplicate_queries(
            _filter_nonzero_vectors(queries)
        ).withColumn("embedding", padded_embedding)
        probe_schema = "vec_id bigint, embedding array<double>, home bigint, limit double, block bigint"
        top_k_df = neighbours.two_phase_top_k(
            self.rows.withColumns(
                {"embedding": padded_embedding, "block": cells.block()}
            ),
            queries_df.withColumn("cell", cells.cell()).withColumn(
                "block", cells.block()
            ),
            lambda df: df.mapInArrow(
                partial(_generate_probes, cells=cells, stretch=stretch), probe_schema
            ),
            partial(search_block, projection=cells.projection, stretch=stretch),
            k,
        )
        return top_k_df.withColumnRenamed("cost", "score")

    def recall(
        self, queries: DataFrame, k: int = 10, confidence: float = CONFIDENCE
    ) -> float | None:
        """Return recall@k against an exact search, or ``None`` if the queries have no true neighbours."""
        exact_df = exact_top_k(
            _filter_nonzero_vectors(queries), self.rows, k, "squared_distance"
        ).select("query_id", "vec_id")
        joined_df = exact_df.join(
            self.search(queries, k, confidence), exact_df.columns, "left"
        )
        return joined_df.agg(avg(isnotnull("rank").cast("double"))).collect()[0][0]


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square quantile by bisection on the series expansion of the incomplete gamma function."""
    if not 0 < probability < 1:
        raise ValueError("the probability must be between 0 and 1")
    low, high = 0.0, 3.0 * degrees_of_freedom + 100
    powers = [degrees_of_freedom / 2 + term for term in range(int(high))]
    while high - low > 1e-9:
        middle = (low + high) / 2
        cdf = sum(
            math.exp(power * math.log(middle / 2) - middle / 2 - math.lgamma(power + 1))
            for power in powers
        )
        low, high = (middle, high) if cdf < probability else (low, middle)
    return high


def search_block(
    shortlists: TopKCandidates,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    projection: np.ndarray,
    stretch: float,
) -> None:
    """Scan a block's leaves for each query, nearest first, until that query's stopping test is met.

    A query stops once the squared projected distance exceeds ``stretch`` times the squared distance of its k-th best.
    """
    points = _project(vectors, projection)
    query_points = _project(queries, projection)
    _, leaves = KdTree.build(
        points, math.ceil(math.log2(max(1.0, len(ids) / LEAF_ROWS)))
    )
    leaf_rows = np.array([np.resize(leaf, max(map(len, leaves))) for leaf in leaves])
    leaf_points = points[leaf_rows]
    nearest_box_points = (
        np.clip(query_points, leaf.min(axis=0), leaf.max(axis=0))
        for leaf in leaf_points
    )
    leaf_sq_distances = np.column_stack(
        [_squared_norms(nearest - query_points) for nearest in nearest_box_points]
    )

    active = np.arange(len(queries))
    for next_leaves in np.argsort(leaf_sq_distances, axis=1, kind="stable").T:
        sq_radii = stretch * np.square(shortlists.limits)
        active = active[
            leaf_sq_distances[active, next_leaves[active]] <= sq_radii[active]
        ]
        if not len(active):
            return
        leaf = next_leaves[active]
        sq_distances = _squared_norms(leaf_points[leaf] - query_points[active, None])
        query_pos, row_pos = np.nonzero(sq_distances <= sq_radii[active, None])
        for chunk in ragged.chunk_slices(
            np.full(len(query_pos), vectors.shape[1]), neighbours.VALUES_AT_ONCE
        ):
            query_idx = active[query_pos[chunk]]
            row_idx = leaf_rows[leaf[query_pos[chunk]], row_pos[chunk]]
            shortlists.offer(
                query_idx,
                ids[row_idx],
                np.sqrt(_squared_norms(vectors[row_idx] - queries[query_idx])),
            )


def _generate_probes(
    batches: Iterator[pa.RecordBatch], cells: CellPartitioning, stretch: float
) -> Iterator[pa.RecordBatch]:
    """Replicate each query to the blocks of every cell that its stopping test has not already pruned."""
    for batch in batches:
        for chunk in ragged.chunk_slices(
            np.full(len(batch), cells.blocks[-1]), _PROBE_BATCH_SIZE
        ):
            queries = batch[chunk].select(["vec_id", "embedding", "home", "limit"])
            points = _project(to_matrix(queries["embedding"]), cells.projection)
            query_idx, cell_idx = cells.tree.leaves_within(
                points, stretch * np.square(queries["limit"].to_numpy())
            )
            offsets = ragged.sizes_to_offsets(np.diff(cells.blocks)[cell_idx])
            pair_idx = ragged.parent_indices(offsets)
            blocks = cells.blocks[cell_idx[pair_idx]] + ragged.local_indices(offsets)
            yield queries.take(query_idx[pair_idx]).append_column(
                "block", pa.array(blocks)
            )


def _collect_points(sample_df: DataFrame, projection: np.ndarray) -> np.ndarray:
    @arrow_udf("array<double>")
    def project_vectors(vectors: pa.Array) -> pa.Array:
        return from_matrix(_project(to_matrix(vectors), projection))

    return to_matrix(
        sample_df.select(project_vectors("embedding")).toArrow()[0]
    ).reshape(-1, len(projection))


def _filter_nonzero_vectors(vectors: DataFrame) -> DataFrame:
    return neighbours.filter_valid_vectors(vectors).filter(
        exists("embedding", lambda value: value != 0)
    )


def _project(vectors: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Project with ``einsum``, which unlike ``matmul`` rounds all rows identically, so equal vectors stay equal."""
    return np.einsum("vw,pw->vp", vectors, projection)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...w,...w->...", vectors, vectors)
