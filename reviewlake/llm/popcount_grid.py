"""Hamming-distance similarity join for 64-bit fingerprints, using a grid range join on per-segment popcounts.

Each fingerprint maps to a point with one coordinate per segment: that segment's popcount. Flipping a bit changes one
coordinate by one, so the Manhattan distance of two points is a lower bound on their fingerprints' Hamming distance.

A point is packed into 64 bits with each count in unary. Each bit then represents a boundary between two adjacent
values on one axis and records which side the point is on. The Manhattan distance is the number of boundaries between
two points, a grid is a bitmask of boundaries, and a point's cell is the point ANDed with that mask.

Boundaries are assigned round-robin to ``distance + overlay`` staggered grids. Points within ``distance`` are separated
in at most that many grids, so they share a cell in at least ``overlay`` grids. Using the cell of every combination of
``overlay`` grids as a join key therefore finds every pair without probing adjacent cells.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import comb, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from reviewlake.llm import ragged
from reviewlake.llm.components import (
    CONTRACTED_LINKS,
    LINKS,
    edges_to_batch,
    to_star_edges,
)
from reviewlake.operators.joins import lookup_join
from reviewlake.workspace import checkpoint

BITS = 64

# Target number of unrelated fingerprints per cell. Grids are overlaid until the expected count drops to this.
CELL_MATES = 256

# Beyond this, overlaying another grid increases shuffle volume by a larger factor than it reduces cell size.
MAX_OVERLAY = 6


def find_near_duplicate_edges(
    fingerprints_df: DataFrame,
    distance: int,
    segment_bits: int = 2,
    block_rows: int = 4096,
) -> DataFrame:
    """Return edges (``node``, ``root``) with the same connected components as all pairs within ``distance`` bits.

    ``fingerprints_df`` must have distinct values in the bigint column ``fingerprint``. Tasks emit spanning star graphs
    rather than all pairs. Skewed cells are salted into blocks of about ``block_rows`` points, and each pair of blocks
    is compared in its own group. ``segment_bits`` and ``block_rows`` affect performance only, not the components;
    shorter segments give a tighter bound.
    """
    if not 0 <= distance < BITS or segment_bits not in (2, 4, 8, 16):
        raise ValueError(
            f"distance must be below {BITS}, and segments have 2, 4, 8 or 16 bits"
        )
    points_df = checkpoint(
        fingerprints_df.select(
            "fingerprint", segment_popcounts("fingerprint", segment_bits).alias("point")
        )
    )
    grid_masks = build_grid_masks(
        distance, _choose_overlay(points_df.count(), distance, segment_bits)
    )
    cell_keys = array(
        *(
            expr(f"xxhash64({grid_id}, point & {mask}L)")
            for grid_id, mask in enumerate(grid_masks)
        )
    )
    cells_df = points_df.withColumn("cell", explode(cell_keys))

    block_counts_df = cells_df.groupBy("cell").agg(
        ceil(F.count("*") / block_rows).alias("blocks")
    )
    cells_df = lookup_join(
        cells_df, checkpoint(block_counts_df.filter("blocks > 2")), "cell"
    ).fillna(1, "blocks")
    own_block = pmod(xxhash64("fingerprint"), "blocks")
    other_block = col("other")
    block_pairs_df = cells_df.withColumn(
        "other", explode(sequence(lit(0), col("blocks") - 1))
    )
    block_pairs_df = block_pairs_df.filter(
        (own_block != other_block) | (col("blocks") == 1)
    )
    groups = block_pairs_df.groupBy(
        "cell", least(own_block, other_block), greatest(own_block, other_block)
    )
    members_df = groups.agg(
        collect_list(struct("fingerprint", "point")).alias("members")
    ).select("members")
    return members_df.filter(size("members") > 1).mapInArrow(
        partial(_build_group_edges, distance=distance), LINKS
    )


def segment_popcounts(column_name: str, segment_bits: int) -> Column:
    """Replace each segment of a fingerprint with its popcount, encoded in unary."""
    counts = {
        start: f"bit_count(shiftrightunsigned({column_name}, {start}) & {2**segment_bits - 1})"
        for start in range(0, BITS, segment_bits)
    }
    return expr(
        " | ".join(
            f"shiftleft(shiftleft(1L, {count}) - 1, {start})"
            for start, count in counts.items()
        )
    )


def build_grid_masks(distance: int, overlay: int) -> list[int]:
    """Return a signed 64-bit mask for each combination of ``overlay`` staggered grids."""
    num_grids = distance + overlay
    base_masks = [
        sum(1 << bit for bit in range(offset, BITS, num_grids))
        for offset in range(num_grids)
    ]
    return (
        np.array([sum(masks) for masks in combinations(base_masks, overlay)], np.uint64)
        .view(np.int64)
        .tolist()
    )


def _choose_overlay(num_points: int, distance: int, segment_bits: int) -> int:
    popcount_cdf = (
        np.cumsum([comb(segment_bits, count) for count in range(segment_bits)])
        / 2**segment_bits
    )
    collision_probability = prod(p**2 + (1 - p) ** 2 for p in popcount_cdf) ** (
        BITS / segment_bits
    )
    for overlay in range(1, MAX_OVERLAY):
        if (
            num_points * collision_probability ** (overlay / (distance + overlay))
            <= CELL_MATES
        ):
            return overlay
    return MAX_OVERLAY


def _build_group_edges(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edge_chunks = [np.empty((2, 0), np.int64)]
        num_pending = 0
        for pairs in _find_near_pairs(batch["members"], distance):
            edge_chunks.append(pairs)
            num_pending += pairs.shape[1]
            if num_pending >= CONTRACTED_LINKS:
                edge_chunks = [to_star_edges(np.hstack(edge_chunks))]
                num_pending = 0
        yield edges_to_batch(to_star_edges(np.hstack(edge_chunks)))


def _find_near_pairs(groups: pa.ListArray, distance: int) -> Iterator[np.ndarray]:
    """Yield pairs in each group, one stride at a time, filtered by Manhattan distance and then Hamming distance."""
    fingerprints, points = (field.to_numpy() for field in groups.flatten().flatten())
    sizes = groups.value_lengths().to_numpy()
    num_successors = (
        np.repeat(sizes, sizes)
        - 1
        - ragged.local_indices(ragged.sizes_to_offsets(sizes))
    )
    order = np.argsort(-num_successors, kind="stable")
    sorted_points = points[order]
    for stride, num_exhausted in enumerate(
        np.cumsum(np.bincount(num_successors))[:-1], start=1
    ):
        left = order[:-num_exhausted]
        left = left[
            _hamming_distance(sorted_points[:-num_exhausted], points[stride:][left])
            <= distance
        ]
        pairs = np.stack([fingerprints[left], fingerprints[left + stride]])
        yield pairs[:, _hamming_distance(*pairs) <= distance]


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))
