"""A balanced kd-tree stored in flat arrays, with vectorised queries."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class KdTree(NamedTuple):
    """Node ``n`` routes a point to child ``2n + 1`` if it is below ``cuts[n]`` on ``axes[n]``, else to ``2n + 2``."""

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, depth: int) -> tuple[KdTree, list[np.ndarray]]:
        """Build a tree of the given ``depth`` by median splits along the axis of highest variance.

        Requires at least ``2 ** depth`` points. Returns the tree and the row indices in each leaf.
        """
        axes = []
        cuts = []
        leaves = [np.arange(len(points))]
        for _ in range(depth):
            children = []
            for indices in leaves:
                axis = points[indices].var(axis=0).argmax()
                middle = len(indices) // 2
                sorted_indices = indices[
                    np.argsort(points[indices, axis], kind="stable")
                ]
                axes.append(axis)
                cuts.append(points[sorted_indices[middle], axis])
                children += [sorted_indices[:middle], sorted_indices[middle:]]
            leaves = children
        return cls(np.array(axes, np.int64), np.array(cuts)), leaves

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(points), np.int64)
        for _ in range(len(self.axes).bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (points[np.arange(len(points)), self.axes[nodes]] >= self.cuts[nodes])
            )
        return nodes - len(self.axes)

    def leaves_within(
        self, points: np.ndarray, squared_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point index, leaf index) pairs for the leaves within each point's radius, pruning other branches."""
        point_indices = np.arange(len(points))
        nodes = np.zeros(len(points), np.int64)
        offsets = np.zeros_like(points)
        for _ in range(len(self.axes).bit_length()):
            split_offset = points[point_indices, self.axes[nodes]] - self.cuts[nodes]
            far_offsets = offsets.copy()
            far_offsets[np.arange(len(nodes)), self.axes[nodes]] = split_offset
            in_range = (
                np.square(far_offsets).sum(axis=1) <= squared_radii[point_indices]
            )
            near = 2 * nodes + 1 + (split_offset >= 0)
            far = 2 * nodes + 1 + (split_offset < 0)
            point_indices = np.append(point_indices, point_indices[in_range])
            nodes = np.append(near, far[in_range])
            offsets = np.vstack([offsets, far_offsets[in_range]])
        return point_indices, nodes - len(self.axes)
