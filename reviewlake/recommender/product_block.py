"""Exact top-k inner product search over the in-memory products of a single task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reviewlake.functions.vectors import to_matrix

PICK_SCHEMA = "product_category string, customer_id bigint, place int, product_id string, score double"

# Relative tolerance on score bounds, so that floating-point error never prunes a true top-k product.
SLACK = 1e-9

# Scores are computed for at most this many customers and products at a time: 4 MB.
_CUSTOMER_TILE, _PRODUCT_TILE = 256, 2048

# Initialising the score thresholds requires sorting the first tile's scores, so tiles start small.
_FIRST_PRODUCT_TILE = 128


class _SearchState(NamedTuple):
    """Per-customer query vectors, score thresholds, search depths (``k`` plus the seen count) and seen pairs."""

    vectors: np.ndarray
    floors: np.ndarray
    depths: np.ndarray
    seen_pairs: np.ndarray


class ProductBlock:
    """Products stored in id order and searched by descending norm until no remaining one can reach the top k."""

    def __init__(self, products: pa.Table):
        products = products.sort_by("product_id")
        self._ids = products["product_id"].combine_chunks()
        self._vectors = to_matrix(products["features"])
        self._lengths = np.linalg.norm(self._vectors, axis=1)
        self._longest_first = np.argsort(-self._lengths, kind="stable")
        run_ids = np.cumsum(
            np.diff(self._vectors[self._longest_first], axis=0, prepend=np.inf).any(
                axis=1
            )
        )
        self._equals_before = positions_in_runs(run_ids)

    def best(self, customers: pa.Table, k: int) -> pa.Table:
        """Return each customer's top ``k`` products in ``PICK_SCHEMA``, breaking ties by product id.

        Products in a customer's ``seen`` list are excluded. Products scoring below their ``floor`` may be pruned.
        """
        seen = customers["seen"].combine_chunks()
        seen_rows = np.asarray(seen.value_parent_indices())
        state = _SearchState(
            vectors=to_matrix(customers["features"]),
            floors=customers["floor"].fill_null(-np.inf).to_numpy().copy(),
            depths=k + np.bincount(seen_rows, minlength=len(customers)),
            seen_pairs=np.sort(
                self._pairs(
                    seen_rows, np.asarray(pc.index_in(seen.flatten(), self._ids))
                )
            ),
        )

        # Duplicate product vectors always tie, as do all products for a zero customer vector, so only the lowest ids qualify.
        is_nonzero = state.vectors.any(axis=1)
        max_depth = state.depths.max()
        search_groups = (
            (
                np.flatnonzero(is_nonzero),
                self._longest_first[self._equals_before < max_depth],
            ),
            (np.flatnonzero(~is_nonzero), np.arange(min(max_depth, len(self._ids)))),
        )
        results = [
            self._search(state, rows, candidates, k)
            for group_rows, candidates in search_groups
            for rows in _iter_tiles(group_rows, _CUSTOMER_TILE, _CUSTOMER_TILE)
        ]
        rows, positions, products, scores = map(np.concatenate, zip(*results))
        return build_picks_table(
            customers, rows, positions, self._ids.take(products), scores
        )

    def _search(
        self,
        state: _SearchState,
        active_rows: np.ndarray,
        candidates: np.ndarray,
        k: int,
    ) -> tuple:
        """Return the customer rows, list positions, product indices and scores of the top ``k`` candidates.

        Scores are summed term by term, so that identical vectors tie exactly.
        """
        rows = positions = products = np.empty(0, np.int64)
        scores = np.empty(0)
        for tile in _iter_tiles(candidates, _FIRST_PRODUCT_TILE, _PRODUCT_TILE):
            upper_bounds = (
                np.linalg.norm(state.vectors[active_rows], axis=1)
                * self._lengths[tile[0]]
            )
            can_improve = upper_bounds * (1 + SLACK) >= state.floors[active_rows]
            if not can_improve.any():
                break
            active_rows = active_rows[can_improve]
            new_rows, new_products = self._contenders(
                state, active_rows, tile, SLACK * upper_bounds[can_improve]
            )
            new_scores = sum(state.vectors[new_rows].T * self._vectors[new_products].T)

            rows = np.r_[rows, new_rows]
            products = np.r_[products, new_products]
            scores = np.r_[scores, new_scores]
            order = np.lexsort((products, -scores, rows))
            positions = positions_in_runs(rows[order])
            order = order[positions < k]
            positions = positions[positions < k]
            rows = rows[order]
            products = products[order]
            scores = scores[order]
            state.floors[rows[positions == k - 1]] = scores[positions == k - 1]
        return rows, positions, products, scores

    def _contenders(
        self,
        state: _SearchState,
        rows: np.ndarray,
        tile: np.ndarray,
        tolerance: np.ndarray,
    ) -> tuple:
        """Return the customer rows and unseen products in a tile that may reach the top k, using a fast matmul."""
        approx_scores = state.vectors[rows] @ self._vectors[tile].T
        thresholds = state.floors[rows]
        unset_idx = np.flatnonzero(np.isneginf(thresholds))
        thresholds[unset_idx] = np.sort(approx_scores[unset_idx])[
            np.arange(len(unset_idx)),
            -np.minimum(state.depths[rows[unset_idx]], len(tile)),
        ]
        row_idx, col_idx = np.divmod(
            np.flatnonzero(approx_scores >= (thresholds - tolerance)[:, None]),
            len(tile),
        )
        pair_keys = self._pairs(rows[row_idx], tile[col_idx])
        is_unseen = np.searchsorted(state.seen_pairs, pair_keys) == np.searchsorted(
            state.seen_pairs, pair_keys, "right"
        )
        return rows[row_idx[is_unseen]], tile[col_idx[is_unseen]]

    def _pairs(self, rows: np.ndarray, products: np.ndarray) -> np.ndarray:
        return rows * len(self._ids) + products


def build_picks_table(
    customers: pa.Table,
    rows: np.ndarray,
    positions: np.ndarray,
    product_ids: pa.Array,
    scores: np.ndarray,
) -> pa.Table:
    """Build a ``PICK_SCHEMA`` table from customer row indices and zero-based list positions."""
    table = customers.select(["product_category", "customer_id"]).take(rows)
    table = table.append_column("place", pa.array(positions + 1, pa.int32()))
    return table.append_column("product_id", product_ids).append_column(
        "score", pa.array(scores)
    )


def _iter_tiles(indices: np.ndarray, size: int, max_size: int) -> Iterator[np.ndarray]:
    while len(indices):
        yield indices[:size]
        indices = indices[size:]
        size = min(4 * size, max_size)


def positions_in_runs(sorted_values: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)
