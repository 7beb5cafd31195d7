"""Approximate top-k search: cluster the products and probe only the highest-ranked clusters for each customer."""

import math

import numpy as np
import pyarrow as pa

from reviewlake.functions.hashing import SEED
from reviewlake.functions.vectors import to_matrix
from reviewlake.recommender.product_block import build_picks_table, positions_in_runs

_KMEANS_ITERATIONS = 8
_SAMPLES_PER_CLUSTER = 32
_CHUNK_ROWS = 2048

# A cluster's maximum score is estimated as its centroid's score plus this many standard deviations.
_OPTIMISM = 2.0


class ClusteredBlock:
    """An index of products sorted by id, with their ``cluster`` and the ``budget`` of products scored per customer."""

    def __init__(self, products: pa.Table):
        self._ids = products["product_id"].combine_chunks()
        self._vectors = to_matrix(products["features"])
        self._budget = products["budget"][0].as_py()
        cluster_ids = products["cluster"].to_numpy()
        self._sizes = np.bincount(cluster_ids)
        self._members = np.split(
            np.argsort(cluster_ids, kind="stable"), np.cumsum(self._sizes)[:-1]
        )
        self._centres = np.array(
            [self._vectors[members].mean(axis=0) for members in self._members]
        )
        self._variances = np.array(
            [self._vectors[members].var(axis=0) for members in self._members]
        )

    def products_ahead(self, customer_vectors: np.ndarray) -> np.ndarray:
        """For each customer and cluster, count the products in clusters with a higher estimated maximum score."""
        estimated_max = customer_vectors @ self._centres.T + _OPTIMISM * np.sqrt(
            np.square(customer_vectors) @ self._variances.T
        )
        order = np.argsort(-estimated_max, axis=1)
        offsets = np.empty_like(order)
        np.put_along_axis(
            offsets,
            order,
            np.cumsum(self._sizes[order], axis=1) - self._sizes[order],
            axis=1,
        )
        return offsets

    def best(self, customers: pa.Table, k: int) -> pa.Table:
        """Return each customer's top ``k`` among the products scored, with exact scores and ties broken by id."""
        starts = range(0, len(customers), _CHUNK_ROWS)
        return pa.concat_tables(
            self._best(customers.slice(start, _CHUNK_ROWS), k) for start in starts
        )

    def _best(self, customers: pa.Table, k: int) -> pa.Table:
        """Return the top ``k`` products for one chunk of customers.

        The first ``k`` products are always candidates, so every customer gets ``k`` results regardless of the budget.
        """
        vectors = to_matrix(customers["features"])
        k = min(k, len(self._ids))
        probe_mask = (self.products_ahead(vectors) < self._budget) & vectors.any(
            axis=1, keepdims=True
        )
        top_scores = _scores(vectors, self._vectors[:k])
        candidates = [
            (*np.indices(top_scores.shape).reshape(2, -1), top_scores.flatten())
        ]
        for members, customer_mask in zip(self._members, probe_mask.T):
            customer_idx = np.flatnonzero(customer_mask)
            product_idx = members[members >= k]
            scores = _scores(vectors[customer_idx], self._vectors[product_idx])
            top_scores[customer_idx] = np.partition(
                np.hstack([top_scores[customer_idx], scores]), -k
            )[:, -k:]
            row, column = np.nonzero(scores >= top_scores[customer_idx, :1])
            candidates.append(
                (customer_idx[row], product_idx[column], scores[row, column])
            )
        customer_idx, product_idx, scores = map(np.concatenate, zip(*candidates))
        order = np.flatnonzero(scores >= top_scores.min(axis=1)[customer_idx])
        order = order[
            np.lexsort((product_idx[order], -scores[order], customer_idx[order]))
        ]
        ranks = positions_in_runs(customer_idx[order])
        order, ranks = order[ranks < k], ranks[ranks < k]
        return build_picks_table(
            customers,
            customer_idx[order],
            ranks,
            self._ids.take(product_idx[order]),
            scores[order],
        )


def cluster_products(
    products: pa.Table, customer_sample: np.ndarray, k: int, recall: float
) -> pa.Table:
    """Add ``cluster`` and the smallest ``budget`` that achieves ``recall`` of the exact top ``k`` on a sample.

    ``customer_sample`` holds customer vectors. Smaller samples get a higher recall target to allow for sampling error.
    """
    products = products.sort_by("product_id")
    vectors, customer_sample = (
        to_matrix(products["features"]),
        customer_sample[customer_sample.any(axis=1)],
    )
    cluster_ids = _fit_predict_kmeans(vectors, math.isqrt(4 * len(vectors)))

    def with_budget(budget: int) -> pa.Table:
        clustered = products.append_column("cluster", pa.array(cluster_ids, pa.int32()))
        return clustered.append_column(
            "budget", pa.repeat(pa.scalar(budget, pa.int32()), len(products))
        )

    if not len(customer_sample):
        return with_budget(len(products))
    exact_top_k = np.array(
        [
            np.argpartition(-(vectors @ customer), min(k, len(vectors) - 1))[:k].copy()
            for customer in customer_sample
        ]
    )
    offsets = np.take_along_axis(
        ClusteredBlock(with_budget(0)).products_ahead(customer_sample),
        cluster_ids[exact_top_k],
        axis=1,
    )
    target_recall = min(
        1.0, recall + 2 * math.sqrt(recall * (1 - recall) / len(customer_sample))
    )
    return with_budget(int(np.quantile(offsets, target_recall, method="higher")) + 1)


def _fit_predict_kmeans(vectors: np.ndarray, num_clusters: int) -> np.ndarray:
    """Fit k-means on a sample and return each vector's cluster id, numbered consecutively."""

    def assign_clusters(points: np.ndarray) -> np.ndarray:
        chunks = np.array_split(points, 1 + len(points) // _CHUNK_ROWS)
        half_sq_norms = np.square(centroids).sum(axis=1) / 2
        return np.concatenate(
            [(chunk @ centroids.T - half_sq_norms).argmax(axis=1) for chunk in chunks]
        )

    sample = vectors[
        np.random.default_rng(SEED).permutation(len(vectors))[
            : _SAMPLES_PER_CLUSTER * num_clusters
        ]
    ]
    centroids = sample[:num_clusters]
    for _ in range(_KMEANS_ITERATIONS):
        _, assignments, sizes = np.unique(
            assign_clusters(sample), return_inverse=True, return_counts=True
        )
        centroids = (
            np.column_stack([np.bincount(assignments, values) for values in sample.T])
            / sizes[:, None]
        )
    return np.unique(assign_clusters(vectors), return_inverse=True)[1]


def _scores(customers: np.ndarray, products: np.ndarray) -> np.ndarray:
    """Compute pairwise dot products. Unlike matmul, einsum rounds consistently, so identical vectors tie exactly."""
    return np.einsum("cr,pr->cp", customers, products)
