"""Shared two-phase top-k vector search over bounded blocks of queries and rows.

Each query first searches its home block. Its k-th best cost there is an upper bound for the other blocks, so they can
prune from the start and return very few candidates. Only counts are collected, and broadcasts are limited to those.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    concat,
    count,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from reviewlake.functions.vectors import to_matrix
from reviewlake.operators.joins import lookup_join
from reviewlake.workspace import checkpoint

# Approximate number of rows and queries per task. Each side is replicated once per block of the other, so similar
# block sizes minimise the shuffle.
BLOCK_ROWS = 16_384
BLOCK_QUERIES = 8_192

# Number of queries per search batch within a task.
QUERIES_AT_ONCE = 512

# Number of vector components gathered per batch for exact scoring.
VALUES_AT_ONCE = 250_000


class TopKCandidates:
    """Tracks each query's ``k`` lowest-cost ids, excluding its own, and the cost threshold for new candidates."""

    def __init__(
        self, query_ids: np.ndarray, limits: np.ndarray, k: int, cost_type: np.dtype
    ):
        self.query_ids = query_ids
        self.limits = limits.copy()
        self.k = k
        self._entries = (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0, cost_type),
        )

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, costs: np.ndarray
    ) -> None:
        """Merge candidate ``ids`` into the top k of the queries at ``query_indices``. Ties go to the smaller id."""
        eligible = (costs <= self.limits[query_indices]) & (
            ids != self.query_ids[query_indices]
        )
        if not eligible.any():
            return
        new_entries = (query_indices[eligible], ids[eligible], costs[eligible])
        query_indices, ids, costs = map(
            np.concatenate, zip(self._entries, new_entries, strict=True)
        )
        order = np.lexsort((costs, ids, query_indices))
        order = order[
            np.append(
                True, (np.diff(query_indices[order]) != 0) | (np.diff(ids[order]) != 0)
            )
        ]
        order = order[np.lexsort((costs[order], query_indices[order]))]
        ranks = np.arange(len(order)) - np.searchsorted(
            query_indices[order], query_indices[order]
        )
        kth_best = order[ranks == self.k - 1]
        self.limits[query_indices[kth_best]] = costs[kth_best]
        self._entries = tuple(
            column[order[ranks < self.k]] for column in (query_indices, ids, costs)
        )

    def table(self) -> pa.Table:
        query_indices, ids, costs = self._entries
        return pa.table(
            {"query_id": self.query_ids[query_indices], "vec_id": ids, "cost": costs}
        )


# Updates the top-k candidates, given the query vectors and a block's ids and vectors.
BlockSearch = Callable[[TopKCandidates, np.ndarray, np.ndarray, np.ndarray], None]


def filter_valid_vectors(rows: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` from the rows with a non-null id and only finite vector components."""
    all_finite = forall(
        "embedding", lambda value: F.abs(value.cast("double")) < float("inf")
    )
    return rows.filter(col("vec_id").isNotNull() & all_finite).select(
        col("vec_id").cast("bigint"), "embedding"
    )


def pad_embedding(width: int) -> Column:
    """Right-pad ``embedding`` with zeros to ``width``."""
    zeros = array_repeat(lit(0).cast("tinyint"), width - size("embedding"))
    return concat("embedding", zeros).alias("embedding")


def deduplicate_queries(queries: DataFrame) -> DataFrame:
    """Keep one vector per id, choosing the lexicographically smallest."""
    return queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def two_phase_top_k(
    rows: DataFrame,
    queries: DataFrame,
    expand_probes: Callable[[DataFrame], DataFrame],
    search: BlockSearch,
    k: int,
) -> DataFrame:
    """Return each query's ``k`` lowest-cost rows as ``query_id``, ``rank``, ``vec_id`` and ``cost``.

    ``rows`` and ``queries`` have ``vec_id``, ``embedding`` and ``block``, which for a query is its home block.
    ``expand_probes`` receives the queries with their cost ``limit`` and with ``block`` renamed to ``home``, and
    returns one row per query and ``block`` to probe.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = checkpoint(queries)
    home_results = checkpoint(
        _search_blocks(rows, queries.withColumn("limit", lit(float("inf"))), search, k)
    )
    limit = when(count("*") == k, F.max("cost").cast("double")).alias("limit")
    limits = home_results.groupBy(col("query_id").alias("vec_id")).agg(limit)
    with_limits = (
        queries.withColumnRenamed("block", "home")
        .join(limits, "vec_id", "left")
        .fillna(float("inf"), "limit")
    )
    candidates = home_results.unionByName(
        _search_blocks(
            rows,
            expand_probes(checkpoint(with_limits)).filter("block != home"),
            search,
            k,
        )
    )

    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.min("cost").alias("cost")
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("cost", "vec_id"))
    return deduplicated.select("query_id", rank.alias("rank"), "vec_id", "cost").filter(
        col("rank") <= k
    )


def _search_blocks(
    rows: DataFrame, probes: DataFrame, search: BlockSearch, k: int
) -> DataFrame:
    """Search each block for the queries that probe it. Hot blocks are salted to bound the queries per task."""
    cost_type = rows.schema["embedding"].dataType.elementType.simpleString()

    def search_block(block_queries: pa.Table, block: pa.Table) -> pa.Table:
        block = block.sort_by("vec_id")
        queries = to_matrix(block_queries["embedding"], None)
        vectors = to_matrix(block["embedding"], None)
        query_ids = block_queries["vec_id"].to_numpy()
        limits = block_queries["limit"].to_numpy()
        results = []
        for batch in np.split(
            np.arange(len(queries)),
            range(QUERIES_AT_ONCE, len(queries), QUERIES_AT_ONCE),
        ):
            candidates = TopKCandidates(
                query_ids[batch], limits[batch], k, vectors.dtype
            )
            if len(batch) and len(vectors):
                search(candidates, queries[batch], block["vec_id"].to_numpy(), vectors)
            results.append(candidates.table())
        return pa.concat_tables(results)

    salt_counts = checkpoint(
        probes.groupBy("block").agg(ceil(count("*") / BLOCK_QUERIES).alias("copies"))
    )

    def group_by_salted_block(
        df: DataFrame, salt: Column, *extra_columns: str
    ) -> GroupedData:
        salted = lookup_join(df, salt_counts, "block", "inner").withColumn("copy", salt)
        aliased_columns = [
            col(name).alias(name)
            for name in ("copy", "vec_id", "embedding", *extra_columns)
        ]
        return salted.select(
            col("block").cast("bigint").alias("block"), *aliased_columns
        ).groupBy("block", "copy")

    query_groups = group_by_salted_block(
        probes, pmod(xxhash64("block", "vec_id"), "copies"), "limit"
    )
    row_groups = group_by_salted_block(
        rows, explode(sequence(lit(0), col("copies") - 1))
    )
    return query_groups.cogroup(row_groups).applyInArrow(
        search_block, f"query_id bigint, vec_id bigint, cost {cost_type}"
    )
