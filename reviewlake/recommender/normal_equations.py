"""Solve the ALS normal equations for each id's factor vector, holding the other side's factors fixed.

An id's equations are a sum over its ratings. They are accumulated batch by batch, so no task holds all of an id's
ratings in memory. A hot id is salted across many tasks, whose partial sums are then merged and solved.

Several models can be fitted in one pass. Their vectors, and likewise their equations, are concatenated in one array.
"""

from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from reviewlake.functions.vectors import from_matrix, slices, to_matrix, vector_sum
from reviewlake.workspace import checkpoint

# Minimum penalty as a fraction of the Gram matrix trace. With extreme ratings it would otherwise be lost to rounding.
_MIN_RELATIVE_PENALTY = 1e-13


class RidgeConfig(NamedTuple):
    """Ridge settings for vectors of size ``rank``. The L2 penalty is ``per_rating * rating count + per_id``."""

    rank: int
    per_rating: float
    per_id: float = 0.0

    @property
    def width(self) -> int:
        """The number of values in one id's flattened normal equations."""
        return self.rank * (self.rank + 1)

    def solve(self, equations: np.ndarray, rating_counts: np.ndarray) -> np.ndarray:
        gram, rhs = np.split(
            equations.reshape(-1, self.rank, self.rank + 1), [self.rank], axis=2
        )
        penalty = np.maximum(
            self.per_rating * rating_counts + self.per_id,
            _MIN_RELATIVE_PENALTY * np.einsum("ijj->i", gram),
        )
        return np.linalg.solve(gram + penalty[:, None, None] * np.eye(self.rank), rhs)[
            ..., 0
        ]


def solve_factors(
    observations: DataFrame,
    keys: Sequence[str],
    ridge_configs: Sequence[RidgeConfig],
    has_salted_keys: bool,
) -> DataFrame:
    """Return each id's ``keys``, ``salts``, ``train_rows`` count and solved ``features`` in double precision.

    ``observations`` must have the ``keys``, ``salts``, a ``rating`` and the other side's ``features``. An id's rows
    must be contiguous within each of at most ``salts`` partitions. ``has_salted_keys`` indicates whether any id has
    more than one salt.
    """

    def solve_models(equations: np.ndarray, rating_counts: np.ndarray) -> pa.Array:
        equations_by_model = _split_by_widths(
            equations, [config.width for config in ridge_configs]
        )
        return from_matrix(
            np.hstack(
                [
                    config.solve(model_equations, rating_counts)
                    for config, model_equations in zip(
                        ridge_configs, equations_by_model
                    )
                ]
            )
        )

    def solve_or_emit_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for ids, sums in _sum_equations_by_id(batches, keys, ridge_configs):
            ids = ids.append_column("train_rows", pa.array(sums[:, 0].astype(np.int64)))
            is_unsalted = ids["salts"].to_numpy() == 1
            yield ids.filter(is_unsalted).append_column(
                "features", solve_models(sums[is_unsalted, 1:], sums[is_unsalted, 0])
            )
            yield ids.filter(~is_unsalted).append_column(
                "features", from_matrix(sums[~is_unsalted, 1:])
            )

    @arrow_udf("array<double>")
    def solve_udf(equations: pa.Array, rating_counts: pa.Array) -> pa.Array:
        return solve_models(to_matrix(equations), rating_counts.to_numpy())

    schema = f"{observations.select(*keys, 'salts').schema.toDDL()}, train_rows bigint, features array<double>"
    partition_results_df = checkpoint(
        observations.mapInArrow(solve_or_emit_partial_sums, schema)
    )
    if not has_salted_keys:
        return partition_results_df
    partial_sums = partition_results_df.filter("salts > 1").groupBy(*keys, "salts")
    merged_sums_df = partial_sums.agg(
        F.sum("train_rows").alias("train_rows"),
        vector_sum("features").alias("features"),
    )
    salted_factors_df = checkpoint(
        merged_sums_df.withColumn("features", solve_udf("features", "train_rows"))
    )
    return partition_results_df.filter("salts = 1").union(salted_factors_df)


def _sum_equations_by_id(
    batches: Iterator[pa.RecordBatch],
    keys: Sequence[str],
    ridge_configs: Sequence[RidgeConfig],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield ids with their row counts and summed equations.

    The last id of each batch is buffered, because its rows may continue in the next batch.
    """
    pending = None
    for batch in chain.from_iterable(map(slices, batches)):
        key_changed = np.any(
            [np.asarray(pc.not_equal(batch[key][1:], batch[key][:-1])) for key in keys],
            axis=0,
        )
        run_starts = np.flatnonzero(np.append(True, key_changed))
        ids = batch.select([*keys, "salts"]).take(run_starts)
        sums = _sum_equations_by_run(batch, run_starts, ridge_configs)
        if pending and pending[0].equals(ids[:1]):
            sums[:1] += pending[1]
        elif pending:
            ids = pa.concat_batches([pending[0], ids])
            sums = np.vstack([pending[1], sums])
        yield ids[:-1], sums[:-1]
        pending = ids[-1:], sums[-1:]
    if pending:
        yield pending


def _sum_equations_by_run(
    batch: pa.RecordBatch, run_starts: np.ndarray, ridge_configs: Sequence[RidgeConfig]
) -> np.ndarray:
    """Return the length and summed equations of each run of rows. Runs of equal length share a batched matmul."""
    features = to_matrix(batch["features"])
    ratings = np.asarray(batch["rating"])
    run_lengths = np.diff(run_starts, append=len(batch))
    sums = np.empty(
        (len(run_starts), 1 + sum(config.width for config in ridge_configs))
    )
    for length in np.unique(run_lengths):
        run_mask = run_lengths == length
        row_indices = run_starts[run_mask, None] + np.arange(length)
        features_by_model = _split_by_widths(
            features[row_indices], [config.rank for config in ridge_configs]
        )
        equations_by_model = (
            model_features.swapaxes(1, 2)
            @ np.dstack([model_features, ratings[row_indices]])
            for model_features in features_by_model
        )
        sums[run_mask] = np.column_stack(
            [
                run_lengths[run_mask],
                *(
                    equations.reshape(len(row_indices), -1)
                    for equations in equations_by_model
                ),
            ]
        )
    return sums


def _split_by_widths(values: np.ndarray, widths: Sequence[int]) -> list[np.ndarray]:
    return np.split(values, np.cumsum(widths)[:-1], axis=-1)
