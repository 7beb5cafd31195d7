"""Distributed bootstrap confidence intervals for the mean, for groups of any size."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    ceil,
    col,
    collect_list,
    expr,
    greatest,
    least,
    lit,
    percentile,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from reviewlake.functions.hashing import SEED
from reviewlake.operators.joins import lookup_join
from reviewlake.workspace import checkpoint

NUM_RESAMPLES = 1_000
PERCENTILES = (0.025, 0.975)

# Approximate number of a group's distinct values that a task resamples at a time.
VALUES_PER_BLOCK = 20_000


def bootstrap_mean(
    df: DataFrame,
    group_col: str,
    value_col: str,
    values_per_block: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Return the ``size``, ``mean`` and 95% confidence interval (``ci_low``, ``ci_high``) of each group's non-null values.

    Values are pre-aggregated into counts and hash-partitioned into blocks, so no task has to hold a whole group.
    Each resample uses one multinomial to allocate draws across blocks and another within each block. This is exactly
    equivalent to sampling with replacement from the whole group.
    """

    @arrow_udf("array<double>")
    def resampled_sums_udf(
        blocks: pa.Array,
        block_indices: pa.Array,
        block_sizes: pa.Array,
        seeds: pa.Array,
    ) -> pa.Array:
        block_args = zip(
            blocks,
            block_indices.to_pylist(),
            block_sizes.to_pylist(),
            seeds.to_pylist(),
        )
        return pa.array(
            [_resampled_sums(block.values, *args) for block, *args in block_args],
            pa.list_(pa.float64()),
        )

    value_counts = checkpoint(
        df.dropna(subset=value_col)
        .groupBy(group_col, col(value_col).cast("double").alias("value"))
        .count()
    )
    group_stats = value_counts.groupBy(group_col).agg(
        F.sum("count").alias("size"),
        expr("sum(value * count) / sum(count)").alias("mean"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
        ceil(F.count("*") / values_per_block).alias("blocks"),
    )
    counts_with_stats = lookup_join(
        value_counts,
        group_stats.select(group_col, "size", "blocks"),
        group_col,
        "inner",
    )
    blocks = counts_with_stats.groupBy(
        group_col, "size", pmod(xxhash64("value"), "blocks").alias("block")
    ).agg(
        sort_array(collect_list(struct("value", "count"))).alias("values"),
        F.sum("count").alias("count"),
    )
    block_sizes = blocks.groupBy(group_col).agg(
        sort_array(collect_list(struct("block", "count"))).alias("sizes")
    )
    block_index = array_position("sizes.block", col("block")) - 1
    block_sums = resampled_sums_udf(
        "values", block_index, "sizes.count", xxhash64(group_col, lit(SEED))
    )
    intervals = (
        blocks.join(block_sizes, group_col)
        .repartition(group_col, "block")
        .select(group_col, "size", posexplode(block_sums).alias("resample", "sum"))
        .groupBy(group_col, "size", "resample")
        .agg((F.sum("sum") / col("size")).alias("resampled_mean"))
        .groupBy(group_col)
        .agg(percentile("resampled_mean", PERCENTILES).alias("bounds"))
    )
    ci_low, ci_high = (
        least(greatest(col("bounds")[i], "least"), "greatest") for i in (0, 1)
    )
    return group_stats.join(intervals, group_col).select(
        group_col, "size", "mean", ci_low.alias("ci_low"), ci_high.alias("ci_high")
    )


def _resampled_sums(
    block: pa.StructArray, block_index: int, block_sizes: list[int], seed: int
) -> list[float]:
    """Return the block's sum for each resample. A group's blocks share a seed, so they agree on the draw allocation."""
    values, counts = (field.to_numpy() for field in block.flatten())
    group_rng, block_rng = (
        np.random.default_rng([seed % 2**64, stream]) for stream in (0, block_index + 1)
    )
    draw_counts = group_rng.multinomial(
        sum(block_sizes), np.divide(block_sizes, sum(block_sizes)), NUM_RESAMPLES
    )[:, block_index]
    probabilities = counts / counts.sum()
    return [
        (block_rng.multinomial(count, probabilities) * values).sum()
        for count in draw_counts
    ]
