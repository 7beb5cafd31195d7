"""Reproducible sampling and train/test splits that do not collect data to the driver."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    lit,
    rand,
    try_element_at,
    try_mod,
    when,
)

from reviewlake.functions.hashing import SEED, seeded_hash
from reviewlake.operators.joins import lookup_join
from reviewlake.operators.numbering import add_row_numbers
from reviewlake.workspace import checkpoint


def sample_with_replacement(
    df: DataFrame, column: str, sample_size: int, seed: int = SEED
) -> DataFrame:
    """Sample uniformly with replacement from the distinct values of ``column``, regardless of their frequency.

    Returns one row per draw: ``draw_no``, the value's sorted ``position``, the value and the ``population`` size.
    """
    numbered_values = add_row_numbers(
        df.select(column).distinct(), [column], "position"
    )
    sampled_positions = df.sparkSession.range(sample_size, numPartitions=1).select(
        col("id").cast("int").alias("draw_no"),
        try_mod(seeded_hash(col("id"), seed), lit(numbered_values.size)).alias(
            "position"
        ),
    )
    sampled_df = numbered_values.rows.join(sampled_positions, "position")
    return sampled_df.select(
        "draw_no",
        "position",
        column,
        lit(numbered_values.size).cast("bigint").alias("population"),
    )


def stratified_holdout(
    df: DataFrame,
    stratum_col: str,
    fractions: Mapping[str, float],
    key_col: str,
    seed: int = SEED,
) -> DataFrame:
    """Add ``side``: 'test' for rows sampled at their stratum's fraction, 'train' for keys with no sampled row.

    Other rows that share a key with a test row are 'excluded' to prevent data leakage. Strata missing from
    ``fractions`` are never sampled. The sample is checkpointed so that both of its uses see the same rows.
    """
    fraction_map = create_map(
        *(lit(item) for pair in fractions.items() for item in pair)
    )
    flagged_df = checkpoint(
        df.withColumn("_drawn", rand(seed) < try_element_at(fraction_map, stratum_col))
    )
    holdout_keys = checkpoint(
        flagged_df.filter("_drawn")
        .select(key_col, lit(True).alias("_held_out"))
        .distinct()
    )
    split = (
        when(col("_drawn"), "test")
        .when(col("_held_out"), "excluded")
        .otherwise("train")
    )
    return lookup_join(flagged_df, holdout_keys, key_col).select(
        *df.columns, split.alias("side")
    )


def select_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows of the 'train' or 'test' split."""
    return df.filter(col("side") == split)
