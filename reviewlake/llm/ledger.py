"""Helpers for sorting and grouping a narrow metadata table (the ledger) instead of shuffling wide text rows."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnull,
    lit,
    spark_partition_id,
    split,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from reviewlake.llm import ragged
from reviewlake.operators.joins import fits_broadcast
from reviewlake.workspace import checkpoint

ROW_KEY = ("key_high", "key_low")


class PrefixSumResult(NamedTuple):
    rows: DataFrame
    total: int


def row_key(*columns: str) -> list[Column]:
    """Return the ``ROW_KEY`` columns: a null-safe 128-bit hash of ``columns``."""
    hash_inputs = [part for name in columns for part in (col(name), isnull(name))]
    return [
        xxhash64(lit(key_name), *hash_inputs).alias(key_name) for key_name in ROW_KEY
    ]


def join_by_row_key(df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Inner join ``df`` to ``ledger`` on ``ROW_KEY``, keeping one row per ledger entry.

    ``df`` is evaluated once and shuffled at most once. If the ledger's ``copies`` column shows duplicates, each task
    deduplicates its own rows first. Otherwise ``df`` is never sorted, and is not shuffled either if the ledger is
    small enough to broadcast. The ledger is read several times, so it should be checkpointed.
    """
    keys = list(ROW_KEY)
    has_duplicates = not ledger.filter("copies > 1").isEmpty()
    if not fits_broadcast(ledger):
        return (df.dropDuplicates(keys) if has_duplicates else df).join(
            ledger.hint("shuffle_hash"), keys
        )
    matched = df.join(broadcast(ledger), keys)
    return matched.dropDuplicates(keys) if has_duplicates else matched


def array_literal(values: np.ndarray) -> Column:
    """Build a bigint array literal. It is sent as one string because ``F.lit`` makes a JVM call per element."""
    return split(lit(",".join(map(str, values.tolist()))), ",").cast("array<bigint>")


def add_prefix_sum(
    ledger: DataFrame,
    order_by: Sequence[Column | str],
    value_column: str,
    output_column: str,
) -> PrefixSumResult:
    """Add ``output_column``, the exclusive prefix sum of ``value_column`` ordered by ``order_by``.

    Rows are range-partitioned and summed within each partition. One total per partition is collected to compute the
    partition offsets. Sorting reads the ledger twice, and ``order_by`` must have no ties.
    """

    def sum_within_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_total = 0
        for batch in batches:
            prefix_sums = running_total + ragged.sizes_to_offsets(
                batch[value_column].to_numpy()
            )
            running_total = prefix_sums[-1]
            yield batch.append_column(output_column, pa.array(prefix_sums[:-1]))

    schema = StructType([*ledger.schema, StructField(output_column, LongType())])
    local_sums = ledger.orderBy(*order_by).mapInArrow(sum_within_partition, schema)
    partitioned = checkpoint(local_sums.withColumn("_range", spark_partition_id()))
    totals = dict(partitioned.groupBy("_range").agg(F.sum(value_column)).collect())
    offsets = ragged.sizes_to_offsets(
        np.array([totals.get(index, 0) for index in range(max(totals, default=0) + 1)])
    )
    offset = array_literal(offsets)[col("_range")]
    return PrefixSumResult(
        partitioned.withColumn(output_column, col(output_column) + offset).drop(
            "_range"
        ),
        int(offsets[-1]),
    )
