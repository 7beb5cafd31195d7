"""Distributed row numbering that avoids the single-partition shuffle of a global window."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from reviewlake.workspace import checkpoint

INT_MAX = 2**31 - 1


class NumberedRows(NamedTuple):
    rows: DataFrame
    size: int


def add_row_numbers(
    rows: DataFrame, order_by: Sequence[Column | str], output_col: str, first: int = 0
) -> NumberedRows:
    """Add consecutive bigint row numbers as ``output_col``, starting at ``first``. ``order_by`` must have no ties.

    Rows are range-partitioned and numbered within each partition. Only one summary row per partition is collected,
    to compute the offsets. Spark chooses range boundaries by sampling, so a checkpoint pins the partitioning first.
    """
    position_cols = {
        "_range": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    sorted_df = checkpoint(rows.orderBy(*order_by).withColumns(position_cols))
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.count("*"), F.min("_place")).collect()
    )

    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    total_rows = 0
    for partition_id, count, min_id in partition_stats:
        offsets[partition_id] = first + total_rows - min_id
        total_rows += count
    row_number = col("_place") + lit(offsets)[col("_range")]
    return NumberedRows(
        sorted_df.select(*rows.columns, row_number.alias(output_col)), total_rows
    )


def assign_dense_ids(
    keys: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Assign consecutive IDs from 1 to distinct ``keys``, as the 32-bit integers that matrix factorisation requires."""
    numbered = add_row_numbers(keys, order_by, output_col, first=1)
    if numbered.size > INT_MAX:
        raise OverflowError(
            f"{numbered.size} keys do not fit the 32-bit column {output_col}"
        )
    return numbered.rows.withColumn(output_col, col(output_col).cast("int"))
