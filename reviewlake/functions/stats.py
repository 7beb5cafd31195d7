"""Statistical expressions shared by the reports."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
)

# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def total(column: Column | str) -> Column:
    """Sum ``column``, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(column), lit(0))


def mean_confidence_interval(column: str) -> tuple[Column, Column]:
    """Return the mean's 95% normal CI as aggregates ``ci_low`` and ``ci_high``; null with fewer than two values."""
    margin = try_divide(Z_95 * stddev_samp(column), sqrt(count(column)))
    return (avg(column) - margin).alias("ci_low"), (avg(column) + margin).alias(
        "ci_high"
    )


def root_mean_square(error: Column) -> Column:
    """Aggregate ``error`` to its root mean square, ignoring nulls."""
    return sqrt(avg(error * error))


def share_of_group(count_col: str, *group_cols: str) -> Column:
    """Divide ``count_col`` by its total over ``group_cols``; null if that is 0. Intended for pre-aggregated rows."""
    return try_divide(
        col(count_col), F.sum(count_col).over(Window.partitionBy(*group_cols))
    )
