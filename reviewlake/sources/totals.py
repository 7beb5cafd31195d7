"""Persistent running totals per key, with each batch of deltas applied exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from reviewlake.sources.journal import Journal


def open_running_totals(
    spark: SparkSession, folder: str, keys: str, sums: str
) -> Journal:
    """Open a journal that totals the ``sums`` columns grouped by ``keys``, both given as DDL schema strings.

    Each step stores only its own deltas, which may be negative. A key is dropped when its first sum reaches zero.
    """
    key_schema = StructType.fromDDL(keys)
    sum_schema = StructType.fromDDL(sums)

    def sum_deltas(deltas_df: DataFrame) -> DataFrame:
        totals_df = deltas_df.groupBy(key_schema.names).agg(
            *(F.sum(name).alias(name) for name in sum_schema.names)
        )
        return totals_df.filter(col(sum_schema.names[0]) != 0)

    return Journal(spark, folder, StructType([*key_schema, *sum_schema]), sum_deltas)
