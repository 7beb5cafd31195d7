"""Incremental storage with exactly-once writes, whose cost scales with the batch size rather than the full history."""

from collections.abc import Callable, Collection
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from reviewlake.sources.progress import ProgressTracker

# Part of the storage format: journals written with a different bucket count cannot be read.
KEY_BUCKETS = 32


class Journal:
    """Log-structured store of Parquet segments. Reducing their rows with ``fold`` gives the state after all steps.

    The first step, usually by far the largest, is never rewritten. Later steps are compacted like carries in a binary
    counter, so ``n`` steps leave about ``log2(n)`` live segments. Each step writes an inactive segment and then
    commits, so a partial failure leaves the state unchanged. If ``key`` is set, segments are hash-partitioned by it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        fold: Callable[[DataFrame], DataFrame],
        key: str | None = None,
    ):
        self.applied = ProgressTracker(spark, f"{folder}/applied")
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._fold = fold
        self._key = key

    def read(self) -> DataFrame:
        return self._fold(
            self._rows(_get_live_segments(len(self.applied))).select(self._schema.names)
        )

    def near(self, keys_df: DataFrame) -> DataFrame:
        """Return the unmerged entries in the buckets that the keys of ``keys_df`` hash to, pruning all others."""
        buckets = [
            row[0] for row in keys_df.select(self._bucket()).distinct().collect()
        ]
        entries_df = self._rows(_get_live_segments(len(self.applied)))
        return entries_df.filter(col("bucket").isin(buckets)).select(self._schema.names)

    def add(self, step_id: str, df: DataFrame) -> bool:
        """Store ``df`` unless ``step_id`` is already committed. Return whether it was written."""
        if step_id in self.applied:
            return False
        num_steps = len(self.applied)
        current_segments = _get_live_segments(num_steps)
        next_segments = _get_live_segments(num_steps + 1)
        (new_segment,) = next_segments - current_segments
        merged_df = self._fold(
            self._rows(current_segments - next_segments)
            .select(self._schema.names)
            .unionByName(df)
        )
        if self._key:
            writer = (
                merged_df.withColumn("bucket", self._bucket())
                .hint("rebalance", "bucket")
                .write.partitionBy("bucket")
            )
        else:
            writer = merged_df.write
        writer.option("partitionOverwriteMode", "static").parquet(
            f"{self._folder}/{new_segment}", mode="overwrite"
        )
        self.applied.record(step_id)
        return True

    def _bucket(self) -> Column:
        return pmod(xxhash64(self._key), lit(KEY_BUCKETS))

    def _rows(self, segments: Collection[str]) -> DataFrame:
        schema = StructType(list(self._schema)).add("bucket", "long")
        empty_df = self._spark.range(0).select(
            *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        segment_dfs = (
            self._spark.read.schema(schema).parquet(f"{self._folder}/{name}")
            for name in sorted(segments)
        )
        return reduce(DataFrame.unionByName, segment_dfs, empty_df)


def _get_live_segments(steps: int) -> set[str]:
    num_deltas = steps - 1
    return (
        {
            "base",
            *(
                f"level-{bit}"
                for bit in range(num_deltas.bit_length())
                if num_deltas >> bit & 1
            ),
        }
        if steps
        else set()
    )
