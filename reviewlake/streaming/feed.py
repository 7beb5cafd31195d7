"""Streaming source over a directory of incoming Parquet files."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from threading import Lock
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from reviewlake.session import session_defaults, session_settings
from reviewlake.sources.journal import Journal
from reviewlake.workspace import create_scratch_folder

Result = TypeVar("Result")

# There is no watermark, so state grows with the number of reviews and must be kept off the executor heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A streaming query copies the session config at startup, so only one job at a time may override it and start queries.
_START_LOCK = Lock()


@dataclass(frozen=True)
class FileFeed:
    """File stream that reads from the ``inbox`` directory and stores each query's checkpoint under ``progress``.

    With a trigger ``interval`` such as "1 minute", queries run until stopped. Without one, they process all
    available data and terminate, and the next run resumes from the checkpoint.
    """

    spark: SparkSession
    inbox: str
    progress: str
    interval: str | None = None
    batch_bytes: int = 64 * 1024**3

    def read(self, schema: StructType | str) -> DataFrame:
        # With the default maxFileAge, Spark silently skips files over a week older than the newest it has seen.
        reader = self.spark.readStream.options(
            maxBytesPerTrigger=self.batch_bytes, maxFileAge="36500d"
        )
        return reader.schema(schema).parquet(self.inbox)

    def run(
        self, *, state_partitions: int | None = None, **writers: DataStreamWriter
    ) -> None:
        """Run the named writers as concurrent streaming queries. If one fails, the others are stopped.

        Stateful jobs must set ``state_partitions``. The value is checkpointed on the first run and cannot be changed.
        """
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": state_partitions}
            if state_partitions
            else {}
        )
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        active_queries = []
        try:
            with _START_LOCK, session_defaults(
                self.spark, _ROCKSDB_STATE_CONF
            ), session_settings(self.spark, shuffle_conf):
                for name, writer in writers.items():
                    active_queries.append(
                        writer.trigger(**trigger).start(
                            checkpointLocation=f"{self.progress}/{name}"
                        )
                    )
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in active_queries:
                query.stop()


def add_batch(totals: Journal, deltas_df: DataFrame, batch_id: int) -> None:
    """Idempotently add a micro-batch to the stored totals. Intended for use in ``foreachBatch``."""
    if not totals.add(f"batch-{batch_id}", deltas_df):
        # The batch is being replayed. It must still be evaluated, or the state store would miss its updates.
        deltas_df.write.format("noop").mode("append").save()


def replay_as_stream(
    df: DataFrame,
    arrival_column: str,
    job: Callable[[FileFeed], Result],
    num_batches: int = 3,
) -> Result:
    """Replay a static table through a streaming job in roughly equal batches, ordered by ``arrival_column``.

    The job terminates after each batch and restarts from its checkpoint. Returns the result of the last run.
    """
    folder = create_scratch_folder(df.sparkSession, "replay")
    feed = FileFeed(df.sparkSession, f"{folder}/inbox", f"{folder}/progress")
    arrival_time = col(arrival_column).cast("double")
    fractions = [i / num_batches for i in range(1, num_batches + 1)]
    quantiles = df.agg(percentile_approx(arrival_time, fractions)).collect()[0][0] or []
    for lower, upper in pairwise([float("-inf"), *quantiles[:-1], float("inf")]):
        df.filter((arrival_time > lower) & (arrival_time <= upper)).write.parquet(
            feed.inbox, mode="append"
        )
        result = job(feed)
    return result
