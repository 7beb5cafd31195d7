"""Streaming review counts per year and category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, year

from reviewlake.operators.cleaning import is_complete
from reviewlake.schema import VERSION_SCHEMA
from reviewlake.sources.totals import open_running_totals
from reviewlake.streaming.feed import FileFeed, add_batch

GROUP_KEYS = ["year", "product_category"]

# Sized for about a billion reviews.
STATE_PARTITIONS = 16


def count_reviews(
    feed: FileFeed, folder: str, state_partitions: int = STATE_PARTITIONS
) -> DataFrame:
    """Maintain ``row_count`` and the distinct ``review_count`` of complete reviews in ``folder``, and return them.

    The state store tracks a row count per review and group. A review is new if all of its rows are in the current
    micro-batch, so duplicates are detected however late they arrive. Unlike ``dropDuplicates``, this pre-aggregates
    duplicates before the shuffle. ``state_partitions`` is fixed on the first run; allow one per 50 million reviews
    expected over the lifetime of the stream.
    """
    complete_df = feed.read(VERSION_SCHEMA).filter(is_complete())
    keys_df = complete_df.withColumn("year", year("review_date")).select(
        *GROUP_KEYS, "review_id"
    )
    running_counts_df = keys_df.groupBy(keys_df.columns).agg(
        count("*").alias("rows_so_far")
    )
    totals = open_running_totals(
        feed.spark,
        folder,
        keys="year int, product_category string",
        sums="row_count bigint, review_count bigint",
    )

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        batch_count = count_if(isnull("rows_so_far"))
        is_new = (batch_count == F.max("rows_so_far")).cast("bigint")
        deltas_df = batch_df.groupBy(keys_df.columns).agg(
            batch_count.alias("row_count"), is_new.alias("review_count")
        )
        add_batch(totals, deltas_df.drop("review_id"), batch_id)

    writer = keys_df.unionByName(
        running_counts_df, allowMissingColumns=True
    ).writeStream.outputMode("update")
    feed.run(
        evolution=writer.foreachBatch(update_totals), state_partitions=state_partitions
    )
    return totals.read()
