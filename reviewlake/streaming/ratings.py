"""Streaming average ratings per product, where later versions of a review supersede earlier ones."""

from pyspark.sql import DataFrame

from reviewlake.plans.product_ratings import PRODUCT_KEYS, ProductRatings
from reviewlake.schema import VERSION_SCHEMA
from reviewlake.streaming.feed import FileFeed


def track_product_ratings(feed: FileFeed, folder: str) -> DataFrame:
    """Maintain ``rated_count`` and ``avg_stars`` per category and product in ``folder`` and return them.

    A newer version retracts the previous rating. Spark's streaming aggregations do not support retractions, and
    custom stateful processing would need a Python call per review, so each batch is applied to a persisted extract.
    """
    ratings = ProductRatings(feed.spark, folder, required=PRODUCT_KEYS)

    def apply_batch(versions: DataFrame, batch_id: int) -> None:
        ratings.apply(f"batch-{batch_id}", versions)

    feed.run(ratings=feed.read(VERSION_SCHEMA).writeStream.foreachBatch(apply_batch))
    return ratings.read()
