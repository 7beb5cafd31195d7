"""Streaming queries. Each replays a full stored table as a stream and restarts its job between input batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reviewlake.operators.versions import get_latest_records
from reviewlake.queries import inputs
from reviewlake.schema import BUSINESS_COLUMNS, VERSION_COLUMNS
from reviewlake.sentiment.model import SentimentModel
from reviewlake.sources.tables import read_table
from reviewlake.streaming.evolution import count_reviews
from reviewlake.streaming.feed import replay_as_stream
from reviewlake.streaming.lake import ingest_lines, upsert_updates
from reviewlake.streaming.ratings import track_product_ratings
from reviewlake.streaming.sentiment import score_texts
from reviewlake.text.preparation import TextPreprocessor
from reviewlake.workspace import create_scratch_folder


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of archive lines into the lake with exactly-once semantics."""
    table = inputs.create_empty_lake(spark)
    job = partial(
        ingest_lines, table=table, quarantine=create_scratch_folder(spark, "quarantine")
    )
    ingested = replay_as_stream(
        read_table(spark, data_dir, "review_lines"), "line_no", job
    )
    return ingested.select("file_name", "line_no", *BUSINESS_COLUMNS, "updated_ts")


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of new and corrected reviews into the keyed lake table."""
    table = inputs.create_scratch_lake(
        get_latest_records(inputs.reviews(spark, data_dir))
    )
    job = partial(
        upsert_updates,
        table=table,
        quarantine=create_scratch_folder(spark, "quarantine"),
    )
    return replay_as_stream(
        read_table(spark, data_dir, "review_updates"), "batch_no", job
    ).select(*VERSION_COLUMNS)


def stream_review_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running review counts per year and category, deduplicating reloaded reviews."""
    job = partial(count_reviews, folder=create_scratch_folder(spark, "evolution"))
    return replay_as_stream(inputs.reviews(spark, data_dir), "updated_ts", job)


def stream_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running mean rating per product, using only the latest version of each review."""
    job = partial(
        track_product_ratings, folder=create_scratch_folder(spark, "product-ratings")
    )
    return replay_as_stream(
        read_table(spark, data_dir, "review_updates"), "batch_no", job
    )


def stream_sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming texts with the saved sentiment model and maintain daily counts per sentiment class."""
    model = SentimentModel.load(spark, data_dir)
    preprocessor = TextPreprocessor.load(spark, data_dir)
    job = partial(
        score_texts,
        model=model,
        preparation=preprocessor,
        folder=create_scratch_folder(spark, "scores"),
    )
    return replay_as_stream(
        read_table(spark, data_dir, "unrated_texts"), "text_id", job
    )
