"""CLI jobs, each taking a Spark session and command-line arguments. ``table`` is the full path of a lake table."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reviewlake import schema
from reviewlake.operators.archive_checks import check_schema
from reviewlake.operators.charts import build_chart_points
from reviewlake.periods import HISTORY, DateLike, Period
from reviewlake.plans import defaults, extracts, maintenance, sentiment
from reviewlake.plans.backfill import backfill
from reviewlake.plans.ingest import ingest, quarantine_rejects
from reviewlake.plans.publish import publish
from reviewlake.plans.recommend import (
    recommend,
    recommend_all_categories,
    recommend_for_new_customers,
    recommend_with_biases,
)
from reviewlake.plans.upsert import upsert
from reviewlake.plans.validation import validate
from reviewlake.recommender.model import Recommender
from reviewlake.recommender.ranking import top_products
from reviewlake.recommender.ratings import DEFAULT_CATEGORY, select_ratings
from reviewlake.sentiment.model import SentimentModel
from reviewlake.sources.archive import read_archive, read_lines
from reviewlake.sources.extracts import write_csv
from reviewlake.sources.lake import PartitionGrain, LakeTable
from reviewlake.sources.tables import read_table, write_table
from reviewlake.streaming.evolution import STATE_PARTITIONS, count_reviews
from reviewlake.streaming.feed import FileFeed
from reviewlake.streaming.lake import ingest_lines, upsert_updates
from reviewlake.streaming.ratings import track_product_ratings
from reviewlake.streaming.sentiment import score_texts
from reviewlake.text.embeddings import MIN_COUNT, learn_word_vectors
from reviewlake.text.preparation import TextPreprocessor
from reviewlake.text.terms import TermExtractor
from reviewlake.workspace import stage


def check_archive(spark: SparkSession, archive: str, output: str) -> DataFrame:
    """Validate archive files against the schema and quarantine in ``output`` the lines that ingestion would reject."""
    lines_df = read_lines(spark, archive)
    quarantine_rejects(lines_df, output)
    return write_table(check_schema(lines_df), output, "schema_check").filter(
        "NOT header_ok OR bad_values > 0"
    )


def backfill_table(
    spark: SparkSession,
    archive: str,
    table: str,
    slices: str,
    *,
    quoted: bool = False,
    grain: str = PartitionGrain.DAY,
) -> None:
    """Backfill a table from the archive by the Parquet plan ``slices``, resuming after the last completed slice."""
    plan_df = spark.read.schema(schema.SLICE_SCHEMA).parquet(slices)
    backfill(archive, LakeTable(spark, table, grain), plan_df, quoted=quoted)


def upsert_table(
    spark: SparkSession, updates: str, table: str, quarantine: str
) -> None:
    """Upsert Parquet batches of new and corrected reviews into a table, keeping the latest version of each."""
    upsert(
        LakeTable(spark, table),
        spark.read.schema(schema.UPDATE_SCHEMA).parquet(updates),
        quarantine,
    )


def reload_table(
    spark: SparkSession,
    archive: str,
    table: str,
    start: DateLike,
    end: DateLike,
    *,
    quoted: bool = False,
) -> None:
    """Overwrite a table's rows from ``start`` to ``end`` with those in the archive."""
    maintenance.reload_period(
        LakeTable(spark, table),
        read_archive(spark, archive, quoted=quoted),
        Period.of(start, end),
    )


def repair_table(
    spark: SparkSession,
    archive: str,
    table: str,
    report: str,
    start: DateLike = HISTORY.start,
    end: DateLike = HISTORY.end,
    *,
    quoted: bool = False,
) -> None:
    """Reload the days on which a table does not match the archive, and list them in ``report``."""
    archive_df = read_archive(spark, archive, quoted=quoted)
    maintenance.repair_mismatched_days(
        LakeTable(spark, table), archive_df, report, Period.of(start, end)
    )


def purge_table(
    spark: SparkSession, archive: str, table: str, *, quoted: bool = False
) -> None:
    """Delete every review whose key is not in the archive. ``archive`` must therefore be the complete archive."""
    maintenance.purge_deleted_reviews(
        LakeTable(spark, table), read_archive(spark, archive, quoted=quoted)
    )


def compact_table(spark: SparkSession, table: str, output: str) -> DataFrame:
    """Compact a table into monthly partitions in ``output``, dropping superseded versions."""
    return maintenance.compact(LakeTable(spark, table), output)


def write_chart_points(
    spark: SparkSession, folder: str = defaults.EXTRACTS_DIR
) -> None:
    """Build chart points from the extracts in ``folder`` and write them as CSV to its ``chart-points`` subdirectory."""
    write_csv(
        build_chart_points(extracts.read_extracts(spark, folder)),
        f"{folder}/chart-points",
    )


def learn_lexicon(
    spark: SparkSession,
    table: str,
    lexicon: str,
    output: str,
    *,
    min_count: int = MIN_COUNT,
) -> None:
    """Train word vectors on a table's texts and save them to ``output`` with the lemma dictionary from ``lexicon``.

    Words that occur fewer than ``min_count`` times get no vector.
    """
    extractor = TermExtractor(read_table(spark, lexicon, "lemma_forms"))
    word_vectors = learn_word_vectors(
        LakeTable(spark, table).read(), extractor, min_count=min_count
    )
    TextPreprocessor(extractor, word_vectors).save(output)


def score_sentiment(
    spark: SparkSession,
    folder: str = defaults.SENTIMENT_DIR,
    model: str = defaults.MODEL_DIR,
    preparation: str = defaults.TEXT_PREPARATION_DIR,
    *,
    texts: str | None = None,
    text: str | None = None,
) -> DataFrame:
    """Score texts with a saved sentiment model.

    Scores for the Parquet table ``texts`` (default: ``unrated_texts`` in ``folder``) are written to ``folder`` as
    ``scored_texts``. If ``text`` is given instead, each of its lines is scored and shown without being saved.
    """
    if text is not None:
        inline_texts_df = spark.createDataFrame(
            pa.table({"review_body": text.split("\n")})
        )
        return sentiment.score(spark, folder, model, preparation, texts=inline_texts_df)
    texts_df = spark.read.parquet(texts) if texts else None
    return write_table(
        sentiment.score(spark, folder, model, preparation, texts=texts_df),
        folder,
        "scored_texts",
    )


def recommend_everywhere(spark: SparkSession, table: str, output: str) -> DataFrame:
    """Fit one recommender per category and write customer recommendations and per-category errors to ``output``."""
    recommendations_df = recommend_all_categories(
        LakeTable(spark, table).read(), output
    )
    return write_table(recommendations_df, output, "category_recommendations")


def recommend_biased(
    spark: SparkSession, table: str, output: str, *, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """Fit a recommender with customer and product biases; save the model, errors and recommendations to ``output``."""
    ratings_df = select_ratings(LakeTable(spark, table).read(), category)
    return recommend_with_biases(
        stage(ratings_df.drop("product_title", "review_date")), output
    )


def recommend_new(
    spark: SparkSession,
    table: str,
    folder: str = defaults.RECOMMENDATIONS_DIR,
    *,
    category: str = DEFAULT_CATEGORY,
) -> DataFrame:
    """Write vectors and recommendations to ``folder`` for a table's customers missing from the model saved there."""
    ratings_df = select_ratings(LakeTable(spark, table).read(), category)
    recommendations_df = recommend_for_new_customers(
        Recommender.load(spark, folder, category), ratings_df, folder
    )
    return write_table(recommendations_df, folder, "new_customer_lists")


def recommend_from_saved(
    spark: SparkSession,
    folder: str = defaults.RECOMMENDATIONS_DIR,
    *,
    unseen_in: str | None = None,
) -> DataFrame:
    """Rank each customer's top products with the recommender saved in ``folder`` and write them as ``top_products``.

    Products that the customer has already reviewed in the lake table ``unseen_in`` are excluded.
    """
    seen_df = LakeTable(spark, unseen_in).read() if unseen_in else None
    recommendations_df = top_products(Recommender.load(spark, folder), seen=seen_df)
    return write_table(
        recommendations_df.drop("product_category"), folder, "top_products"
    )


def stream_lines(
    spark: SparkSession,
    inbox: str,
    table: str,
    folder: str,
    *,
    interval: str | None = None,
) -> None:
    """Append incoming archive lines to a table. ``folder`` holds the checkpoint and the quarantined records."""
    ingest_lines(
        _create_feed(spark, inbox, folder, interval),
        LakeTable(spark, table),
        f"{folder}/quarantine",
    )


def stream_updates(
    spark: SparkSession,
    inbox: str,
    table: str,
    folder: str,
    *,
    interval: str | None = None,
) -> None:
    """Upsert incoming review versions into a keyed table. ``folder`` holds the checkpoint and quarantined records."""
    upsert_updates(
        _create_feed(spark, inbox, folder, interval),
        LakeTable(spark, table),
        f"{folder}/quarantine",
    )


def stream_counts(
    spark: SparkSession,
    inbox: str,
    folder: str,
    *,
    interval: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> DataFrame:
    """Maintain review counts per year and category in ``folder`` as new batches arrive."""
    return count_reviews(
        _create_feed(spark, inbox, folder, interval), folder, state_partitions
    )


def stream_ratings(
    spark: SparkSession, inbox: str, folder: str, *, interval: str | None = None
) -> DataFrame:
    """Maintain mean ratings per product in ``folder`` as review versions arrive."""
    return track_product_ratings(_create_feed(spark, inbox, folder, interval), folder)


def stream_sentiment(
    spark: SparkSession,
    inbox: str,
    folder: str,
    saved: str = defaults.SENTIMENT_DIR,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Score incoming texts with the model in ``saved``, writing scores and daily metrics to ``folder``."""
    model = SentimentModel.load(spark, f"{saved}/{defaults.MODEL_DIR}")
    preprocessor = TextPreprocessor.load(
        spark, f"{saved}/{defaults.TEXT_PREPARATION_DIR}"
    )
    return score_texts(
        _create_feed(spark, inbox, folder, interval), model, preprocessor, folder
    )


def _create_feed(
    spark: SparkSession, inbox: str, folder: str, interval: str | None
) -> FileFeed:
    return FileFeed(spark, inbox, f"{folder}/progress", interval)


COMMANDS = {
    "check-archive": check_archive,
    "ingest": ingest,
    "validate": validate,
    "extracts": extracts.write_extracts,
    "charts": write_chart_points,
    "publish": publish,
    "backfill": backfill_table,
    "upsert": upsert_table,
    "reload": reload_table,
    "repair": repair_table,
    "purge": purge_table,
    "compact": compact_table,
    "train-sentiment": sentiment.train,
    "score-sentiment": score_sentiment,
    "learn-lexicon": learn_lexicon,
    "recommend": recommend,
    "recommend-all": recommend_everywhere,
    "recommend-biased": recommend_biased,
    "recommend-new": recommend_new,
    "recommend-saved": recommend_from_saved,
    "stream-lines": stream_lines,
    "stream-updates": stream_updates,
    "stream-counts": stream_counts,
    "stream-ratings": stream_ratings,
    "stream-sentiment": stream_sentiment,
}
