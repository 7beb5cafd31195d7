"""Streaming sentiment scoring."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_from_unix_date, floor, lit, unix_seconds

from reviewlake.schema import TEXT_SCHEMA
from reviewlake.sentiment.model import SentimentModel
from reviewlake.sources.totals import open_running_totals
from reviewlake.streaming.feed import FileFeed
from reviewlake.text.preparation import TextPreprocessor

_SECONDS_PER_DAY = 24 * 60 * 60


def score_texts(
    feed: FileFeed, model: SentimentModel, preparation: TextPreprocessor, folder: str
) -> DataFrame:
    """Append each text's score to ``folder/scored`` and return running aggregates per UTC day and prediction.

    Each batch writes its own partition of the scored table, which is overwritten on replay. Late-arriving texts are
    aggregated by event time (``written_ts``).
    """
    score = model.scorer(preparation)
    key_schema = "written_date date, prediction int"
    sum_schema = "text_count bigint, probability_sum double"
    daily_totals = open_running_totals(
        feed.spark, f"{folder}/daily", key_schema, sum_schema
    )
    utc_day = date_from_unix_date(
        floor(unix_seconds("written_ts") / _SECONDS_PER_DAY).cast("int")
    )

    def score_batch(texts: DataFrame, batch_id: int) -> None:
        path = f"{folder}/scored/stream_batch={batch_id}"
        scored = score(texts).select(
            "text_id", "written_ts", "term_count", "prediction", "probability"
        )
        scored.write.parquet(path, mode="overwrite")
        materialised = feed.spark.read.schema(scored.schema).parquet(path)
        deltas = materialised.select(
            utc_day.alias("written_date"),
            "prediction",
            lit(1).alias("text_count"),
            col("probability").alias("probability_sum"),
        )
        daily_totals.add(f"batch-{batch_id}", deltas)

    feed.run(sentiment=feed.read(TEXT_SCHEMA).writeStream.foreachBatch(score_batch))
    mean = col("probability_sum") / col("text_count")
    return daily_totals.read().select(
        "written_date", "prediction", "text_count", mean.alias("avg_probability")
    )
