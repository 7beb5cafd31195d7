"""Business metrics. All functions expect the output of :func:`reviewlake.operators.cleaning.clean_reviews`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    desc_nulls_last,
    inline,
    isnotnull,
    lit,
    stddev_samp,
    struct,
    trunc,
)

from reviewlake.functions.ratings import parse_int_rating, parse_numeric_rating
from reviewlake.functions.stats import share_of_group
from reviewlake.operators.sampling import sample_with_replacement

PRODUCT_SAMPLE_SIZE = 30

_SUMMARY_AGGREGATES = {
    "count": count,
    "mean": avg,
    "stddev": stddev_samp,
    "min": F.min,
    "max": F.max,
}


def filter_rated_reviews(reviews: DataFrame) -> DataFrame:
    """Keep reviews with a numeric rating and add the parsed value as ``stars``."""
    return reviews.withColumn("stars", parse_numeric_rating()).filter(
        isnotnull("stars")
    )


def rating_rows(reviews: DataFrame) -> DataFrame:
    return reviews.select("product_id", "star_rating", "review_date")


def product_mean_ratings(reviews: DataFrame) -> DataFrame:
    """Return ``avg_stars`` per category and product, or null if the product has no parseable rating."""
    return reviews.groupBy("product_category", "product_id").agg(
        avg(parse_numeric_rating()).alias("avg_stars")
    )


def product_ranking(reviews: DataFrame) -> DataFrame:
    return product_mean_ratings(reviews).orderBy(desc_nulls_last("avg_stars"))


def describe_measures(reviews: DataFrame) -> DataFrame:
    """Compute the count, mean, standard deviation, min and max of ratings and votes as doubles, in a single pass."""
    measures = reviews.select(
        parse_numeric_rating().alias("star_rating"), "helpful_votes", "total_votes"
    )
    summary_structs = [
        struct(
            lit(name).alias("summary"),
            *(
                agg_func(column).cast("double").alias(column)
                for column in measures.columns
            )
        )
        for name, agg_func in _SUMMARY_AGGREGATES.items()
    ]
    return measures.agg(array(*summary_structs).alias("rows")).select(inline("rows"))


def word_count_histogram(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("word_count").agg(count("*").alias("review_count"))


def sample_products(reviews: DataFrame) -> DataFrame:
    sampled_products = sample_with_replacement(
        reviews, "product_id", PRODUCT_SAMPLE_SIZE
    )
    return sampled_products.withColumnsRenamed(
        {"position": "product_no", "population": "product_count"}
    )


def drawn_product_ratings(reviews: DataFrame) -> DataFrame:
    """Return all ratings of the sampled products. At most ``PRODUCT_SAMPLE_SIZE`` product IDs are broadcast."""
    return rating_rows(reviews).join(
        broadcast(sample_products(reviews).select("product_id")), "product_id", "semi"
    )


def review_evolution(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("year", "product_category").agg(
        count("*").alias("review_count")
    )


def verified_bias(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("verified_purchase", "product_category").agg(
        avg(parse_numeric_rating()).alias("avg_rating")
    )


def rating_frequency(reviews: DataFrame) -> DataFrame:
    """Count reviews by category and integer rating, with each rating's ``share`` of its category."""
    grouped = reviews.groupBy(
        "product_category", parse_int_rating().alias("int_star_rating")
    )
    counts = grouped.agg(count("*").alias("review_count"))
    return counts.withColumn(
        "share", share_of_group("review_count", "product_category")
    )


def rating_history(reviews: DataFrame) -> DataFrame:
    """Return each product's monthly and cumulative rating count and mean rating.

    Ratings are pre-aggregated, so even the most reviewed product has only one row per month in its window partition.
    """
    grouped = filter_rated_reviews(reviews).groupBy(
        "product_id", trunc("review_date", "month").alias("review_month")
    )
    monthly_totals = grouped.agg(
        count("*").alias("rated_count"), F.sum("stars").alias("stars")
    )
    cumulative_window = Window.partitionBy("product_id").orderBy("review_month")
    running_count = F.sum("rated_count").over(cumulative_window)
    return monthly_totals.select(
        "product_id",
        "review_month",
        "rated_count",
        (col("stars") / col("rated_count")).alias("avg_stars"),
        running_count.alias("running_count"),
        (F.sum("stars").over(cumulative_window) / running_count).alias("running_avg"),
    )
