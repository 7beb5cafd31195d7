"""Mean ratings with confidence intervals. All functions expect cleaned reviews."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, sqrt, try_divide, var_samp, when

from reviewlake.functions.ratings import NEUTRAL_RATING
from reviewlake.functions.stats import mean_confidence_interval
from reviewlake.operators.bootstrap import bootstrap_mean
from reviewlake.operators.metrics import (
    drawn_product_ratings,
    product_mean_ratings,
    filter_rated_reviews,
)


def category_intervals(reviews: DataFrame) -> DataFrame:
    """Return each category's mean rating, weighting products equally, with a normal confidence interval."""
    return (
        product_mean_ratings(reviews)
        .dropna(subset="avg_stars")
        .groupBy("product_category")
        .agg(
            count("*").alias("product_count"),
            avg("avg_stars").alias("mean_stars"),
            *mean_confidence_interval("avg_stars"),
        )
    )


def category_bootstrap_intervals(reviews: DataFrame) -> DataFrame:
    """Like :func:`category_intervals`, but bootstrapped, which suits the skewed rating distribution."""
    intervals = bootstrap_mean(
        product_mean_ratings(reviews), "product_category", "avg_stars"
    )
    return intervals.withColumnsRenamed({"size": "product_count", "mean": "mean_stars"})


def product_intervals(reviews: DataFrame) -> DataFrame:
    """Return each product's rating count and mean rating, with a normal confidence interval."""
    agg_exprs = (
        count("*").alias("rated_count"),
        avg("stars").alias("avg_stars"),
        *mean_confidence_interval("stars"),
    )
    return filter_rated_reviews(reviews).groupBy("product_id").agg(*agg_exprs)


def sampled_product_intervals(reviews: DataFrame) -> DataFrame:
    return product_intervals(drawn_product_ratings(reviews))


def sampled_product_bootstrap_intervals(reviews: DataFrame) -> DataFrame:
    """Like :func:`sampled_product_intervals`, but bootstrapped, so bounds stay within the product's rating range."""
    intervals = bootstrap_mean(
        filter_rated_reviews(drawn_product_ratings(reviews)), "product_id", "stars"
    )
    ci_bounds = {
        name: when(col("size") > 1, col(name)) for name in ("ci_low", "ci_high")
    }
    return intervals.withColumns(ci_bounds).withColumnsRenamed(
        {"size": "rated_count", "mean": "avg_stars"}
    )


def classify_products(reviews: DataFrame) -> DataFrame:
    """Label products 'keep' if their confidence interval is entirely above neutral, 'drop' if below, else 'unclear'."""
    verdict = (
        when(col("ci_high") < NEUTRAL_RATING, "drop")
        .when(col("ci_low") > NEUTRAL_RATING, "keep")
        .otherwise("unclear")
    )
    return product_intervals(reviews).withColumn("verdict", verdict)


def verified_rating_gap(reviews: DataFrame) -> DataFrame:
    """Return the verified minus unverified mean rating per category, with the standard error of the difference."""
    verified_flag = col("verified_purchase")
    group_flags = {"verified": "Y", "unverified": "N"}
    flagged_reviews = filter_rated_reviews(reviews).filter(
        verified_flag.isin(*group_flags.values())
    )
    group_ratings = flagged_reviews.withColumns(
        {
            group: when(verified_flag == value, col("stars"))
            for group, value in group_flags.items()
        }
    )
    return group_ratings.groupBy("product_category").agg(
        *(count(group).alias(f"{group}_count") for group in group_flags),
        *(avg(group).alias(f"{group}_avg") for group in group_flags),
        (avg("verified") - avg("unverified")).alias("gap"),
        sqrt(
            sum(try_divide(var_samp(group), count(group)) for group in group_flags)
        ).alias("std_error"),
    )
