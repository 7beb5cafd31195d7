"""Queries for data profiling and business metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reviewlake.operators import cleaning, intervals, metrics, sketches
from reviewlake.operators.charts import build_chart_points
from reviewlake.periods import HISTORY
from reviewlake.plans import extracts
from reviewlake.plans.product_ratings import PRODUCT_KEYS, ProductRatings
from reviewlake.plans.upsert import split_update_batches
from reviewlake.queries import inputs
from reviewlake.sources.extracts import read_csv, write_csv
from reviewlake.sources.tables import read_table, table_file
from reviewlake.workspace import checkpoint, create_scratch_folder


def metrics_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all eight extracts; return their row counts as read back, and the row counts before and after cleaning."""
    output_dir = create_scratch_folder(spark, "extracts")
    counts = extracts.write_extracts(spark, data_dir, output_dir, table_file("reviews"))
    count_columns = {
        name: lit(count).cast("bigint") for name, count in counts._asdict().items()
    }
    return extracts.count_extract_rows(spark, output_dir).withColumns(count_columns)


def chart_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eight extracts and build chart data points from the written files."""
    output_dir = create_scratch_folder(spark, "extracts")
    extracts.write_extracts(spark, data_dir, output_dir, table_file("reviews"))
    return build_chart_points(extracts.read_extracts(spark, output_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each business column, before any cleaning."""
    return cleaning.null_profile(inputs.reviews(spark, data_dir, HISTORY))


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete reviews and add word count and year, producing the input for all business metrics."""
    return inputs.load_clean_history(spark, data_dir)


def cleaning_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count kept and dropped reviews per year, attributing each drop to the first missing required field."""
    return cleaning.count_by_cleaning_outcome(inputs.reviews(spark, data_dir, HISTORY))


def rating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every clean review's product, rating and date as CSV, and return the rows read back from the files."""
    output_dir = create_scratch_folder(spark, "ratings")
    extract = extracts.EXTRACTS["star-rating-dist"]
    write_csv(extract.build(inputs.load_clean_history(spark, data_dir)), output_dir)
    return read_csv(spark, output_dir, extract.schema)


def avg_product_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by mean rating in descending order, with unrated products last."""
    return metrics.product_ranking(inputs.load_clean_history(spark, data_dir))


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, minimum and maximum of ratings and votes."""
    return metrics.describe_measures(inputs.load_clean_history(spark, data_dir))


def word_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews by the number of words in their body."""
    return metrics.word_count_histogram(inputs.load_clean_history(spark, data_dir))


def product_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample 30 reviewed products with replacement."""
    return metrics.sample_products(inputs.load_clean_history(spark, data_dir))


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all ratings over time for the sampled products, to support keep-or-drop decisions."""
    return metrics.drawn_product_ratings(inputs.load_clean_history(spark, data_dir))


def product_performance_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sampled product's mean rating with a 95% confidence interval, for the chart's error bars."""
    return intervals.sampled_product_intervals(
        inputs.load_clean_history(spark, data_dir)
    )


def product_performance_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sampled product's mean rating with a 95% bootstrap confidence interval, suited to small samples."""
    return intervals.sampled_product_bootstrap_intervals(
        inputs.load_clean_history(spark, data_dir)
    )


def review_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per year and category."""
    return metrics.review_evolution(inputs.load_clean_history(spark, data_dir))


def verified_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean rating of verified and unverified purchases in each category."""
    return metrics.verified_bias(inputs.load_clean_history(spark, data_dir))


def verified_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference in mean rating between verified and unverified purchases, with its standard error."""
    return intervals.verified_rating_gap(inputs.load_clean_history(spark, data_dir))


def rating_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of ratings within each category."""
    return metrics.rating_frequency(inputs.load_clean_history(spark, data_dir))


def category_rating_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's mean of product means with a 95% normal-approximation confidence interval."""
    return intervals.category_intervals(inputs.load_clean_history(spark, data_dir))


def category_rating_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's mean of product means with a 95% bootstrap confidence interval."""
    return intervals.category_bootstrap_intervals(
        inputs.load_clean_history(spark, data_dir)
    )


def product_keep_or_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the products whose mean rating is significantly above or below neutral."""
    return intervals.classify_products(inputs.load_clean_history(spark, data_dir))


def product_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's monthly and cumulative mean rating."""
    return metrics.rating_history(inputs.load_clean_history(spark, data_dir))


def refresh_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the product ratings, apply each update batch, and return the old and new counts and averages."""
    product_ratings = ProductRatings(
        spark, create_scratch_folder(spark, "product-ratings")
    )
    product_ratings.apply("lake", inputs.reviews(spark, data_dir))
    old_df = checkpoint(
        product_ratings.read().toDF(*PRODUCT_KEYS, "old_count", "old_avg")
    )
    for batch_no, batch_df in split_update_batches(
        read_table(spark, data_dir, "review_updates")
    ).items():
        product_ratings.apply(f"batch-{batch_no}", batch_df)
    new_df = product_ratings.read().toDF(*PRODUCT_KEYS, "new_count", "new_avg")
    return old_df.join(new_df, PRODUCT_KEYS, "full").fillna(
        0, ["old_count", "new_count"]
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer and product counts for each category, per year and overall."""
    return sketches.approx_category_counts(inputs.load_clean_history(spark, data_dir))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tail percentiles of review length and votes per category, as skew distorts their means."""
    return sketches.measure_quantiles(inputs.load_clean_history(spark, data_dir))
