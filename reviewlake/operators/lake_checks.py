"""Data quality checks for duplicates and invalid values in the lake, caused by reloads and dirty input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from reviewlake.functions.hashing import row_fingerprint
from reviewlake.functions.ratings import parse_int_rating
from reviewlake.schema import REVIEW_FIELDS


def count_rating_values(reviews: DataFrame) -> DataFrame:
    """Return each distinct raw rating with its parsed integer value and row count."""
    counts = reviews.groupBy("star_rating").agg(count("*").alias("review_count"))
    return counts.select(
        "star_rating", parse_int_rating().alias("int_star_rating"), "review_count"
    )


def find_duplicate_keys(reviews: DataFrame) -> DataFrame:
    """Return duplicated review IDs. Multiple loads of one version indicate a reload; multiple versions indicate an edit."""
    return (
        reviews.withColumn("version", row_fingerprint(REVIEW_FIELDS))
        .groupBy("review_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct("updated_ts").alias("load_count"),
            count_distinct("version").alias("version_count"),
            count_distinct("review_date").alias("date_count"),
            F.min("updated_ts").alias("first_ts"),
            F.max("updated_ts").alias("last_ts"),
        )
        .filter(col("row_count") > 1)
    )


def audit_loads(reviews: DataFrame) -> DataFrame:
    """Return the date range, row count and counts of new and reloaded keys for each load timestamp."""
    load_stats = reviews.groupBy("updated_ts").agg(
        F.min("review_date").alias("first_date"),
        F.max("review_date").alias("last_date"),
        count("*").alias("row_count"),
        count_distinct("review_id").alias("key_count"),
    )
    first_loads = reviews.groupBy("review_id").agg(
        F.min("updated_ts").alias("updated_ts")
    )
    new_key_counts = first_loads.groupBy("updated_ts").agg(count("*").alias("new_keys"))
    return (
        load_stats.join(new_key_counts, "updated_ts", "left")
        .fillna(0, "new_keys")
        .select(
            *load_stats.columns,
            (col("key_count") - col("new_keys")).alias("reloaded_keys"),
            "new_keys"
        )
    )
