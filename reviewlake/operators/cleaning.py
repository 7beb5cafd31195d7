"""Null profiling and cleaning of reviews. All business metrics are computed from the cleaned reviews."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    year,
)

from reviewlake.functions.stats import share_of_group
from reviewlake.functions.text import word_count
from reviewlake.schema import REQUIRED_FIELDS, REVIEW_FIELDS

TEXT_FIELDS = ("product_title", "review_headline", "review_body")


def is_complete(required_fields: Sequence[str] = REQUIRED_FIELDS) -> Column:
    return reduce(and_, map(isnotnull, required_fields))


def with_derived_columns(reviews: DataFrame) -> DataFrame:
    """Select the review fields and add ``word_count`` and ``year``."""
    return reviews.select(
        *REVIEW_FIELDS,
        word_count(col("review_body")).alias("word_count"),
        year("review_date").alias("year")
    )


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Drop reviews with a null required field and add derived columns. Rows with empty or malformed text are kept."""
    return with_derived_columns(reviews.filter(is_complete()))


def to_null_markers(reviews: DataFrame, *columns: str) -> DataFrame:
    """Shrink text columns by replacing non-null values with empty strings, as completeness checks only test for null."""
    return reviews.withColumns({name: when(isnotnull(name), "") for name in columns})


def null_profile(reviews: DataFrame) -> DataFrame:
    """Return a single row with the null count of each business column."""
    null_counts = reviews.agg(
        *(count_if(isnull(name)).alias(name) for name in REVIEW_FIELDS)
    )
    return null_counts.withColumn("int_star_rating", col("star_rating"))


def count_by_cleaning_outcome(reviews: DataFrame) -> DataFrame:
    """Count reviews by year and ``outcome``, which is 'kept' or the name of the first null required field."""
    outcome = coalesce(
        *(when(isnull(name), name) for name in REQUIRED_FIELDS), lit("kept")
    )
    grouped = reviews.groupBy(
        year("review_date").alias("year"), outcome.alias("outcome")
    )
    return grouped.agg(count("*").alias("review_count")).withColumn(
        "share", share_of_group("review_count", "year")
    )
