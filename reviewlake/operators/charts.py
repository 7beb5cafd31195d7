"""Chart data for each extract, small enough for any plotting tool."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, format_string, lit, rint

from reviewlake.functions.ratings import parse_numeric_rating


def build_chart_points(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per data point in the eight extract charts, with columns ``chart``, ``x``, ``series`` and ``y``."""
    null_counts = extracts["null-count"]
    summary_stats = extracts["describe"]
    charts = {
        "null-count": _select_points(
            null_counts.unpivot([], null_counts.columns, "column", "nulls"),
            "column",
            "nulls",
        ),
        "star-rating-dist": _whole_star_count_points(extracts["star-rating-dist"]),
        "avg-product-rating": _mean_points(
            extracts["avg-product-rating"], "product_category", col("avg_stars")
        ),
        "describe": _select_points(
            summary_stats.unpivot("summary", None, "measure", "figure"),
            "summary",
            "figure",
            "measure",
        ),
        "word-count": _select_points(
            extracts["word-count"], "word_count", "review_count"
        ),
        "product-performance": _mean_points(
            extracts["product-performance"], "product_id", parse_numeric_rating()
        ),
        "review-qty-evolution": _select_points(
            extracts["review-qty-evolution"], "year", "review_count", "product_category"
        ),
        "verified-bias": _select_points(
            extracts["verified-bias"],
            "product_category",
            "avg_rating",
            "verified_purchase",
        ),
    }
    return reduce(
        DataFrame.union,
        (
            points.select(lit(name).alias("chart"), "*")
            for name, points in charts.items()
        ),
    )


def _select_points(
    df: DataFrame, x_col: str, y_col: str, series_col: str | None = None
) -> DataFrame:
    return df.select(
        col(x_col).cast("string").alias("x"),
        (col(series_col) if series_col else lit(None)).cast("string").alias("series"),
        col(y_col).cast("double").alias("y"),
    )


def _mean_points(df: DataFrame, x_col: str, value: Column) -> DataFrame:
    return _select_points(
        df.groupBy(x_col).agg(avg(value).alias("mean")), x_col, "mean"
    )


def _whole_star_count_points(ratings: DataFrame) -> DataFrame:
    counts = (
        ratings.groupBy(parse_numeric_rating().alias("stars"))
        .count()
        .filter(col("stars") == rint("stars"))
    )
    return _select_points(
        counts.withColumn("label", format_string("%.0f", "stars")), "label", "count"
    )
