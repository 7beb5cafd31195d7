"""Approximate aggregates using fixed-size sketches to avoid shuffling every value. Inputs are cleaned reviews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    xxhash64,
)

# 2^14 registers give a standard error of about 0.8%.
HLL_PRECISION = 14

QUANTILE_MEASURES = ("helpful_votes", "total_votes", "word_count")
PERCENTS = (25, 50, 75, 90, 99)

# The rank error of an approximate quantile is at most the value count divided by this accuracy.
QUANTILE_ACCURACY = 10_000


def approx_category_counts(reviews: DataFrame) -> DataFrame:
    """Return review counts and approximate distinct customer and product counts per category and year.

    A null year marks the all-years total, which merges the yearly sketches so each review is read and hashed once.
    """
    yearly_sketches = reviews.groupBy("product_category", "year").agg(
        count("*").alias("reviews"),
        hll_sketch_agg("customer_id", HLL_PRECISION).alias("customers"),
        hll_sketch_agg(xxhash64("product_id"), HLL_PRECISION).alias("products"),
    )
    return yearly_sketches.groupingSets(
        [["product_category", "year"], ["product_category"]], "product_category", "year"
    ).agg(
        F.sum("reviews").alias("review_count"),
        _estimate_distinct_count("customers").alias("customer_count"),
        _estimate_distinct_count("products").alias("product_count"),
    )


def measure_quantiles(reviews: DataFrame) -> DataFrame:
    """Estimate quartiles and tail percentiles of votes and word count, with one row per category, measure and pct."""
    fractions = [percent / 100 for percent in PERCENTS]
    measure_structs = [
        struct(
            lit(name).alias("measure"),
            count(name).alias("value_count"),
            percentile_approx(name, fractions, QUANTILE_ACCURACY).alias("estimates"),
        )
        for name in QUANTILE_MEASURES
    ]
    exploded_percentiles = explode(
        map_from_arrays(lit(list(PERCENTS)), "estimates")
    ).alias("pct", "estimate")
    return (
        reviews.groupBy("product_category")
        .agg(array(*measure_structs).alias("measures"))
        .select("product_category", inline("measures"))
        .select("product_category", "measure", "value_count", exploded_percentiles)
        .select("product_category", "measure", "pct", "value_count", "estimate")
    )


def _estimate_distinct_count(sketch_col: str) -> Column:
    # The estimate of an unmerged HLL sketch depends on update order. A union with itself keeps only the
    # registers, so the estimate depends only on the set of values.
    merged_sketch = hll_union_agg(sketch_col)
    return hll_sketch_estimate(hll_union(merged_sketch, merged_sketch))
