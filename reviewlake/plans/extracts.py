"""Write and read the eight profiling and business extracts."""

import logging
from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit

from reviewlake.operators import cleaning, metrics
from reviewlake.periods import HISTORY, DateLike, Period
from reviewlake.plans import defaults
from reviewlake.schema import BUSINESS_COLUMNS
from reviewlake.session import run_concurrently
from reviewlake.sources.extracts import read_csv, write_csv
from reviewlake.sources.lake import LakeTable
from reviewlake.workspace import stage

log = logging.getLogger(__name__)


class ExtractSpec(NamedTuple):
    build: Callable[[DataFrame], DataFrame]
    schema: str
    cleaned: bool = True


class RowCounts(NamedTuple):
    initial_rows: int
    clean_rows: int
    dropped_rows: int


_RATING_SCHEMA = "product_id string, star_rating string, review_date date"

EXTRACTS = {
    "null-count": ExtractSpec(
        cleaning.null_profile,
        ", ".join(f"{name} bigint" for name in BUSINESS_COLUMNS),
        False,
    ),
    "star-rating-dist": ExtractSpec(metrics.rating_rows, _RATING_SCHEMA),
    "avg-product-rating": ExtractSpec(
        metrics.product_ranking,
        "product_category string, product_id string, avg_stars double",
    ),
    "describe": ExtractSpec(
        metrics.describe_measures,
        "summary string, star_rating double, helpful_votes double, total_votes double",
    ),
    "word-count": ExtractSpec(
        metrics.word_count_histogram, "word_count int, review_count bigint"
    ),
    "product-performance": ExtractSpec(metrics.drawn_product_ratings, _RATING_SCHEMA),
    "review-qty-evolution": ExtractSpec(
        metrics.review_evolution,
        "year int, product_category string, review_count bigint",
    ),
    "verified-bias": ExtractSpec(
        metrics.verified_bias,
        "verified_purchase string, product_category string, avg_rating double",
    ),
}


def write_extracts(
    spark: SparkSession,
    lake: str = defaults.LAKE_DIR,
    output: str = defaults.EXTRACTS_DIR,
    table: str = defaults.TABLE_NAME,
    start: DateLike = HISTORY.start,
    end: DateLike = HISTORY.end,
) -> RowCounts:
    """Write each extract of the reviews from ``start`` to ``end`` as CSV to ``output/<extract name>``.

    The lake is read once. The extracts share a staged copy without the text content, which is nearly all of the data.
    """
    reviews = cleaning.with_derived_columns(
        LakeTable(spark, f"{lake}/{table}").read(Period.of(start, end))
    )
    staged_df = stage(
        cleaning.to_null_markers(reviews, "review_id", *cleaning.TEXT_FIELDS)
    )
    clean_df = staged_df.filter(cleaning.is_complete())

    def write_extract(name: str, spec: ExtractSpec) -> None:
        write_csv(
            spec.build(clean_df if spec.cleaned else staged_df), f"{output}/{name}"
        )

    count_rows = staged_df.agg(count("*"), count_if(cleaning.is_complete())).first
    (total_rows, clean_rows), *_ = run_concurrently(
        spark,
        [count_rows, *(partial(write_extract, *item) for item in EXTRACTS.items())],
    )
    log.info(
        "Wrote the extracts of %d clean reviews; cleaning dropped %d of %d",
        clean_rows,
        total_rows - clean_rows,
        total_rows,
    )
    return RowCounts(total_rows, clean_rows, total_rows - clean_rows)


def read_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_csv(spark, f"{folder}/{name}", EXTRACTS[name].schema)


def read_extracts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_extract(spark, folder, name) for name in EXTRACTS}


def count_extract_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count of each extract in ``folder``."""
    row_counts = [
        df.agg(lit(name).alias("extract_name"), count("*").alias("row_count"))
        for name, df in read_extracts(spark, folder).items()
    ]
    return reduce(DataFrame.union, row_counts)
