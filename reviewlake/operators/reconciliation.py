"""Reconciliation of the archive (``source``) against the lake by period, day and review."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    struct,
    when,
)

from reviewlake.functions.hashing import row_fingerprint
from reviewlake.functions.ratings import parse_numeric_rating
from reviewlake.functions.stats import total
from reviewlake.periods import Period
from reviewlake.schema import REVIEW_FIELDS

SIDES = ("source", "lake")

# Star totals match if their absolute difference is below this tolerance.
STAR_TOLERANCE = 0.005

# Ratings are summed as exact decimals so that summation order cannot cause false mismatches. Ratings that could
# overflow the decimal type are summed separately as doubles, so they do not cost the in-range ratings any precision.
_DECIMAL_TYPE = "decimal(38,10)"
_STAR_OVERFLOW_THRESHOLD = 1e15
_FLOAT_TOLERANCE = 1e-12

_MEASURES = ("rows", "stars", "outsized", "helpful", "votes")
_TOTAL_COLUMNS = [f"{side}_{measure}" for side in SIDES for measure in _MEASURES]


def subtotals(reviews: DataFrame) -> DataFrame:
    """Aggregate one side's rows, stars and votes by day and raw rating, as input to the day and period comparisons."""
    fits_decimal = F.abs(parse_numeric_rating()) < _STAR_OVERFLOW_THRESHOLD
    return reviews.groupBy("review_date", "star_rating").agg(
        count("*").alias("rows"),
        F.sum("helpful_votes").alias("helpful"),
        F.sum("total_votes").alias("votes"),
        when(
            fits_decimal, parse_numeric_rating().cast(_DECIMAL_TYPE) * count("*")
        ).alias("stars"),
        when(~fits_decimal, parse_numeric_rating() * count("*")).alias("outsized"),
    )


def compare_days(source: DataFrame, lake: DataFrame) -> DataFrame:
    """Roll up source and lake subtotals for each day present on either side, flagging matches in ``agrees``."""
    totals = (
        _union_subtotals(source, lake)
        .groupBy("review_date")
        .agg(*(total(name).alias(name) for name in _TOTAL_COLUMNS))
    )
    counts_match = (
        (_measure_diff("rows") == 0)
        & (_measure_diff("helpful") == 0)
        & (_measure_diff("votes") == 0)
    )
    return totals.select(
        "review_date",
        *(f"{side}_rows" for side in SIDES),
        *(_star_total(side).alias(f"{side}_stars") for side in SIDES),
        *(f"{side}_{measure}" for measure in ("helpful", "votes") for side in SIDES),
        (counts_match & (F.abs(_star_diff()) < STAR_TOLERANCE)).alias("agrees"),
    )


def compare_periods(
    source: DataFrame, lake: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """Roll up source and lake subtotals by period and metric, and compute the difference. Periods may overlap."""
    period_bounds = array(*(struct(*period.bounds()) for period in set(periods)))
    exploded_periods = inline(period_bounds).alias("start_date", "end_date")
    period_subtotals = (
        _union_subtotals(source, lake)
        .select("*", exploded_periods)
        .filter("review_date BETWEEN start_date AND end_date")
    )
    period_placeholders = source.sparkSession.range(1, numPartitions=1).select(
        exploded_periods
    )
    totals = (
        period_subtotals.unionByName(period_placeholders, allowMissingColumns=True)
        .groupBy("start_date", "end_date")
        .agg(
            *(
                total(
                    name if "outsized" in name else col(name).cast(_DECIMAL_TYPE)
                ).alias(name)
                for name in _TOTAL_COLUMNS
            )
        )
    )

    def build_count_metric(name: str, measure: str) -> Column:
        return _metric_struct(
            name, *(col(f"{side}_{measure}") for side in SIDES), _measure_diff(measure)
        )

    metrics = array(
        build_count_metric("row_count", "rows"),
        _metric_struct("star_rating", *map(_star_total, SIDES), _star_diff()),
        build_count_metric("helpful_votes", "helpful"),
        build_count_metric("total_votes", "votes"),
    )
    return totals.select("start_date", "end_date", inline(metrics)).withColumn(
        "agrees", col("difference") == 0
    )


def compare_reviews(source: DataFrame, lake: DataFrame) -> DataFrame:
    """Return the reviews that differ between source and lake, with their row counts and a ``status``.

    The status is 'missing' (not in the lake), 'extra' (not in the source), 'changed' (a version exists on only one
    side) or 'repeated' (only the row counts differ). Only keys and fingerprints are shuffled.
    """
    fingerprint = row_fingerprint(REVIEW_FIELDS).alias("version")
    tagged_dfs = [
        df.select("review_id", fingerprint, lit(side).alias("side"))
        for side, df in zip(SIDES, (source, lake))
    ]
    count_exprs = [count_if(col("side") == side).alias(side) for side in SIDES]
    version_counts = (
        tagged_dfs[0]
        .union(tagged_dfs[1])
        .groupBy("review_id", "version")
        .agg(*count_exprs)
    )
    reviews = version_counts.groupBy("review_id").agg(
        *(F.sum(side).alias(f"{side}_rows") for side in SIDES),
        bool_or(least(*SIDES) == 0).alias("one_sided"),
    )
    status = (
        when(col("lake_rows") == 0, "missing")
        .when(col("source_rows") == 0, "extra")
        .when(col("one_sided"), "changed")
        .when(_measure_diff("rows") != 0, "repeated")
    )
    return reviews.select(
        "review_id", status.alias("status"), "source_rows", "lake_rows"
    ).dropna(subset="status")


def _union_subtotals(*subtotal_dfs: DataFrame) -> DataFrame:
    """Union the source and lake subtotals, prefixing each measure column with its side."""
    source, lake = (
        df.withColumnsRenamed({measure: f"{side}_{measure}" for measure in _MEASURES})
        for side, df in zip(SIDES, subtotal_dfs)
    )
    return source.unionByName(lake, allowMissingColumns=True)


def _measure_diff(measure: str) -> Column:
    return col(f"lake_{measure}") - col(f"source_{measure}")


def _star_total(side: str) -> Column:
    return col(f"{side}_stars").cast("double") + col(f"{side}_outsized")


def _star_diff() -> Column:
    source, lake = (col(f"{side}_outsized") for side in SIDES)
    within_tolerance = (source == lake) | (
        F.abs(lake - source) < _FLOAT_TOLERANCE * F.abs(source)
    )
    return _measure_diff("stars").cast("double") + when(
        within_tolerance, 0.0
    ).otherwise(lake - source)


def _metric_struct(
    name: str, source_total: Column, lake_total: Column, difference: Column
) -> Column:
    return struct(
        lit(name).alias("metric"),
        source_total.cast("double").alias("source_total"),
        lake_total.cast("double").alias("lake_total"),
        F.round(difference.cast("double"), 2).alias("difference"),
    )
