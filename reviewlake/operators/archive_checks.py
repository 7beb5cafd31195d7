"""Data quality checks for the raw archive and its load plan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    nullif,
    posexplode,
    sequence,
    size,
    when,
)
from pyspark.sql.types import DateType, StructField

from reviewlake.functions.parsing import parse_field
from reviewlake.functions.stats import total
from reviewlake.periods import HISTORY, Period
from reviewlake.schema import REVIEW_FIELDS, REVIEW_SCHEMA
from reviewlake.sources.archive import HEADER_LINE_NO, drop_header_lines, with_fields

_SOUND, _MISSING, _BAD = range(3)


def find_rejected_lines(lines: DataFrame, period: Period | None = HISTORY) -> DataFrame:
    """Return the lines rejected when loading ``period``, with their ``field_count`` and first matching ``reason``.

    The date range check is skipped if ``period`` is None.
    """
    raw_id, raw_date = (
        get("fields", REVIEW_FIELDS.index(name))
        for name in ("review_id", "review_date")
    )
    parsed_date = parse_field(raw_date, DateType())
    reason = (
        when(col("line_text") == "", "blank")
        .when(size("fields") < len(REVIEW_FIELDS), "short")
        .when((raw_id == "review_id") & (raw_date == "review_date"), "header")
        .when(raw_id == "", "no_key")
        .when(raw_date == "", "no_date")
        .when(parsed_date.isNull(), "bad_date")
    )
    if period is not None:
        reason = reason.when(~parsed_date.between(*period.bounds()), "out_of_range")
    return (
        with_fields(drop_header_lines(lines))
        .select(
            "file_name",
            "line_no",
            size("fields").alias("field_count"),
            reason.alias("reason"),
            "line_text",
        )
        .filter(isnotnull("reason"))
    )


def check_schema(lines: DataFrame) -> DataFrame:
    """Report the header name and the counts of missing and wrongly typed values per file and field.

    Lines are pre-aggregated by their pattern of field statuses, so only the few distinct patterns are exploded.
    """

    def validate_field(position: int, field: StructField) -> Column:
        raw_value = coalesce(get("fields", position), lit(""))
        return (
            when(raw_value == "", _MISSING)
            .when(parse_field(raw_value, field.dataType).isNull(), _BAD)
            .otherwise(_SOUND)
        )

    header = when(col("line_no") == HEADER_LINE_NO, col("fields")).alias("header")
    field_statuses = array(
        *(validate_field(*indexed_field) for indexed_field in enumerate(REVIEW_SCHEMA))
    ).alias("verdicts")
    pattern_counts = (
        with_fields(lines)
        .groupBy("file_name", header, field_statuses)
        .agg(count("*").alias("lines"))
    )

    def count_lines_with_status(*statuses: int) -> Column:
        return total(
            when(isnull("header") & col("verdict").isin(*statuses), col("lines"))
        )

    header_name = F.max(nullif(get("header", "position"), lit("")))
    return (
        pattern_counts.select("*", posexplode("verdicts").alias("position", "verdict"))
        .withColumn("field_name", get(lit(list(REVIEW_FIELDS)), "position"))
        .groupBy("file_name", "field_name")
        .agg(
            header_name.alias("header_name"),
            header_name.eqNullSafe(col("field_name")).alias("header_ok"),
            count_lines_with_status(_SOUND, _MISSING, _BAD).alias("data_lines"),
            count_lines_with_status(_MISSING).alias("missing_values"),
            count_lines_with_status(_BAD).alias("bad_values"),
        )
    )


def check_slice_coverage(
    slices: DataFrame, reviews: DataFrame, period: Period = HISTORY
) -> DataFrame:
    """For each day in ``period``, count the slices covering it and the ``reviews`` that plain inserts would duplicate.

    A negative ``surplus_rows`` counts rows that no slice loads. Slices are exploded to one row per day, which turns
    the range join into an equi-join on the date.
    """
    start, end = period.bounds()
    slice_counts = (
        slices.select(
            "slice_no",
            _explode_date_range(greatest("start_date", start), least("end_date", end)),
        )
        .groupBy("review_date")
        .agg(
            count("*").cast("int").alias("slice_count"),
            F.max("slice_no").alias("last_slice_no"),
        )
    )
    archive_counts = reviews.groupBy("review_date").agg(
        count("*").alias("archive_rows")
    )
    calendar = slices.sparkSession.range(1, numPartitions=1).select(
        _explode_date_range(start, end)
    )
    return (
        calendar.join(slice_counts, "review_date", "left")
        .join(archive_counts, "review_date", "left")
        .fillna(0, ["slice_count", "archive_rows"])
        .withColumn("surplus_rows", col("archive_rows") * (col("slice_count") - 1))
    )


def _explode_date_range(start: Column, end: Column) -> Column:
    return explode(when(start <= end, sequence(start, end))).alias("review_date")
