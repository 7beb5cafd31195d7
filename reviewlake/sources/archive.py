"""Read and write the raw archive of tab-separated reviews, as a directory of files or a table of numbered lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    split,
    when,
)

from reviewlake.functions.barrier import pushdown_barrier
from reviewlake.functions.parsing import parse_field
from reviewlake.functions.ratings import parse_int_rating
from reviewlake.operators.joins import lookup_join
from reviewlake.periods import HISTORY, Period
from reviewlake.schema import REVIEW_FIELDS, REVIEW_SCHEMA
from reviewlake.workspace import stage

SEPARATOR = "\t"
HEADER = SEPARATOR.join(REVIEW_FIELDS)
HEADER_LINE_NO = 1

# Disabling quoting the usual way makes NUL the quote character. Use a line feed, which cannot occur within a line.
_NO_QUOTE = "\n"

# The CSV reader fails the job if a line exceeds maxColumns, so set it far above the tab count of any review body.
_MAX_FIELDS = 2**20

# Number of low bits in which monotonically_increasing_id() stores the row's position within its partition.
_POSITION_BITS = 33


def read_archive(
    spark: SparkSession, folder: str, *, quoted: bool = False
) -> DataFrame:
    """Read a directory of archive files as typed reviews with ``int_star_rating``, skipping each file's header.

    Fields are matched by position. Extra fields are ignored; missing and malformed ones are null. Double quotes are
    treated as literals unless ``quoted`` is set, because an unbalanced quote would consume the following fields.
    """
    raw_schema = ", ".join(f"{name} string" for name in REVIEW_FIELDS)
    quote = '"' if quoted else _NO_QUOTE
    raw_df = spark.read.csv(
        folder,
        schema=raw_schema,
        sep=SEPARATOR,
        header=True,
        quote=quote,
        maxColumns=_MAX_FIELDS,
    )
    return _cast_fields(raw_df, [col(name) for name in REVIEW_FIELDS])


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory of archive files as a table of lines, numbered from 1 within each file.

    Large files are still read in parallel. Lines are numbered per input split, then offset by the preceding splits.
    """
    split_keys = ["file_name", "file_block_start"]
    raw_df = spark.read.text(folder).select(
        *(f"_metadata.{name}" for name in split_keys), col("value").alias("line_text")
    )
    indexed_df = stage(raw_df.withColumn("place", monotonically_increasing_id()))
    splits_df = indexed_df.groupBy(split_keys).agg(
        count("*").alias("lines"), F.max("place").alias("last_place")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("file_block_start")
    )
    offsets_df = splits_df.select(
        *split_keys, (last_line_no - col("last_place")).alias("shift")
    )
    line_no = col("place") + col("shift")
    return lookup_join(indexed_df, offsets_df, split_keys).select(
        "file_name", line_no.alias("line_no"), "line_text"
    )


def write_archive(lines_df: DataFrame, folder: str) -> None:
    """Write a table of lines to a new directory of archive files, each starting with the standard header.

    Each task writes its input partition to its own file, so there is no shuffle and a very large source file
    is split into many smaller ones.
    """
    is_first_row = monotonically_increasing_id().bitwiseAND(2**_POSITION_BITS - 1) == 0
    output_lines = when(is_first_row, array(lit(HEADER), "line_text")).otherwise(
        array("line_text")
    )
    drop_header_lines(lines_df).select(output_lines.alias("text")).select(
        explode("text")
    ).write.text(folder)


def drop_header_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(col("line_no") != HEADER_LINE_NO)


def with_fields(lines_df: DataFrame) -> DataFrame:
    """Add a ``fields`` array column by splitting ``line_text`` on tabs."""
    return lines_df.withColumn(
        "fields", pushdown_barrier(split("line_text", SEPARATOR))
    )


def parse_lines(lines_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse a table of lines into typed reviews like :func:`read_archive`, passing through the ``keep`` columns."""
    raw_columns = [get("fields", index) for index in range(len(REVIEW_FIELDS))]
    return _cast_fields(with_fields(drop_header_lines(lines_df)), raw_columns, keep)


def extract_review_ids(lines_df: DataFrame) -> DataFrame:
    """Return the ``review_id`` of every line that has one, including lines that a load would drop."""
    id_index = REVIEW_FIELDS.index("review_id")
    id_col = get(split("line_text", SEPARATOR, id_index + 2), id_index)
    return (
        drop_header_lines(lines_df)
        .select(pushdown_barrier(id_col).alias("review_id"))
        .filter(col("review_id") != "")
    )


def filter_loadable(reviews_df: DataFrame, period: Period = HISTORY) -> DataFrame:
    """Keep parsed reviews that have a non-null ``review_id`` and a date within ``period``."""
    return reviews_df.filter(col("review_id").isNotNull() & period.covers())


def _cast_fields(
    df: DataFrame, raw_columns: Sequence[Column], keep: Sequence[str] = ()
) -> DataFrame:
    typed_columns = {
        field.name: parse_field(raw, field.dataType)
        for raw, field in zip(raw_columns, REVIEW_SCHEMA)
    }
    typed_columns["review_date"] = pushdown_barrier(typed_columns["review_date"])
    typed_df = df.select(
        *keep, *(column.alias(name) for name, column in typed_columns.items())
    )
    return typed_df.withColumn("int_star_rating", parse_int_rating())
