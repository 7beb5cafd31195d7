"""Input DataFrames and scratch tables shared by the queries."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from reviewlake.functions.ratings import parse_int_rating
from reviewlake.operators.cleaning import clean_reviews
from reviewlake.periods import HISTORY, Period
from reviewlake.sentiment.corpus import TRAINING_YEARS, select_corpus
from reviewlake.sources.archive import filter_loadable, parse_lines, write_archive
from reviewlake.sources.lake import PartitionGrain, LakeTable
from reviewlake.sources.tables import read_table
from reviewlake.text.terms import TermExtractor
from reviewlake.workspace import create_scratch_folder

# Queries that modify or slice a stored lake partition it by month, regardless of size. Ingestion partitions by day.
SCRATCH_GRAIN = PartitionGrain.MONTH


def reviews(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    df = read_table(spark, data_dir, "reviews")
    return df if period is None else df.filter(period.covers())


def load_clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_reviews(reviews(spark, data_dir, HISTORY))


def load_labelled_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_corpus(reviews(spark, data_dir, TRAINING_YEARS))


def load_term_extractor(spark: SparkSession, data_dir: str) -> TermExtractor:
    return TermExtractor(read_table(spark, data_dir, "lemma_forms"))


def load_archived_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archive lines and return the reviews that a full-history load would ingest."""
    return filter_loadable(parse_lines(read_table(spark, data_dir, "review_lines")))


def create_scratch_archive(
    spark: SparkSession, data_dir: str, *extra_tables: str
) -> str:
    """Write the lines of ``review_lines`` and ``extra_tables`` as TSV files to a scratch folder and return its path."""
    archive_dir = f"{create_scratch_folder(spark, 'archive')}/files"
    line_dfs = (
        read_table(spark, data_dir, name) for name in ("review_lines", *extra_tables)
    )
    write_archive(reduce(DataFrame.union, line_dfs), archive_dir)
    return archive_dir


def create_empty_lake(spark: SparkSession) -> LakeTable:
    """Create an empty lake table in a scratch folder."""
    return LakeTable(
        spark, f"{create_scratch_folder(spark, 'lake')}/reviews", SCRATCH_GRAIN
    )


def create_scratch_lake(df: DataFrame) -> LakeTable:
    """Copy ``df`` into a scratch lake table that a query may modify. The data folder itself is never written to."""
    table = create_empty_lake(df.sparkSession)
    table.append(df.withColumn("int_star_rating", parse_int_rating()))
    return table
