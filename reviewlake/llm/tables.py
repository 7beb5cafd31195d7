"""Readers for the tables in a corpus directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from reviewlake.sources.tables import table_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the corpus documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels for a subset of documents: ``doc_id``, plus ``quality`` and ``toxic`` as 0 or 1."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def load_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the embedding vectors: ``vec_id`` and ``embedding``."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def load_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the crawled web pages: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(table_path(data_dir, "pages"))
