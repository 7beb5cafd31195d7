"""Read and write named tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from reviewlake import schema

TABLE_SCHEMAS = {
    "reviews": schema.VERSION_SCHEMA,
    "review_lines": schema.LINE_SCHEMA,
    "quoted_lines": schema.LINE_SCHEMA,
    "review_updates": schema.UPDATE_SCHEMA,
    "unrated_texts": schema.TEXT_SCHEMA,
    "load_slices": schema.SLICE_SCHEMA,
    "lemma_forms": schema.LEMMA_SCHEMA,
    "word_vectors": schema.WORD_VECTOR_SCHEMA,
    "sentiment_weights": schema.WEIGHT_SCHEMA,
    "customer_factors": schema.CUSTOMER_FACTOR_SCHEMA,
    "product_factors": schema.PRODUCT_FACTOR_SCHEMA,
}


def table_file(name: str) -> str:
    return f"{name}.parquet"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{table_file(name)}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def write_table(rows: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Create or overwrite a table and return a DataFrame backed by the written files."""
    path = table_path(data_dir, name)
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
