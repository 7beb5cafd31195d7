"""Corpus pipeline from raw documents to token ids: quality and language filters, deduplication, mixing, tokenisation.

Every stage takes the Spark session, the previous stage's output and the corpus directory. All but the last preserve
their input columns, including any extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from reviewlake.llm import bpe, recipes, tables
from reviewlake.llm.simhash import find_near_duplicates
from reviewlake.workspace import stage


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.5. Null text is scored as empty; duplicates get the same score."""
    return recipes.fit_quality_model(docs, sf_dir).keep_good(docs)


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no language covering a majority of its words."""
    return recipes.fit_language_model(docs).keep_identified(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash, keeping one row with the lowest id per group. Null and blank texts form one group."""
    return find_near_duplicates(docs).representatives()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source, including null, exactly meets its word budget."""
    return recipes.build_source_mix(docs).documents(length_column="n_chars")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids, token count and SHA-256 of the decoded text for every row, including duplicates."""
    decoded_df = bpe.round_trip(
        docs.select("doc_id", "lang", "source", "text"), recipes.vocabulary()
    )
    summary_columns = {
        "n_tokens": size("token_ids").cast("bigint"),
        "decoded_sha256": sha2("text", 256),
    }
    return decoded_df.withColumns(summary_columns).drop("text")


STAGES = [
    ("quality", keep_good),
    ("language", keep_identified),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result in the shared directory."""
    docs = tables.documents(spark, sf_dir)
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs
