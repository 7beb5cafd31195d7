"""Predefined queries over a corpus directory. Each applies one operator to a full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lower, lpad, sha2, transform

from reviewlake.llm import bpe, neighbours, recipes, tables
from reviewlake.llm.projected_search import ProjectedIndex
from reviewlake.llm.segment_search import exact_top_k
from reviewlake.llm.simhash import find_near_duplicates
from reviewlake.llm.training import held_out
from reviewlake.workspace import create_scratch_folder

# Every 100th vector is used as a query. For exact scoring, embeddings are quantised in steps of 1/1024.
QUERY_EVERY = 100
STEPS_PER_UNIT = 1024


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise the corpus, write shuffled shards to the shared folder, and return the index of each slot's contents."""
    return recipes.write_training_shards(
        tables.documents(spark, data_dir), create_scratch_folder(spark, "shards")
    ).index(spark)


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query vector's exact top 10 other vectors by inner product, after floor quantisation to integers."""
    quantised = transform(
        "embedding", lambda value: floor(value.cast("double") * STEPS_PER_UNIT)
    )
    vectors = neighbours.filter_valid_vectors(
        tables.load_embeddings(spark, data_dir)
    ).withColumn("embedding", quantised)
    return exact_top_k(_select_query_vectors(vectors), vectors)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a source mix 1.5 times the size of the corpus."""
    return recipes.build_source_mix(tables.documents(spark, data_dir)).shares()


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query vector's 10 approximate nearest neighbours from the projected index, with exact distances."""
    vectors = tables.load_embeddings(spark, data_dir)
    return ProjectedIndex.build(vectors).search(_select_query_vectors(vectors))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the minimum id in its near-duplicate cluster."""
    components_df = find_near_duplicates(tables.documents(spark, data_dir)).components()
    return components_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and its fraction of the words, training on two thirds of the corpus."""
    documents = tables.documents(spark, data_dir)
    prediction = recipes.fit_language_model(documents).identify().alias("found")
    predictions_df = documents.select(
        "doc_id", held_out(*recipes.LANGUAGE_FOLD).alias("held_out"), prediction
    )
    return predictions_df.select(
        "doc_id", "held_out", col("found.lang").alias("lang_pred"), "found.score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good quality, training on two thirds of the labels."""
    documents = tables.documents(spark, data_dir)
    return _predict_holdout(
        documents,
        recipes.fit_quality_model(documents, data_dir).score(),
        recipes.QUALITY_FOLD,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, training on four fifths of the labels."""
    documents = tables.documents(spark, data_dir)
    return _predict_holdout(
        documents,
        recipes.fit_toxicity_model(documents, data_dir).score(),
        recipes.TOXICITY_FOLD,
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and the SHA-256 of its token ids and decoded text."""
    vocabulary, token_bytes = recipes.vocabulary(), 4
    texts_df = tables.documents(spark, data_dir).select("doc_id", "text")
    return bpe.round_trip(texts_df, vocabulary, token_bytes).select(
        "doc_id",
        expr(f"octet_length(token_ids) div {token_bytes}").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def _select_query_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(col("vec_id") % QUERY_EVERY == 0)


def _predict_holdout(
    documents: DataFrame, score: Column, fold: tuple[int, int]
) -> DataFrame:
    scored_df = documents.select(
        "doc_id", held_out(*fold).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))
