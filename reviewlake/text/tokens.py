"""Sentence splitting and tokenisation of reviews."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, posexplode

from reviewlake.functions.text import sentences, tokens
from reviewlake.operators.joins import lookup_join


def split_sentences(reviews: DataFrame) -> DataFrame:
    """Return one row per sentence, numbered from 1 within its input row. Null and blank bodies produce no rows."""
    exploded = reviews.select(
        "review_id",
        posexplode(sentences(col("review_body"))).alias("position", "sentence"),
    )
    return exploded.select(
        "review_id", (col("position") + 1).alias("sentence_no"), "sentence"
    )


def split_tokens(reviews: DataFrame, lemmas: DataFrame) -> DataFrame:
    """Return one row per token, numbered from 1 within its sentence. The lemma defaults to the token itself."""
    exploded_tokens = posexplode(tokens(col("sentence"))).alias("position", "form")
    forms = split_sentences(reviews).select("review_id", "sentence_no", exploded_tokens)
    return lookup_join(forms, lemmas, "form").select(
        "review_id",
        "sentence_no",
        (col("position") + 1).alias("token_no"),
        col("form").alias("token"),
        coalesce("lemma", "form").alias("lemma"),
    )
