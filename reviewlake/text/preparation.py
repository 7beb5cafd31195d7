"""Text preprocessing for the sentiment model: a lemma dictionary and word vectors, saved and loaded together."""

from __future__ import annotations

from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    count_distinct,
    expr,
    greatest,
    inline,
    lit,
    transform,
)

from reviewlake.functions.vectors import project, to_matrix, get_vector_dimension
from reviewlake.operators.joins import fits_broadcast, lookup_join
from reviewlake.session import run_concurrently
from reviewlake.settings import LEXICON_BYTES
from reviewlake.sources.tables import read_table, write_table
from reviewlake.text.batches import TermBatch
from reviewlake.text.terms import (
    BAG_OF_WORDS_TYPE,
    DOCUMENT_ID_COLUMN,
    TermExtractor,
    with_document_ids,
)
from reviewlake.workspace import checkpoint, stage

_MEAN_VECTOR_SCHEMA = "struct<term_count:int,known_count:int,avg_wordvec:array<double>>"


class TextPreprocessor:
    """Converts review bodies to document vectors."""

    def __init__(self, extractor: TermExtractor, vectors: DataFrame):
        self.extractor = extractor
        self.vectors = vectors

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TextPreprocessor:
        """Load a preprocessor from any folder containing the ``lemma_forms`` and ``word_vectors`` tables."""
        return cls(
            TermExtractor(read_table(spark, folder, "lemma_forms")),
            read_table(spark, folder, "word_vectors"),
        )

    def save(self, folder: str) -> None:
        tables = {"lemma_forms": self.extractor.lemmas, "word_vectors": self.vectors}
        writes = [partial(write_table, df, folder, name) for name, df in tables.items()]
        run_concurrently(self.vectors.sparkSession, writes)

    def projected(self, weights: np.ndarray) -> TextPreprocessor:
        """Return a copy with each word vector replaced by its dot products with the rows of ``weights``.

        Averaging and projection commute, so a linear model only needs to sum one value per word and class.
        """
        vectors = self.vectors.withColumn("vector", project("vector", weights))
        return TextPreprocessor(self.extractor, checkpoint(vectors))

    def with_mean_vector(self, documents: DataFrame) -> DataFrame:
        """Add the ``term_count``, ``known_count`` and ``avg_wordvec`` columns.

        Out-of-vocabulary terms count as zero vectors in the mean. A document without terms gets a zero vector.
        """
        broadcast = self._table
        if broadcast is None:
            return self._with_joined_mean_vector(documents).drop("bag")
        summarised = self.extractor.with_summary(
            documents,
            "_mean",
            _MEAN_VECTOR_SCHEMA,
            lambda terms: terms.mean_vectors(*broadcast.value),
        )
        return summarised.select(*documents.columns, "_mean.*")

    def with_bag_and_mean_vector(self, documents: DataFrame) -> DataFrame:
        """Add the ``bag`` column and the :meth:`with_mean_vector` columns in a single pass over the text."""
        broadcast = self._table
        if broadcast is None:
            return self._with_joined_mean_vector(documents)

        def compute_bag_and_mean(terms: TermBatch) -> pa.Array:
            return pa.StructArray.from_arrays(
                [terms.bags(), terms.mean_vectors(*broadcast.value)], ["bag", "mean"]
            )

        summarised = self.extractor.with_summary(
            documents,
            "_both",
            f"struct<bag:{BAG_OF_WORDS_TYPE},mean:{_MEAN_VECTOR_SCHEMA}>",
            compute_bag_and_mean,
        )
        return summarised.select(*documents.columns, "_both.bag", "_both.mean.*")

    def unknown_terms(self, documents: DataFrame) -> DataFrame:
        """Return out-of-vocabulary terms with their count, distinct review count and ``share`` of all occurrences."""
        broadcast = self._table

        def find_candidates(terms: TermBatch) -> pa.Array:
            oov_candidates = terms.without(broadcast.value[0]) if broadcast else terms
            return pa.StructArray.from_arrays(
                [terms.lengths(), oov_candidates.bags()], ["length", "bag"]
            )

        candidates = self.extractor.with_summary(
            documents,
            "found",
            f"struct<length:int,bag:{BAG_OF_WORDS_TYPE}>",
            find_candidates,
        )
        candidates = stage(candidates.select("review_id", "found.*"))
        entries = candidates.select("review_id", inline("bag"))
        if broadcast is None:
            entries = lookup_join(
                entries, self.vectors.select(col("token").alias("term")), "term", "anti"
            )
        counts = F.sum("tf").alias("total_count"), count_distinct("review_id").alias(
            "review_count"
        )
        share = col("total_count") / candidates.agg(F.sum("length")).scalar()
        return entries.groupBy("term").agg(*counts).withColumn("share", share)

    @cached_property
    def _table(self) -> Broadcast | None:
        if not fits_broadcast(self.vectors, LEXICON_BYTES):
            return None
        table = self.vectors.toArrow()
        tokens = table["token"].combine_chunks()
        vectors = to_matrix(table["vector"], dtype=None)
        return self.vectors.sparkSession.sparkContext.broadcast((tokens, vectors))

    def _with_joined_mean_vector(self, documents: DataFrame) -> DataFrame:
        dimension = get_vector_dimension(self.vectors, "vector")
        bags = with_document_ids(self.extractor.with_bag(documents))
        vectors = self.vectors.withColumnRenamed("token", "term")
        sum_exprs = ", ".join(
            f"sum(tf * double(vector[{position}]))" for position in range(dimension)
        )
        vector_sums = (
            lookup_join(
                bags.select(DOCUMENT_ID_COLUMN, inline("bag")), vectors, "term", "inner"
            )
            .groupBy(DOCUMENT_ID_COLUMN)
            .agg(
                F.sum("tf").cast("int").alias("_known"),
                expr(f"array({sum_exprs})").alias("_sums"),
            )
        )
        term_count = aggregate("bag.tf", lit(0), lambda acc, tf: acc + tf)
        sums_or_zeros = coalesce("_sums", array_repeat(lit(0.0), dimension))
        return (
            bags.select(
                DOCUMENT_ID_COLUMN,
                *documents.columns,
                "bag",
                term_count.alias("term_count"),
            )
            .join(vector_sums, DOCUMENT_ID_COLUMN, "left")
            .select(
                *documents.columns,
                "bag",
                "term_count",
                coalesce("_known", lit(0)).alias("known_count"),
                transform(
                    sums_or_zeros, lambda x: x / greatest("term_count", lit(1))
                ).alias("avg_wordvec"),
            )
        )
