"""Word embeddings trained on the review corpus.

Words that occur in similar contexts get similar vectors. The method is a truncated SVD of the word-context positive
pointwise mutual information (PPMI) matrix, which Levy, Goldberg and Dagan (2015) found to match skip-gram. It makes
two passes over the text and otherwise only aggregates counts, so the result is independent of partitioning. MLlib's
skip-gram would transfer the whole model to and from every task, and lose quality as the number of tasks grows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    least,
    lit,
    log,
    pmod,
    signum,
    stack,
    struct,
    xxhash64,
)

from reviewlake.functions.vectors import from_matrix, slices, to_matrix, vector_sum
from reviewlake.operators.joins import lookup_join
from reviewlake.session import session_defaults
from reviewlake.text.batches import TermBatch
from reviewlake.text.terms import TermExtractor
from reviewlake.text.vocabulary import fit_vocabulary
from reviewlake.workspace import checkpoint

VECTOR_LENGTH = 100
MIN_COUNT = 5
WINDOW = 2

# Context distribution smoothing: context counts are raised to this power to reduce PMI's bias towards rare words.
SMOOTHING = 0.75

# Context words are feature-hashed into this many columns with random signs. This approximately preserves angles
# between words and makes the size of the matrix to decompose independent of the vocabulary.
SKETCH_COLUMNS = 1024

# Sketches get denser as the corpus grows, so cap the size in bytes of the Arrow batches sent to Python workers.
_SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def learn_word_vectors(
    documents: DataFrame,
    extractor: TermExtractor,
    length: int = VECTOR_LENGTH,
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Train a unit-norm ``vector`` for each ``token`` that occurs at least ``min_count`` times.

    The vocabulary size is not capped. Rarer words are excluded because they have too few contexts to be informative.
    Words without a positive PMI for any context also get no vector.
    """
    with session_defaults(documents.sparkSession, _SMALL_BATCHES):
        counts = extractor.count_terms(documents).filter(
            col("total_count") >= min_count
        )
        vocabulary = fit_vocabulary(counts, size=None)
        sketches = checkpoint(
            _build_sketches(
                checkpoint(_count_cooccurrences(documents, extractor)), vocabulary
            )
        )
        return checkpoint(
            _project_sketches(sketches, _compute_svd_projection(sketches, length))
        )


def _count_cooccurrences(documents: DataFrame, extractor: TermExtractor) -> DataFrame:
    """Count co-occurrences of each unordered term pair (``low``, ``high``) within ``WINDOW`` positions."""

    def count_pairs(terms: TermBatch, _: pa.RecordBatch) -> pa.Table:
        codes = terms.codes.astype(np.int64)
        width = max(len(terms.words), 1)
        pairs = []
        for offset in range(1, WINDOW + 1):
            left = codes[:-offset]
            right = codes[offset:]
            same_document = terms.rows[:-offset] == terms.rows[offset:]
            pairs.append(
                (np.minimum(left, right) * width + np.maximum(left, right))[
                    same_document
                ]
            )
        distinct, counts = np.unique(np.concatenate(pairs), return_counts=True)
        return pa.table(
            [*map(terms.words.take, np.divmod(distinct, width)), counts],
            ["one", "other", "pairs"],
        )

    partial_counts = extractor.map_batches(
        documents, count_pairs, "one string, other string, pairs bigint"
    )
    pair_key = least("one", "other").alias("low"), greatest("one", "other").alias(
        "high"
    )
    return partial_counts.groupBy(*pair_key).agg(F.sum("pairs").alias("pairs"))


def _build_sketches(pairs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Hash each vocabulary word's PPMI row into a sparse sketch of at most ``SKETCH_COLUMNS`` entries."""
    smoothed = F.pow("total_count", SMOOTHING)
    context_prob = smoothed / vocabulary.agg(F.sum(smoothed)).scalar()
    words = vocabulary.select(col("term").alias("word"), "total_count")
    contexts = vocabulary.select(
        col("term").alias("neighbour"), "term_index", context_prob.alias("chance")
    )
    symmetric_pairs = pairs.select(
        stack(lit(2), "low", "high", "high", "low").alias("word", "neighbour"), "pairs"
    )
    expected_pairs = 2 * WINDOW * col("total_count") * col("chance")
    return (
        lookup_join(
            lookup_join(symmetric_pairs, words, "word", "inner"),
            contexts,
            "neighbour",
            "inner",
        )
        .withColumn("information", log(col("pairs") / expected_pairs))
        .filter(col("information") > 0)
        .groupBy("word", pmod("term_index", lit(SKETCH_COLUMNS)).alias("column"))
        .agg(F.sum(signum(xxhash64("neighbour")) * col("information")).alias("value"))
        .groupBy("word")
        .agg(collect_list(struct("column", "value")).alias("entries"))
    )


def _compute_svd_projection(sketches: DataFrame, length: int) -> np.ndarray:
    """Return the top right singular vectors, scaled so that projecting the sketches yields ``U * sqrt(S)``."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((SKETCH_COLUMNS, SKETCH_COLUMNS))
        for batch in batches:
            gram += _gram(batch["entries"])
        yield pa.record_batch(
            {"column": np.arange(SKETCH_COLUMNS), "products": from_matrix(gram)}
        )

    partial_grams = sketches.mapInArrow(
        compute_partial_gram, "column bigint, products array<double>"
    )
    summed = partial_grams.groupBy("column").agg(
        vector_sum("products").alias("products")
    )
    gram = to_matrix(summed.toArrow().sort_by("column")["products"])
    if not gram.any():
        return np.zeros((SKETCH_COLUMNS, length))
    eigenvalues, eigenvectors = (
        array[..., ::-1][..., :length] for array in np.linalg.eigh(gram)
    )
    signs = np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), np.arange(length)]
    )
    return eigenvectors * signs / np.maximum(eigenvalues, 1e-9 * eigenvalues[0]) ** 0.25


def _gram(entries: pa.ListArray) -> np.ndarray:
    """Compute the Gram matrix of a batch of sketches."""
    return sum(rows.T @ rows for rows in map(_dense, slices(entries)))


def _project_sketches(sketches: DataFrame, projection: np.ndarray) -> DataFrame:
    """Multiply each sketch by ``projection`` and return a unit-norm ``vector`` per ``token``."""

    def embed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slices(batch):
                vectors = _dense(chunk["entries"]) @ projection
                norms = np.linalg.norm(vectors, axis=1, keepdims=True)
                unit_vectors = (vectors / np.where(norms > 0, norms, 1)).astype(
                    np.float32
                )
                yield pa.record_batch(
                    {"token": chunk["word"], "vector": from_matrix(unit_vectors)}
                )

    return sketches.mapInArrow(embed, "token string, vector array<float>")


def _dense(entries: pa.ListArray) -> np.ndarray:
    matrix = np.zeros((len(entries), SKETCH_COLUMNS))
    columns, values = entries.flatten().flatten()
    matrix[entries.value_parent_indices(), columns] = values
    return matrix
