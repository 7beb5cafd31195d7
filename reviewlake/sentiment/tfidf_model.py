"""Sentiment classifier over TF-IDF features. Does not require word vectors."""

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StructType

from reviewlake.functions.vectors import to_sparse_vectors
from reviewlake.sentiment.model import MAX_ITERATIONS, EmptyTrainingSetError
from reviewlake.text.batches import TermBatch
from reviewlake.text.terms import TermExtractor
from reviewlake.text.vocabulary import collect_vocabulary

# L2 penalty. With one weight per term, an unregularised model could overfit the training set.
REGULARISATION = 0.02

_TFIDF_SCHEMA = (
    StructType().add("term_count", IntegerType()).add("features", VectorUDT())
)


def with_tfidf_features(
    df: DataFrame, extractor: TermExtractor, vocabulary_df: DataFrame
) -> DataFrame:
    """Add ``term_count`` and ``features``, a sparse vector with the TF-IDF weight of each vocabulary term."""
    vocabulary = collect_vocabulary(vocabulary_df)
    if not len(vocabulary):
        raise EmptyTrainingSetError
    vocabulary_bc = df.sparkSession.sparkContext.broadcast(vocabulary)

    def compute_tfidf(terms: TermBatch) -> pa.Array:
        offsets, indices, counts = terms.counts_per_row(
            *terms.located_in(vocabulary_bc.value["term"])
        )
        weights = counts * np.asarray(vocabulary_bc.value["idf"])[indices]
        features = to_sparse_vectors(
            len(vocabulary_bc.value), offsets, indices, weights
        )
        return pa.StructArray.from_arrays(
            [terms.lengths(), features], _TFIDF_SCHEMA.names
        )

    return extractor.with_summary(df, "_weighed", _TFIDF_SCHEMA, compute_tfidf).select(
        *df.columns, "_weighed.*"
    )


def fit_tfidf_model(train_df: DataFrame) -> LogisticRegressionModel:
    """Fit a multinomial logistic regression on the ``label`` and ``features`` columns."""
    estimator = LogisticRegression(
        family="multinomial",
        regParam=REGULARISATION,
        maxIter=MAX_ITERATIONS,
        standardization=False,
    )
    return estimator.fit(train_df)
