"""Linear sentiment classifier over averaged word vectors."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    exp,
    isnotnull,
    lit,
    log,
    when,
)

from reviewlake.functions.ratings import LABELS
from reviewlake.functions.vectors import (
    from_matrix,
    project,
    to_matrix,
    get_vector_dimension,
)
from reviewlake.schema import WEIGHT_SCHEMA
from reviewlake.sources.tables import read_table, write_table
from reviewlake.text.preparation import TextPreprocessor

MAX_ITERATIONS = 100

_PREDICTION_COLUMNS = ("term_count", "prediction", "probability", "log_probabilities")


class EmptyTrainingSetError(ValueError):
    def __init__(self) -> None:
        super().__init__("There are no reviews to train the sentiment model on.")


@dataclass(frozen=True)
class SentimentModel:
    """Linear classifier with one intercept and one weight row per label. ``labels`` is sorted in ascending order."""

    labels: list[int]
    intercepts: list[float]
    weights: np.ndarray

    @classmethod
    def fit(cls, train: DataFrame) -> SentimentModel:
        """Fit an unregularised multinomial logistic regression on the ``label`` and ``avg_wordvec`` columns."""
        labels = sorted(row.label for row in train.select("label").distinct().collect())
        if not labels:
            raise EmptyTrainingSetError
        if len(labels) == 1:
            return cls(
                labels, [0.0], np.zeros((1, get_vector_dimension(train, "avg_wordvec")))
            )
        features_df = train.select(
            (array_position(lit(labels), col("label")) - 1).alias("label"),
            array_to_vector("avg_wordvec").alias("features"),
        )
        lr_model = LogisticRegression(family="multinomial", maxIter=MAX_ITERATIONS).fit(
            features_df
        )
        return cls(
            labels,
            lr_model.interceptVector.toArray().tolist(),
            lr_model.coefficientMatrix.toArray(),
        )

    @classmethod
    def undecided(cls, dimension: int) -> SentimentModel:
        """Return a zero-weight model for vectors of size ``dimension`` that gives all labels equal probability."""
        return cls(
            list(LABELS), [0.0] * len(LABELS), np.zeros((len(LABELS), dimension))
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SentimentModel:
        """Load a model from any directory containing a ``sentiment_weights`` table with one row per label."""
        table = (
            read_table(spark, folder, "sentiment_weights")
            .toArrow()
            .sort_by("class_label")
        )
        return cls(
            table["class_label"].to_pylist(),
            table["intercept"].to_pylist(),
            to_matrix(table["weights"]),
        )

    def save(self, spark: SparkSession, folder: str) -> DataFrame:
        """Save the coefficients, overwriting any existing ones, and return the stored table."""
        columns = {
            "class_label": self.labels,
            "intercept": self.intercepts,
            "weights": from_matrix(self.weights),
        }
        return write_table(
            spark.createDataFrame(pa.table(columns), WEIGHT_SCHEMA),
            folder,
            "sentiment_weights",
        )

    def score(
        self, documents_df: DataFrame, preparation: TextPreprocessor
    ) -> DataFrame:
        """Add ``term_count``, ``prediction``, its ``probability``, and per-label ``log_probabilities``.

        The last three are null when ``review_body`` has no terms. Ties resolve to the lowest label.
        """
        return self.scorer(preparation)(documents_df)

    def scorer(self, preparation: TextPreprocessor) -> Callable[[DataFrame], DataFrame]:
        """Return a function equivalent to :meth:`score` that reuses its lookup tables across batches."""
        preprocessor = preparation.projected(self.weights)
        return lambda df: self._with_verdict(preprocessor.with_mean_vector(df)).select(
            *df.columns, *_PREDICTION_COLUMNS
        )

    def score_prepared(self, prepared_df: DataFrame) -> DataFrame:
        """Like :meth:`score`, for rows that already have ``term_count`` and ``avg_wordvec``. Drops the vector."""
        passthrough_columns = prepared_df.drop("term_count", "avg_wordvec").columns
        projected_df = prepared_df.withColumn(
            "avg_wordvec", project("avg_wordvec", self.weights)
        )
        return self._with_verdict(projected_df).select(
            *passthrough_columns, *_PREDICTION_COLUMNS
        )

    def _with_verdict(self, projected_df: DataFrame) -> DataFrame:
        logits = [
            col("avg_wordvec")[index] + intercept
            for index, intercept in enumerate(self.intercepts)
        ]
        shifted_logits = {
            label: col("_scores")[index] - col("_best")
            for index, label in enumerate(self.labels)
        }
        log_probabilities = (
            shifted_logits.get(label, lit(-math.inf)) - log("_mass") for label in LABELS
        )
        prediction_columns = {
            "prediction": coalesce(
                *(when(logit == 0, label) for label, logit in shifted_logits.items())
            ),
            "probability": 1 / col("_mass"),
            "log_probabilities": when(isnotnull("_mass"), array(*log_probabilities)),
        }
        return (
            projected_df.withColumn(
                "_scores", when(col("term_count") > 0, array(*logits))
            )
            .withColumn("_best", array_max("_scores"))
            .withColumn("_mass", sum(map(exp, shifted_logits.values())))
            .withColumns(prediction_columns)
        )
