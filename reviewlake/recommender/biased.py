"""Biased matrix factorisation: fit customer and product biases first, then factorise the residuals."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, concat, count, expr, lit, when

from reviewlake.functions.vectors import dot
from reviewlake.operators.joins import lookup_join
from reviewlake.recommender.als import TrainingSet
from reviewlake.recommender.model import Recommender
from reviewlake.recommender.ratings import RATING_SCALE
from reviewlake.sources.tables import write_table
from reviewlake.workspace import checkpoint, stage

# Shrink each bias towards zero, as if its id had this many additional ratings with zero residual.
BIAS_DAMPING = 5.0
BIAS_PASSES = 2

# The fixed L2 penalty keeps the factors of ids with few ratings near zero to prevent overfitting.
RANK = 4
PENALTY_PER_ID = 15.0


@dataclass(frozen=True)
class BiasedRecommender:
    """A global ``mean`` rating (``None`` if there were no ratings) and ``factors`` tables with a ``bias`` per id."""

    mean: float | None
    factors: Recommender

    @classmethod
    def fit(cls, train: DataFrame) -> BiasedRecommender:
        """Fit the global mean, biases and factors. ``train`` is scanned several times, so it should be staged."""
        global_mean = train.agg(avg("int_star_rating")).collect()[0][0]
        centred = train.withColumn(
            "residual", col("int_star_rating") - lit(global_mean or 0.0)
        )
        biases: dict[str, DataFrame] = {}
        for kind in ("product", "customer") * BIAS_PASSES:
            biases.pop(kind, None)
            bias = F.sum("residual") / (count("*") + BIAS_DAMPING)
            biases[kind] = checkpoint(
                _subtract_biases(centred, biases)
                .groupBy(_get_join_keys(kind))
                .agg(bias.alias("bias"))
            )

        residuals = stage(
            _subtract_biases(centred, biases).select(
                *_get_join_keys("customer"), "product_id", "residual"
            )
        )
        residual_model = TrainingSet(residuals, "residual").fit(
            RANK, regularisation=0.0, penalty_per_id=PENALTY_PER_ID
        )
        tables = (
            checkpoint(df.join(biases[kind], _get_join_keys(kind)))
            for kind, df in residual_model.tables().items()
        )
        return cls(global_mean, Recommender(*tables, RANK))

    def save(self, folder: str) -> None:
        """Write both factor tables, including biases, and the ``mean_rating`` table, overwriting existing ones."""
        self.factors.save(folder)
        single_row = self.factors.customers.sparkSession.range(1, numPartitions=1)
        write_table(
            single_row.select(lit(self.mean).cast("double").alias("mean")),
            folder,
            "mean_rating",
        )

    def predict(self, ratings: DataFrame) -> DataFrame:
        """Add columns for both biases, the ``interaction`` and the clipped ``prediction``. Unknown ids contribute 0."""
        joined = ratings
        for kind, df in self.factors.tables().items():
            lookup = df.select(
                *_get_join_keys(kind),
                col("bias").alias(f"{kind}_bias"),
                col("features").alias(f"_{kind}"),
            )
            joined = lookup_join(joined, lookup, _get_join_keys(kind))
        component_cols = ["customer_bias", "product_bias", "interaction"]
        with_components = joined.withColumn(
            "interaction", dot("_customer", "_product", RANK)
        ).fillna(0.0, component_cols)
        low, high = map(lit, RATING_SCALE)
        unclipped = lit(self.mean).cast("double") + sum(map(col, component_cols))
        prediction = (
            when(unclipped < low, low).when(unclipped > high, high).otherwise(unclipped)
        )
        return with_components.select(
            *ratings.columns, *component_cols, prediction.alias("prediction")
        )

    def for_ranking(self) -> Recommender:
        """Return a ``Recommender`` with augmented factors whose dot products equal the unclipped predictions."""
        one, bias = lit(1.0), col("bias")
        bias_terms = array(one, bias + lit(self.mean)), array(bias, one)
        pairs = zip(self.factors.tables().values(), bias_terms)
        return Recommender(
            *(
                df.withColumn("features", concat("features", terms))
                for df, terms in pairs
            ),
            RANK + 2,
        )


def _get_join_keys(kind: str) -> list[str]:
    return ["product_category", f"{kind}_id"]


def _subtract_biases(ratings: DataFrame, biases: dict[str, DataFrame]) -> DataFrame:
    for kind, bias_df in biases.items():
        joined = lookup_join(ratings, bias_df, _get_join_keys(kind))
        ratings = joined.withColumn("residual", expr("residual - bias")).drop("bias")
    return ratings
