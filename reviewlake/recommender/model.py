"""A matrix factorisation model that predicts a rating as the dot product of customer and product factors."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reviewlake.functions.vectors import dot, get_vector_dimension
from reviewlake.operators.joins import lookup_join
from reviewlake.recommender.ratings import DEFAULT_CATEGORY, ENTITY_TYPES
from reviewlake.session import run_concurrently
from reviewlake.sources.tables import read_table, write_table


@dataclass(frozen=True)
class Recommender:
    """Customer and product factor tables, each with ``product_category``, an id and ``features`` of length ``rank``."""

    customers: DataFrame
    products: DataFrame
    rank: int

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, category: str = DEFAULT_CATEGORY
    ) -> Recommender:
        """Load a single-category model from the ``customer_factors`` and ``product_factors`` tables in ``folder``."""
        customers, products = (
            read_table(spark, folder, f"{entity_type}_factors").withColumn(
                "product_category", lit(category)
            )
            for entity_type in ENTITY_TYPES
        )
        return cls(customers, products, get_vector_dimension(products, "features"))

    def save(self, folder: str) -> None:
        writes = [
            partial(write_table, factors_df, folder, f"{entity_type}_factors")
            for entity_type, factors_df in self.tables().items()
        ]
        run_concurrently(self.customers.sparkSession, writes)

    def tables(self) -> dict[str, DataFrame]:
        return dict(zip(ENTITY_TYPES, (self.customers, self.products)))

    def for_first_customers(self, count: int) -> Recommender:
        """Return a copy of the model restricted to the ``count`` customers with the smallest ids."""
        return replace(
            self, customers=self.customers.orderBy("customer_id").limit(count)
        )

    def predict(self, ratings: DataFrame) -> DataFrame:
        """Add ``prediction``, not clipped to the rating scale; null if the customer or the product is unknown."""
        return self.predict_each(ratings, {"prediction": self.rank})

    def predict_each(self, ratings: DataFrame, ranks: Mapping[str, int]) -> DataFrame:
        """Like :meth:`predict`, for several models whose factor vectors are concatenated.

        ``ranks`` maps each model's output column to its rank, in concatenation order.
        """
        joined_df = ratings
        for entity_type, factors_df in self.tables().items():
            join_keys = ["product_category", f"{entity_type}_id"]
            joined_df = lookup_join(
                joined_df,
                factors_df.select(*join_keys, col("features").alias(f"_{entity_type}")),
                join_keys,
            )
        offsets = dict(zip(ranks, accumulate(ranks.values(), initial=0)))
        predictions = (
            dot("_customer", "_product", rank, offsets[name]).alias(name)
            for name, rank in ranks.items()
        )
        return joined_df.select(*ratings.columns, *predictions)
