"""Recommender training with alternating least squares (ALS).

Every fit uses the same solver and the same initialisation, derived from a hash of the customer id. Data size affects
only the execution plan: whether factors are broadcast or shuffled, and how many salt buckets a hot key is split into.
"""

from collections.abc import Sequence
from functools import cached_property, partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    sqrt,
)

from reviewlake.functions.hashing import SEED
from reviewlake.functions.stats import total
from reviewlake.functions.vectors import dot
from reviewlake.operators.joins import (
    fits_broadcast,
    lookup_join,
    estimate_row_bytes,
    shuffle_join,
)
from reviewlake.recommender.model import Recommender
from reviewlake.recommender.normal_equations import RidgeConfig, solve_factors
from reviewlake.recommender.ratings import ENTITY_TYPES
from reviewlake.session import run_concurrently
from reviewlake.settings import BROADCAST_BYTES, HOT_KEY_ROWS
from reviewlake.workspace import checkpoint, stage

RANK = 10
ITERATIONS = 5
REGULARISATION = 0.01

_FLOAT_BYTES = 4


class TrainingSet:
    """Training ratings, partitioned once and reused across model fits. The input is scanned several times.

    Ids are scoped to their category, so a single fit is equivalent to fitting each category separately.
    """

    def __init__(self, train: DataFrame, rating_col: str = "int_star_rating"):
        ratings = train.select(
            "product_category",
            "customer_id",
            "product_id",
            col(rating_col).alias("rating"),
        )
        self._customers, self._products = run_concurrently(
            train.sparkSession,
            [partial(_RatingsSide, ratings, kind) for kind in ENTITY_TYPES],
        )

    def fit(
        self,
        rank: int = RANK,
        regularisation: float = REGULARISATION,
        iterations: int = ITERATIONS,
        penalty_per_id: float = 0.0,
    ) -> Recommender:
        """Alternately solve for the product and customer factors. Both factor tables include ``train_rows`` per id."""
        return self.fit_together(
            [RidgeConfig(rank, regularisation, penalty_per_id)], iterations
        )

    def fit_together(
        self, ridge_configs: Sequence[RidgeConfig], iterations: int = ITERATIONS
    ) -> Recommender:
        """Fit one independent model per config in shared passes, concatenating their factors in ``features``."""
        total_rank = sum(config.rank for config in ridge_configs)

        def update_factors(
            side: _RatingsSide, fixed_side: _RatingsSide, fixed_factors: DataFrame
        ) -> DataFrame:
            use_broadcast = fixed_side.fits_broadcast(total_rank, iterations)
            factors = side.solve(
                fixed_factors.select(*fixed_side.keys, "features"),
                use_broadcast,
                ridge_configs,
            )
            return factors.withColumn("features", col("features").cast("array<float>"))

        customer_factors = _init_random_factors(
            self._customers.counts, [config.rank for config in ridge_configs]
        )
        for _ in range(iterations):
            product_factors = update_factors(
                self._products, self._customers, customer_factors
            )
            customer_factors = update_factors(
                self._customers, self._products, product_factors
            )
        return Recommender(customer_factors, product_factors, total_rank)


def fold_in(
    model: Recommender, ratings: DataFrame, regularisation: float = REGULARISATION
) -> Recommender:
    """Solve for the factors of new customers who rated a known product, holding the product factors fixed.

    The returned model has the original products and only the new customers, whose factors are doubles.
    """
    product_factors = model.products.select(
        "product_category", "product_id", "features"
    )
    new_ratings = ratings.select(
        "product_category",
        "customer_id",
        "product_id",
        col("int_star_rating").alias("rating"),
    )
    for (kind, factors), join_type in zip(model.tables().items(), ("anti", "semi")):
        join_keys = ["product_category", f"{kind}_id"]
        new_ratings = lookup_join(
            new_ratings, factors.select(join_keys), join_keys, join_type
        )
    customer_side = _RatingsSide(stage(new_ratings), "customer")
    customer_factors = customer_side.solve(
        product_factors,
        fits_broadcast(product_factors),
        [RidgeConfig(model.rank, regularisation)],
    )
    return Recommender(customer_factors, model.products, model.rank)


class _RatingsSide:
    """Ratings keyed by either customer or product, with hot keys salted to mitigate skew."""

    def __init__(self, ratings: DataFrame, kind: str):
        self._spark = ratings.sparkSession
        self.keys = ["product_category", f"{kind}_id"]
        self._gathering = Lock()
        num_salts = ceil(count("*") / HOT_KEY_ROWS.of(self._spark)).alias("salts")
        self.counts = ratings.groupBy(self.keys).agg(num_salts)
        agg_exprs = (
            count("*"),
            total(estimate_row_bytes(self.counts)),
            count_if(col("salts") > 1),
        )
        self._ids, self._key_bytes, self._hot_ids = self.counts.agg(
            *agg_exprs
        ).collect()[0]
        if self._hot_ids:
            with_salt_counts = lookup_join(
                ratings, checkpoint(self.counts.filter("salts > 1")), self.keys
            ).fillna(1, "salts")
            self._ratings = stage(
                with_salt_counts.withColumn(
                    "salt", monotonically_increasing_id() % col("salts")
                )
            )
        else:
            self._ratings = ratings.withColumns({"salts": lit(1), "salt": lit(0)})

    def fits_broadcast(self, rank: int, iterations: int) -> bool:
        """Return whether this side's factors are small enough to broadcast in every iteration.

        Every broadcast passes through the driver, so the size limit applies to the total across iterations.
        """
        return iterations * (
            self._key_bytes + self._ids * rank * _FLOAT_BYTES
        ) <= BROADCAST_BYTES.of(self._spark)

    def solve(
        self,
        fixed_factors: DataFrame,
        use_broadcast: bool,
        ridge_configs: Sequence[RidgeConfig],
    ) -> DataFrame:
        """Solve for this side's factors given the other side's ``fixed_factors``.

        With ``use_broadcast``, the fixed factors are broadcast to the pre-partitioned ratings to avoid a shuffle.
        """
        join_keys = fixed_factors.columns[:-1]
        if use_broadcast:
            with self._gathering:
                observations = self._gathered.join(broadcast(fixed_factors), join_keys)
        else:
            observations = self._gather(
                shuffle_join(self._ratings, fixed_factors, join_keys, "inner")
            )
        observations = observations.select(*self.keys, "salts", "rating", "features")
        return solve_factors(
            observations, self.keys, ridge_configs, self._hot_ids > 0
        ).drop("salts")

    @cached_property
    def _gathered(self) -> DataFrame:
        return checkpoint(self._gather(self._ratings))

    def _gather(self, ratings: DataFrame) -> DataFrame:
        return ratings.repartition(*self.keys, "salt").sortWithinPartitions(self.keys)


def _init_random_factors(customers: DataFrame, ranks: Sequence[int]) -> DataFrame:
    """Concatenate one unit vector per rank into ``features``. Each depends only on the customer id and its rank."""
    noise_expr = f"transform(sequence(1, {max(ranks)}), position -> double(xxhash64(customer_id, position, {SEED})))"
    norms = {f"length_{rank}": sqrt(dot("noise", "noise", rank)) for rank in ranks}
    unit_vectors = (
        expr(
            f"transform(slice(noise, 1, {rank}), value -> float(value / length_{rank}))"
        )
        for rank in ranks
    )
    return (
        customers.withColumn("noise", expr(noise_expr))
        .withColumns(norms)
        .withColumn("features", concat(*unit_vectors))
    )
