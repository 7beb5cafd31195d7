"""Evaluation metrics for recommenders and their baselines."""

from collections.abc import Sequence
from decimal import Decimal
from functools import partial
from itertools import accumulate, product
from math import log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from reviewlake.functions.stats import root_mean_square, total
from reviewlake.operators.joins import lookup_join
from reviewlake.operators.sampling import select_split
from reviewlake.recommender.als import TrainingSet
from reviewlake.recommender.model import Recommender
from reviewlake.recommender.normal_equations import RidgeConfig
from reviewlake.recommender.ranking import LIST_LENGTH, top_products
from reviewlake.recommender.ratings import ENTITY_TYPES
from reviewlake.session import run_concurrently
from reviewlake.workspace import checkpoint

MIN_RELEVANT_RATING = 4
RANKS = (10, 20)
REGULARISATIONS = (Decimal("0.01"), Decimal("0.1"), Decimal("1"))

_TRIAL_SCHEMA = """
    factor_rank int, reg_param decimal(3,2), train_rows bigint, scored_rows bigint,
    train_rmse double, test_rmse double, is_best boolean
"""


def compute_prediction_error(
    predictions_df: DataFrame, *group_cols: Column | str
) -> DataFrame:
    """Return the number of scored and cold-start rows per group, and the ``rmse`` of the scored rows."""
    return predictions_df.groupBy(*group_cols).agg(
        count("prediction").alias("scored_rows"),
        count_if(isnull("prediction")).alias("cold_rows"),
        _rmse(col("prediction")).alias("rmse"),
    )


def compute_baseline_errors(ratings: DataFrame) -> DataFrame:
    """Return the test RMSE of the global, product and customer mean baselines, fitted on the train split.

    Cold-start rows are dropped for all three, so the results are comparable with a recommender's.
    """
    train_df = select_split(ratings, "train")
    test_df = select_split(ratings, "test")
    for entity_type in ENTITY_TYPES:
        join_keys = ["product_category", f"{entity_type}_id"]
        means_df = train_df.groupBy(join_keys).agg(
            avg("int_star_rating").alias(f"{entity_type}_mean")
        )
        test_df = lookup_join(test_df, checkpoint(means_df), join_keys)
    test_df = test_df.withColumn(
        "global_mean", train_df.agg(avg("int_star_rating")).scalar()
    )

    is_warm_start = isnotnull("customer_mean") & isnotnull("product_mean")
    errors = [
        struct(
            lit(predictor).alias("predictor"),
            count_if(is_warm_start).alias("scored_rows"),
            count_if(~is_warm_start).alias("dropped_rows"),
            _rmse(when(is_warm_start, col(predictor))).alias("rmse"),
        )
        for predictor in ("global_mean", "product_mean", "customer_mean")
    ]
    return test_df.agg(array(*errors).alias("errors")).select(inline("errors"))


def run_grid_search(
    ratings: DataFrame,
    ranks: Sequence[int] = RANKS,
    regularisations: Sequence[Decimal] = REGULARISATIONS,
) -> DataFrame:
    """Fit a model per rank and regularisation and flag the lowest test RMSE. Ties go to the simpler model."""
    param_grid = {
        f"_trial_{index}": params
        for index, params in enumerate(product(ranks, regularisations))
    }
    ridge_configs = [
        RidgeConfig(rank, float(reg_param)) for rank, reg_param in param_grid.values()
    ]
    models = TrainingSet(select_split(ratings, "train")).fit_together(ridge_configs)
    predictions_df = models.predict_each(
        ratings, {name: rank for name, (rank, _) in param_grid.items()}
    )

    def build_trial_metrics(name: str) -> Column:
        train_prediction, test_prediction = (
            when(col("side") == split, col(name)) for split in ("train", "test")
        )
        return struct(
            count(train_prediction).alias("train_rows"),
            count(test_prediction).alias("scored_rows"),
            _rmse(train_prediction).alias("train_rmse"),
            _rmse(test_prediction).alias("test_rmse"),
        ).alias(name)

    metrics = (
        predictions_df.agg(*map(build_trial_metrics, param_grid))
        .collect()[0]
        .asDict(recursive=True)
    )
    trials = [
        {"factor_rank": rank, "reg_param": reg_param, **metrics[name]}
        for name, (rank, reg_param) in param_grid.items()
    ]
    scored_trials = [trial for trial in trials if trial["scored_rows"]]
    best_trial = min(
        scored_trials,
        key=lambda trial: (
            trial["test_rmse"],
            trial["factor_rank"],
            -trial["reg_param"],
        ),
        default=None,
    )
    table = pa.Table.from_pylist(
        [{**trial, "is_best": trial is best_trial} for trial in trials]
    )
    return ratings.sparkSession.createDataFrame(table, _TRIAL_SCHEMA)


def compute_ranking_metrics(
    model: Recommender, ratings: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return precision, recall and NDCG at ``k`` on the test split for the model and a popularity baseline.

    Products that a customer rated in the train split are neither recommended nor counted as relevant. Metrics are
    averaged over the model's customers who have at least one relevant product.
    """
    pair_keys = ["customer_id", "product_id"]
    is_train = col("side") == "train"
    pairs_df = ratings.groupBy(pair_keys).agg(
        (~bool_or(is_train) & (F.max("int_star_rating") >= MIN_RELEVANT_RATING)).alias(
            "hit"
        )
    )
    relevant_df = checkpoint(pairs_df.filter("hit"))
    eval_customers_df = checkpoint(
        model.customers.join(relevant_df.groupBy("customer_id").count(), "customer_id")
    )
    customer_count = eval_customers_df.count()

    train_df = ratings.filter(is_train)
    product_counts_df = model.products.join(
        train_df.groupBy("product_id").count(), "product_id", "left"
    )
    popularity_df = checkpoint(
        product_counts_df.withColumn(
            "features", array(zeroifnull("count").cast("double"))
        )
    )
    rankers = {
        "saved_model": Recommender(eval_customers_df, model.products, model.rank),
        "popularity": Recommender(
            eval_customers_df.withColumn("features", lit([1.0])), popularity_df, rank=1
        ),
    }
    ideal_dcg = lit(list(accumulate(1 / log2(position + 2) for position in range(k))))
    hit_weights = {
        "precision": lit(1 / k),
        "recall": 1 / col("count"),
        "ndcg": 1
        / F.log2(col("place") + 1)
        / ideal_dcg[least("count", lit(k)).cast("int") - 1],
    }

    def evaluate_ranker(name: str) -> DataFrame:
        top_k_df = top_products(rankers[name], k, seen=train_df)
        labelled_df = top_k_df.join(
            relevant_df.join(
                eval_customers_df.select("customer_id", "count"), "customer_id"
            ),
            pair_keys,
            "left",
        )
        means = (
            try_divide(total(when(col("hit"), weight)), lit(customer_count))
            for weight in hit_weights.values()
        )
        metrics_df = labelled_df.agg(
            lit(name),
            lit(customer_count).cast("bigint"),
            count_distinct("product_id"),
            *means,
        )
        return metrics_df.toDF(
            "ranker",
            "customer_count",
            "product_count",
            *(f"{metric}_at_{k}" for metric in hit_weights),
        )

    return DataFrame.union(
        *run_concurrently(
            ratings.sparkSession, [partial(evaluate_ranker, name) for name in rankers]
        )
    )


def _rmse(prediction: Column) -> Column:
    return root_mean_square(prediction - col("int_star_rating"))
