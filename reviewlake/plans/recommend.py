"""Train the recommender from the lake and generate top product recommendations for each customer."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit

from reviewlake.operators.joins import lookup_join
from reviewlake.operators.sampling import select_split
from reviewlake.periods import HISTORY, DateLike, Period
from reviewlake.plans import defaults
from reviewlake.plans.reporting import log_rows
from reviewlake.recommender.als import TrainingSet, fold_in
from reviewlake.recommender.biased import BiasedRecommender
from reviewlake.recommender.evaluation import (
    compute_baseline_errors,
    compute_prediction_error,
)
from reviewlake.recommender.model import Recommender
from reviewlake.recommender.ranking import nest_recommendations, top_products
from reviewlake.recommender.ratings import (
    DEFAULT_CATEGORY,
    id_table,
    select_ratings,
    with_cold_start_flags,
    with_dense_ids,
)
from reviewlake.session import run_concurrently
from reviewlake.sources.lake import LakeTable
from reviewlake.sources.tables import write_table
from reviewlake.workspace import stage

log = logging.getLogger(__name__)

SAMPLE_CUSTOMERS = 3

_LIST_COLUMNS = (
    "customer_id",
    "int_customer_id",
    "place",
    "product_id",
    "int_product_id",
    "product_title",
    "score",
)


def fit(ratings: DataFrame) -> Recommender:
    """Fit the default model on the train split of ``ratings``."""
    return TrainingSet(select_split(ratings, "train")).fit()


def recommend(
    spark: SparkSession,
    lake: str = defaults.LAKE_DIR,
    output: str = defaults.RECOMMENDATIONS_DIR,
    table: str = defaults.TABLE_NAME,
    start: DateLike = HISTORY.start,
    end: DateLike = HISTORY.end,
    *,
    category: str = DEFAULT_CATEGORY,
    raw_ratings: bool = False,
) -> DataFrame:
    """Train on one category's ratings from ``start`` to ``end`` and return recommendations ordered by customer.

    Overwrites the model, its test error, the recommendations with product titles, and a nested sample for a few
    customers under ``output``. With ``raw_ratings``, training also uses ratings outside 1 to 5, including the -1
    sentinel for unparseable values.
    """
    reviews = LakeTable(spark, f"{lake}/{table}").read(Period.of(start, end))
    ratings = stage(
        select_ratings(reviews, category, raw_ratings).drop("review_id", "review_date")
    )
    min_title = F.min("product_title").alias("product_title")
    id_tasks = partial(id_table, ratings, "customer"), partial(
        id_table, ratings, "product", min_title
    )
    model, *id_tables = run_concurrently(spark, [partial(fit, ratings), *id_tasks])

    top_products_df, rmse, _ = run_concurrently(
        spark,
        [
            lambda: stage(top_products(model)),
            lambda: evaluate_test_rmse(
                model.predict(select_split(ratings, "test")), output
            ),
            lambda: model.save(output),
        ],
    )
    enriched_df = with_dense_ids(top_products_df, *id_tables).select(
        *_LIST_COLUMNS, lit(rmse).cast("double").alias("test_rmse")
    )
    recommendations = write_table(enriched_df, output, "recommendations")

    sample_customers = broadcast(model.for_first_customers(SAMPLE_CUSTOMERS).customers)
    sample_df = write_table(
        nest_recommendations(
            recommendations.join(sample_customers, "customer_id", "semi")
        ),
        output,
        "sample_lists",
    )
    log_rows("Lists of the first customers", sample_df, width=600)
    return recommendations.orderBy("customer_id", "place")


def evaluate_test_rmse(predictions: DataFrame, output: str) -> float | None:
    """Return the test RMSE excluding cold starts. Also logs it and writes it to the ``test_error`` table."""
    scored_count, cold_start_count, rmse = write_table(
        compute_prediction_error(predictions), output, "test_error"
    ).collect()[0]
    log.info(
        "Test RMSE is %s over %d ratings; %d cold-start ratings were left out",
        rmse,
        scored_count,
        cold_start_count,
    )
    return rmse


def recommend_with_biases(ratings: DataFrame, output: str) -> DataFrame:
    """Fit the model with bias terms on staged ratings and return all ratings with their predictions.

    Overwrites the model, ``test_errors`` (which includes the mean-predictor baselines) and ``top_products`` under
    ``output``.
    """
    model = BiasedRecommender.fit(select_split(ratings, "train"))
    predictions = stage(model.predict(ratings))

    def write_test_errors() -> None:
        test_df = select_split(with_cold_start_flags(predictions), "test")
        masked_df = test_df.withColumn(
            "prediction", expr("if(cold_customer OR cold_product, null, prediction)")
        )
        model_errors = compute_prediction_error(masked_df).select(
            lit("biases_and_vectors"), "*"
        )
        log_rows(
            "Test errors",
            write_table(
                compute_baseline_errors(ratings).union(model_errors),
                output,
                "test_errors",
            ),
        )

    def write_recommendations() -> None:
        write_table(top_products(model.for_ranking()), output, "top_products")

    run_concurrently(
        ratings.sparkSession,
        [write_test_errors, write_recommendations, partial(model.save, output)],
    )
    return predictions


def recommend_for_new_customers(
    model: Recommender, ratings: DataFrame, output: str
) -> DataFrame:
    """Fold in customers missing from the model using their own ratings, and return their recommendations.

    Their latent factors overwrite the ``new_customer_factors`` table under ``output``. The model is not modified.
    """
    extended_model = fold_in(model, ratings)
    factors = extended_model.customers.select(
        "customer_id", col("features").cast("array<float>")
    )
    write_table(factors, output, "new_customer_factors")
    rating_counts = extended_model.customers.select(
        "customer_id", col("train_rows").alias("rating_count")
    )
    return (
        top_products(extended_model)
        .drop("product_category")
        .join(rating_counts, "customer_id")
    )


def recommend_all_categories(reviews: DataFrame, output: str) -> DataFrame:
    """Fit a model per category in one run and return recommendations per customer and category with ``train_rmse``.

    Each category's train and test errors overwrite the ``category_errors`` table under ``output``.
    """
    ratings = stage(
        select_ratings(reviews, category=None).drop(
            "review_id", "review_date", "product_title"
        )
    )
    model = fit(ratings)
    errors = compute_prediction_error(
        model.predict(ratings), "product_category", "side"
    )
    errors = write_table(errors, output, "category_errors")
    log_rows(
        "Test error by category",
        select_split(errors, "test").orderBy("product_category"),
    )
    train_errors = select_split(errors, "train").select(
        "product_category", col("rmse").alias("train_rmse")
    )
    return lookup_join(top_products(model), train_errors, "product_category")
