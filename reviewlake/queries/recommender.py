"""Queries for recommender training, evaluation and inference."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit, year

from reviewlake.operators.joins import lookup_join
from reviewlake.operators.sampling import select_split
from reviewlake.periods import HISTORY
from reviewlake.plans import recommend as jobs
from reviewlake.queries import inputs
from reviewlake.recommender import evaluation, overlap, ranking, ratings
from reviewlake.recommender.model import Recommender
from reviewlake.session import run_concurrently
from reviewlake.sources.tables import table_file
from reviewlake.workspace import checkpoint, create_scratch_folder, stage

_RATING = ("review_id", "customer_id", "product_id", "int_star_rating")


def rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the recommender's input: one category's ratings with dense ids for customers and products."""
    columns = (
        "review_id",
        "customer_id",
        "product_id",
        "product_title",
        "int_star_rating",
    )
    ratings_df = stage(_ratings(spark, data_dir).select(*columns))
    return ratings.with_dense_ids(ratings_df, *ratings.build_id_tables(ratings_df))


def dense_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every customer in the lake a dense id starting at 1, ordered by customer id."""
    return ratings.id_table(
        inputs.reviews(spark, data_dir), "customer", count("*").alias("review_count")
    )


def product_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup table from dense product id to titles for the whole catalogue."""
    return ratings.build_product_lookup(inputs.reviews(spark, data_dir))


def rating_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the ratings deterministically into 70% train and 30% test, and flag the cold-start test rows."""
    flagged_df = ratings.with_cold_start_flags(_stage_ratings(spark, data_dir))
    return flagged_df.select(*_RATING, "side", "cold_customer", "cold_product")


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test RMSE of simple mean predictors as a baseline for the recommender."""
    return evaluation.compute_baseline_errors(_stage_ratings(spark, data_dir))


def als_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ALS on the training ratings and return the latent factors of each customer and product."""
    factor_dfs = [
        factors_df.select(
            lit(kind).alias("kind"),
            col(f"{kind}_id").cast("string").alias("entity_id"),
            "train_rows",
            "features",
        )
        for kind, factors_df in jobs.fit(_stage_ratings(spark, data_dir))
        .tables()
        .items()
    ]
    return reduce(DataFrame.union, factor_dfs)


def als_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the held-out ratings, dropping cold-start rows, and save the test RMSE."""
    ratings_df = _stage_ratings(spark, data_dir)
    predictions_df = checkpoint(
        jobs.fit(ratings_df)
        .predict(select_split(ratings_df, "test"))
        .select(*_RATING, "prediction")
    )
    jobs.evaluate_test_rmse(
        predictions_df, create_scratch_folder(spark, "recommendations")
    )
    return predictions_df.filter(isnotnull("prediction"))


def als_raw_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on raw integer ratings, including -1 for unparseable values; predict all rows and save the test RMSE."""
    raw_ratings_df = ratings.select_ratings(
        inputs.reviews(spark, data_dir, HISTORY), raw=True
    )
    ratings_df = stage(raw_ratings_df.drop("product_title", "review_date"))
    predictions_df = checkpoint(
        jobs.fit(ratings_df).predict(ratings_df).select(*_RATING, "side", "prediction")
    )
    jobs.evaluate_test_rmse(
        select_split(predictions_df, "test"),
        create_scratch_folder(spark, "recommendations"),
    )
    return predictions_df


def als_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a grid search over rank and regularisation, and flag the combination with the lowest held-out error."""
    return evaluation.run_grid_search(_stage_ratings(spark, data_dir))


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate a model on one category, and return each customer's top 10 products with titles."""
    return jobs.recommend(
        spark,
        data_dir,
        create_scratch_folder(spark, "recommendations"),
        table_file("reviews"),
    )


def recommend_with_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model with customer and product biases, and predict every rating, including cold starts."""
    predictions_df = jobs.recommend_with_biases(
        _stage_ratings(spark, data_dir), create_scratch_folder(spark, "recommendations")
    )
    return predictions_df.drop("product_category")


def recommend_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 10 products for the first three customers without scoring all customers."""
    ratings_df = _stage_ratings(spark, data_dir)
    model, id_tables = run_concurrently(
        spark,
        [lambda: jobs.fit(ratings_df), lambda: ratings.build_id_tables(ratings_df)],
    )
    recommendations_df = ranking.top_products_for_first_customers(
        model, jobs.SAMPLE_CUSTOMERS
    )
    return ranking.nest_recommendations(
        ratings.with_dense_ids(checkpoint(recommendations_df), *id_tables)
    )


def recommend_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate recommendations for every category, training a separate model for each."""
    reviews_df = inputs.reviews(spark, data_dir, HISTORY)
    return jobs.recommend_all_categories(
        reviews_df, create_scratch_folder(spark, "recommendations")
    )


def top_products_saved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's exact top 10 products from the saved model."""
    return ranking.top_products(Recommender.load(spark, data_dir)).drop(
        "product_category"
    )


def recommendation_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the saved model's recommendations to every title that each product has in its category."""
    category_df = inputs.reviews(spark, data_dir).filter(
        col("product_category") == ratings.DEFAULT_CATEGORY
    )
    recommendations_df, titles_df = run_concurrently(
        spark,
        [
            lambda: stage(top_products_saved(spark, data_dir)),
            lambda: ratings.get_product_titles(category_df),
        ],
    )
    joined_df = lookup_join(recommendations_df, titles_df, "product_id")
    return joined_df.select(
        "customer_id", "place", "product_id", "product_title", "score"
    )


def recommend_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's top 10 products from the saved model, excluding those they have already reviewed."""
    model = Recommender.load(spark, data_dir)
    return ranking.top_products(model, seen=inputs.reviews(spark, data_dir)).drop(
        "product_category"
    )


def recommend_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products for customers missing from the saved model, without retraining it."""
    model = Recommender.load(spark, data_dir)
    output_dir = create_scratch_folder(spark, "recommendations")
    return jobs.recommend_for_new_customers(
        model, _ratings(spark, data_dir), output_dir
    )


def recommendation_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics on liked products for the saved model and a most-reviewed popularity baseline."""
    return evaluation.compute_ranking_metrics(
        Recommender.load(spark, data_dir), _stage_ratings(spark, data_dir)
    )


def also_reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 related products for each product, ranked by reviewer overlap."""
    return overlap.also_reviewed(inputs.reviews(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's approximate top 10 products, scoring only part of the catalogue."""
    return ranking.approximate_top_products(Recommender.load(spark, data_dir)).drop(
        "product_category"
    )


def saved_model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's coverage and RMSE per year on the lake's ratings."""
    predictions_df = Recommender.load(spark, data_dir).predict(
        _ratings(spark, data_dir)
    )
    return evaluation.compute_prediction_error(
        predictions_df, year("review_date").alias("year")
    )


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.select_ratings(inputs.reviews(spark, data_dir, HISTORY))


def _stage_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the category's ratings as a narrow staging table, for queries that read them several times."""
    return stage(_ratings(spark, data_dir).drop("product_title", "review_date"))
