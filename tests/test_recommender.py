"""Test trained recommenders against a NumPy reference implementation of ALS."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from reviewlake import commands
from reviewlake.functions.stats import total
from reviewlake.operators.joins import estimate_row_bytes
from reviewlake.periods import HISTORY
from reviewlake.plans.recommend import recommend, recommend_all_categories
from reviewlake.queries import inputs
from reviewlake.queries import recommender as queries
from reviewlake.recommender.als import TrainingSet
from reviewlake.recommender.evaluation import run_grid_search, compute_prediction_error
from reviewlake.recommender.model import Recommender
from reviewlake.recommender.ranking import top_products
from reviewlake.recommender.ratings import select_ratings
from reviewlake.session import session_settings
from reviewlake.settings import BROADCAST_BYTES, HOT_KEY_ROWS
from tests import brute_force, odd_shop
from tests.builders import make_df, make_review, write_data_folder
from tests.compare import assert_same_rows, values

RATING_COLUMNS = ("customer_id", "product_id", "int_star_rating")


def split_factor_vectors(factors: list) -> tuple[dict, dict]:
    customers = {
        int(row.entity_id): np.array(row.features)
        for row in factors
        if row.kind == "customer"
    }
    return customers, {
        row.entity_id: np.array(row.features)
        for row in factors
        if row.kind == "product"
    }


@pytest.fixture(scope="module")
def split(spark, odd_dir):
    return queries.rating_split(spark, odd_dir)


@pytest.fixture(scope="module")
def train(split) -> list[tuple]:
    return values(split.where("side = 'train'"), *RATING_COLUMNS)


@pytest.fixture(scope="module")
def warm_test(split) -> list[tuple]:
    return values(
        split.where("side = 'test' AND NOT cold_customer AND NOT cold_product"),
        *RATING_COLUMNS,
    )


@pytest.fixture(scope="module")
def vectors(spark, odd_dir) -> tuple[dict, dict]:
    return split_factor_vectors(queries.als_factors(spark, odd_dir).collect())


@pytest.fixture(scope="module")
def lists(spark, odd_dir) -> list:
    return queries.recommend_products(spark, odd_dir).collect()


@pytest.mark.parametrize("hot_key_rows", [HOT_KEY_ROWS.default, 20])
def test_factors_match_least_squares_solution(
    spark, odd_dir, train, set_limit, hot_key_rows
):
    set_limit(HOT_KEY_ROWS, hot_key_rows)
    factors = queries.als_factors(spark, odd_dir).collect()
    customers, products = split_factor_vectors(factors)

    counts = Counter(
        key
        for customer, product, _ in train
        for key in (("customer", str(customer)), ("product", product))
    )
    assert {(row.kind, row.entity_id): row.train_rows for row in factors} == counts
    for customer, expected in brute_force.solve_factors(train, products, 0.01).items():
        assert np.linalg.norm(customers[customer] - expected) < 0.001 * np.linalg.norm(
            expected
        )
    assert (
        brute_force.rmse(train, customers, products)
        < brute_force.als_train_error(train) + 0.1
    )


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("strategies", [[], ["as_if_large"]])
def test_size_limits_partitions_and_batches_do_not_affect_factors(
    spark, odd_dir, vectors, request, strategies
):
    for name in strategies:
        request.getfixturevalue(name)
    spark_conf = {
        "spark.sql.shuffle.partitions": 7,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 9,
    }
    with session_settings(spark, spark_conf):
        actual_vectors = split_factor_vectors(
            queries.als_factors(spark, odd_dir).collect()
        )
    for expected, actual in zip(vectors, actual_vectors):
        assert expected.keys() == actual.keys()
        assert all(
            actual[key] == pytest.approx(expected[key], abs=1e-4) for key in expected
        )


def test_grid_search_bounds_total_broadcast_size_and_matches_single_fit_rmse(
    spark, set_limit, monkeypatch
):
    overrides = (
        {
            "customer_id": n % 40,
            "product_id": f"P{n % 3}",
            "star_rating": str(1 + n % 7 % 5),
        }
        for n in range(200)
    )
    ratings = select_ratings(
        make_df(
            spark,
            [make_review(f"R{n}", **fields) for n, fields in enumerate(overrides)],
        )
    )
    baseline_model = TrainingSet(ratings.where("side = 'train'")).fit(
        rank=20, regularisation=0.1
    )
    expected = dict(
        values(
            compute_prediction_error(baseline_model.predict(ratings), "side"),
            "side",
            "rmse",
        )
    )

    limit = 8000
    broadcast_dfs = []
    original_broadcast = broadcast
    set_limit(BROADCAST_BYTES, limit)
    monkeypatch.setattr(
        F, "broadcast", lambda df: broadcast_dfs.append(df) or original_broadcast(df)
    )
    trial = (
        run_grid_search(ratings).where("factor_rank = 20 AND reg_param = 0.1").first()
    )
    assert {"train": trial.train_rmse, "test": trial.test_rmse} == pytest.approx(
        expected, abs=1e-6
    )
    # Customers and products may each broadcast up to the limit once for fitting and once for prediction.
    assert (
        sum(df.agg(total(estimate_row_bytes(df))).first()[0] for df in broadcast_dfs)
        <= 4 * limit
    )


def test_category_recommendations_are_independent_of_other_categories(
    spark, odd_dir, lists
):
    actual_df = queries.recommend_by_category(spark, odd_dir).where(
        "product_category = 'PC'"
    )
    expected = [
        (row.customer_id, row.place, row.product_id, pytest.approx(row.score, abs=1e-4))
        for row in lists
    ]
    assert values(actual_df, "customer_id", "place", "product_id", "score") == expected


def test_raw_ratings_model_fits_all_ratings_including_out_of_range_values(
    spark, odd_dir, tmp_path
):
    rows = queries.als_raw_ratings(spark, odd_dir).collect()
    train = [row for row in rows if row.side == "train"]
    customers = {row.customer_id for row in train}
    products = {row.product_id for row in train}
    train_rmse = np.sqrt(
        np.mean([(row.prediction - row.int_star_rating) ** 2 for row in train])
    )
    assert -1 in {row.int_star_rating for row in train}
    for row in rows:
        assert (row.prediction is not None) == (
            row.customer_id in customers and row.product_id in products
        )
    assert train_rmse < brute_force.als_train_error([row[1:4] for row in train]) + 0.25

    outliers = [
        make_review(
            f"R{n}",
            customer_id=n % 7,
            product_id=f"P{n % 5}",
            star_rating=str(2**31 - n),
        )
        for n in range(30)
    ]
    predicted = queries.als_raw_ratings(
        spark, write_data_folder(tmp_path, reviews=outliers)
    ).where("side = 'train'")
    assert np.isfinite(values(predicted, "prediction")).all()


def test_biased_model_beats_mean_baselines_on_held_out_ratings(
    spark, large_dir, tmp_path
):
    rows = (
        commands.recommend_biased(spark, f"{large_dir}/reviews.parquet", str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    errors = dict(
        values(
            spark.read.parquet(f"{tmp_path}/test_errors.parquet"), "predictor", "rmse"
        )
    )
    assert errors.pop("biases_and_vectors") < min(errors.values()) - 0.01

    train = rows[rows.side == "train"]
    bias_only = train.int_star_rating.mean() + rows.customer_bias + rows.product_bias
    assert np.allclose(rows.prediction, (bias_only + rows.interaction).clip(1, 5))
    squared_errors = [
        ((pred - train.int_star_rating) ** 2).mean()
        for pred in (rows.prediction, bias_only.clip(1, 5))
    ]
    assert squared_errors[0] < squared_errors[1] - 0.01
    cold_start_rows = rows[~rows.customer_id.isin(train.customer_id)]
    assert len(cold_start_rows) and not cold_start_rows[
        ["customer_bias", "interaction"]
    ].any(axis=None)

    recommendations = (
        spark.read.parquet(f"{tmp_path}/top_products.parquet").toArrow().to_pandas()
    )
    rated_recommendations = recommendations.merge(
        train, on=["customer_id", "product_id"]
    )
    assert len(recommendations) == 10 * train.customer_id.nunique()
    assert np.allclose(
        rated_recommendations.score.clip(1, 5), rated_recommendations.prediction
    )


def test_biased_model_predicts_null_without_training_ratings(spark, split, tmp_path):
    held_out = make_review(values(split.where("side = 'test'"), "review_id")[0])
    predicted = queries.recommend_with_biases(
        spark, write_data_folder(tmp_path, reviews=[held_out])
    )
    assert [row[-4:] for row in predicted.collect()] == [(0.0, 0.0, 0.0, None)]


def test_new_customer_factors_match_least_squares_fit_of_their_ratings(
    spark, split, tmp_path
):
    known_customers, products = dict(odd_shop.TABLES["customer_factors"]), dict(
        odd_shop.TABLES["product_factors"]
    )
    products = {
        product: np.float32(vector).astype(float)
        for product, vector in products.items()
    }
    new_ratings = [
        row
        for row in values(split, *RATING_COLUMNS)
        if row[0] not in known_customers and row[1] in products
    ]
    new_factors = brute_force.solve_factors(new_ratings, products, 0.01)
    counts = Counter(row[0] for row in new_ratings)

    history_reviews = [
        row
        for row in odd_shop.REVIEWS
        if HISTORY.start <= row["review_date"] <= HISTORY.end
    ]
    data_dir = write_data_folder(
        tmp_path, **{**odd_shop.TABLES, "reviews": history_reviews}
    )
    recommendations = commands.recommend_new(
        spark, f"{data_dir}/reviews.parquet", data_dir
    )
    assert_same_rows(queries.recommend_new_customers(spark, data_dir), recommendations)
    assert sorted(recommendations.collect()) == [
        (
            customer,
            rank,
            product,
            pytest.approx(new_factors[customer] @ products[product], abs=1e-9),
            counts[customer],
        )
        for customer, rank, product in brute_force.top_products(
            new_factors, products, 10
        )
    ]
    saved_df = spark.read.parquet(f"{data_dir}/new_customer_factors.parquet")
    assert saved_df.dtypes == [("customer_id", "bigint"), ("features", "array<float>")]
    assert values(saved_df, "customer_id") == sorted(new_factors)


def test_held_out_ratings_do_not_affect_factors(spark, odd_dir, split, tmp_path):
    held_out_ids = set(values(split.where("side = 'test'"), "review_id"))
    remaining = [
        row
        for row in reversed(odd_shop.REVIEWS)
        if row["review_id"] not in held_out_ids
    ]
    train_only_factors = queries.als_factors(
        spark, write_data_folder(tmp_path, reviews=remaining)
    )
    assert_same_rows(
        train_only_factors, queries.als_factors(spark, odd_dir), tolerance=1e-4
    )


def test_predictions_are_dot_products_for_warm_test_rows(
    spark, odd_dir, vectors, warm_test
):
    predicted = values(
        queries.als_test_predictions(spark, odd_dir), *RATING_COLUMNS, "prediction"
    )
    customers, products = vectors
    assert [row[:3] for row in predicted] == warm_test
    assert [row[3] for row in predicted] == pytest.approx(
        [customers[c] @ products[p] for c, p, _ in warm_test]
    )


def test_recommendations_are_top_products_ordered_by_customer(lists, vectors):
    customers, products = vectors
    assert [
        (row.customer_id, row.place, row.product_id) for row in lists
    ] == brute_force.top_products(*vectors, 10)
    assert all(
        row.score
        == pytest.approx(customers[row.customer_id] @ products[row.product_id])
        for row in lists
    )


@pytest.mark.usefixtures("as_if_large")
def test_job_works_end_to_end_with_large_data_strategies(spark, odd_dir):
    factors = split_factor_vectors(queries.als_factors(spark, odd_dir).collect())
    recommendations = values(
        queries.recommend_products(spark, odd_dir), "customer_id", "place", "product_id"
    )
    assert recommendations == brute_force.top_products(*factors, 10)


def test_recommendations_include_dense_ids_min_title_and_test_rmse(
    spark, odd_dir, lists, vectors, warm_test
):
    matrix = sorted(
        queries.rating_matrix(spark, odd_dir).collect(),
        key=lambda row: row.product_title,
        reverse=True,
    )
    customers = {row.customer_id: row.int_customer_id for row in matrix}
    products = {
        row.product_id: (row.int_product_id, row.product_title) for row in matrix
    }
    for row in lists:
        assert row.int_customer_id == customers[row.customer_id]
        assert (row.int_product_id, row.product_title) == products[row.product_id]
    assert list({row.test_rmse for row in lists}) == pytest.approx(
        [brute_force.rmse(warm_test, *vectors)]
    )


def test_subset_matches_recommendations_for_first_customers(spark, odd_dir, lists):
    subset = sorted(queries.recommend_subset(spark, odd_dir).collect())
    flattened = [
        (row.int_customer_id, *entry) for row in subset for entry in row.recommendations
    ]
    assert [row.list_length for row in subset] == [10, 10, 10]
    assert flattened == [
        (row.int_customer_id, row.int_product_id, pytest.approx(row.score))
        for row in lists[:30]
    ]


def test_saved_model_reproduces_recommendations(spark, odd_dir, tmp_path):
    written = recommend(
        spark,
        odd_dir,
        str(tmp_path),
        "reviews.parquet",
        "2012-01-01",
        "2015-12-31",
        category="Books",
    )
    loaded = top_products(Recommender.load(spark, str(tmp_path), "Books")).drop(
        "product_category"
    )
    assert_same_rows(loaded, written.select(loaded.columns))
    sample = spark.read.parquet(f"{tmp_path}/sample_lists.parquet")
    assert (
        values(sample, "customer_id")
        == values(written.where("place = 1"), "customer_id")[:3]
    )


def test_grid_search_evaluates_six_combinations_and_flags_the_best(
    spark, odd_dir, train, warm_test
):
    trials = queries.als_tuning(spark, odd_dir).collect()
    assert len({(row.factor_rank, row.reg_param) for row in trials}) == 6
    assert [row for row in trials if row.is_best] == [
        min(trials, key=lambda row: row.test_rmse)
    ]
    for row in trials:
        reference_rmse = brute_force.als_train_error(
            train, row.factor_rank, float(row.reg_param)
        )
        assert (row.train_rows, row.scored_rows) == (len(train), len(warm_test))
        assert row.train_rmse == pytest.approx(reference_rmse, abs=0.25)


def test_trains_separate_model_per_category(spark, odd_dir, tmp_path):
    reviews = inputs.reviews(spark, odd_dir)
    ratings = defaultdict(list)
    recommendations = defaultdict(list)
    for category, *rating in values(
        select_ratings(reviews, None).where("side = 'train'"),
        "product_category",
        *RATING_COLUMNS,
    ):
        ratings[category].append(rating)
    for row in sorted(recommend_all_categories(reviews, str(tmp_path)).collect()):
        recommendations[row.product_category, row.customer_id].append(row)

    assert recommendations.keys() == {
        (category, row[0]) for category, rows in ratings.items() for row in rows
    }
    errors = {
        category: brute_force.als_train_error(rows)
        for category, rows in ratings.items()
    }
    for (category, _), rows in recommendations.items():
        catalogue = {product for _, product, _ in ratings[category]}
        scores = [row.score for row in rows]
        assert (
            len(rows)
            == len({row.product_id for row in rows} & catalogue)
            == min(10, len(catalogue))
        )
        assert scores == sorted(scores, reverse=True)
        assert rows[0].train_rmse == pytest.approx(errors[category], abs=0.1)


@pytest.mark.parametrize(
    "query",
    [
        queries.als_factors,
        queries.als_test_predictions,
        queries.recommend_products,
        queries.recommend_subset,
        queries.recommend_by_category,
        queries.approx_top_products,
        queries.als_raw_ratings,
        queries.recommend_new_customers,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_grid_search_flags_no_best_trial_on_empty_input(spark, empty_dir):
    assert (
        values(
            queries.als_tuning(spark, empty_dir), "scored_rows", "test_rmse", "is_best"
        )
        == [(0, None, False)] * 6
    )
