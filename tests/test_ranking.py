"""Tests for top-k recommendations, checked against brute-force scoring of every pair."""

import math
from functools import partial
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewlake.functions.vectors import from_matrix
from reviewlake.queries import recommender as queries
from reviewlake.queries.recommender_sql import ALSO_REVIEWED_SQL
from reviewlake.recommender import clusters, matching, overlap, product_block, ranking
from reviewlake.recommender.model import Recommender
from reviewlake.settings import BLOCK_ROWS, BROADCAST_BYTES
from tests import brute_force
from tests.builders import make_df, make_review, write_data_folder
from tests.compare import assert_same_rows, run_sql, values

# Sample from only a few values so that duplicate vectors, tied scores and all-zero customer vectors are common.
vectors = st.lists(st.sampled_from([-2.0, 0.0, 0.0, 1.0, 3.0]), min_size=2, max_size=2)
patch_small_tiles = partial(
    patch.multiple,
    product_block,
    _CUSTOMER_TILE=2,
    _FIRST_PRODUCT_TILE=2,
    _PRODUCT_TILE=5,
)


@settings(deadline=None, database=None, max_examples=300)
@given(
    customers=st.dictionaries(st.integers(0, 5), vectors, min_size=1),
    products=st.dictionaries(st.sampled_from("abcdefghijklmnop"), vectors, min_size=1),
    seen=st.sets(st.tuples(st.integers(0, 5), st.sampled_from("abcdefghijklmnop"))),
    k=st.integers(1, 4),
)
def test_block_search_returns_exact_top_k_unseen_products(customers, products, seen, k):
    seen_per_customer = [
        [product for product in products if (customer, product) in seen]
        for customer in customers
    ]
    customer_columns = {
        "product_category": ["PC"] * len(customers),
        "customer_id": list(customers),
        "features": list(customers.values()),
        "floor": pa.nulls(len(customers), pa.float64()),
        "seen": pa.array(seen_per_customer, pa.list_(pa.string())),
    }
    block = product_block.ProductBlock(
        pa.table({"product_id": list(products), "features": list(products.values())})
    )
    with patch_small_tiles():
        recommendations = block.best(pa.table(customer_columns), k).to_pylist()
    actual = sorted(
        (row["customer_id"], row["place"], row["product_id"]) for row in recommendations
    )
    assert actual == brute_force.top_products(customers, products, k, seen)


@pytest.mark.parametrize("broadcast_bytes", [0, BROADCAST_BYTES.default])
def test_top_products_are_exact_regardless_of_broadcast_threshold(
    spark, tmp_path, set_limit, broadcast_bytes
):
    set_limit(BROADCAST_BYTES, broadcast_bytes)
    set_limit(BLOCK_ROWS, 16)
    rng = np.random.default_rng(4)
    customers = {
        0: [0, 0, 0],
        **{n: rng.integers(-3, 4, 3).tolist() for n in range(1, 50)},
    }
    products = {
        f"P{n}": rng.integers(-5, 6, 3).tolist() if n % 3 else [4, 4, 4]
        for n in range(120)
    }
    seen_all = [(1, product) for product in products]
    seen_almost_all = [(2, product) for product in products][3:]
    seen = {(0, "P0"), (3, "unknown"), (None, "P1"), *seen_all, *seen_almost_all}

    data_dir = write_data_folder(
        tmp_path, customer_factors=customers.items(), product_factors=products.items()
    )
    seen_df = make_df(spark, [*seen, *seen], "customer_id bigint, product_id string")
    recommendations_df = ranking.top_products(
        Recommender.load(spark, data_dir), seen=seen_df
    )
    expected = brute_force.top_products(customers, products, 10, seen)
    assert values(recommendations_df, "customer_id", "place", "product_id") == expected


def test_search_stops_early_when_remaining_products_cannot_enter_top_k(
    spark, tmp_path, set_limit
):
    set_limit(BROADCAST_BYTES, 0)
    set_limit(BLOCK_ROWS, 10)
    products = [(f"P{n}", [n, 0]) for n in range(100)]
    data_dir = write_data_folder(
        tmp_path, customer_factors=[(1, [1, 0])], product_factors=products
    )
    model = Recommender.load(spark, data_dir)
    with patch.object(
        ranking, "send_products", wraps=matching.send_products
    ) as send_products_spy:
        assert values(ranking.top_products(model), "score") == list(range(90, 100))
    assert send_products_spy.call_count == 1


def test_partition_count_scales_with_customer_product_pairs(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(matching, "PAIRS_PER_TASK", 100)
    assert queries.top_products_saved(
        spark, odd_dir
    ).rdd.getNumPartitions() == math.ceil(27 * 35 / 100)


def test_top_products_for_first_customers_handles_multi_partition_catalogue(
    spark, odd_dir
):
    model = Recommender.load(spark, odd_dir)
    repartitioned_model = Recommender(
        model.customers, model.products.repartition(5), model.rank
    )
    assert_same_rows(
        ranking.top_products_for_first_customers(repartitioned_model, 3),
        ranking.top_products(model).filter("customer_id < 3"),
    )


def test_clustered_search_has_high_recall_while_scoring_few_unit_norm_products():
    rng = np.random.default_rng(7)
    products, customers = rng.normal(size=(100_000, 10)), rng.normal(size=(1_300, 10))
    products /= np.linalg.norm(products, axis=1, keepdims=True)
    catalogue = pa.table(
        {
            "product_id": list(map(str, range(100_000))),
            "features": from_matrix(products),
        }
    )
    clustered = clusters.cluster_products(
        catalogue, customers[300:], 10, ranking.TARGET_RECALL
    )
    customer_columns = {
        "product_category": ["PC"] * 300,
        "customer_id": range(300),
        "features": from_matrix(customers[:300]),
    }

    scores = np.reshape(
        clusters.ClusteredBlock(clustered).best(pa.table(customer_columns), 10)[
            "score"
        ],
        (300, 10),
    )
    tenth_best_scores = [
        [np.partition(products @ customer, -10)[-10] - 1e-9]
        for customer in customers[:300]
    ]
    assert np.mean(scores >= tenth_best_scores) > 0.93
    assert clustered["budget"][0].as_py() < 0.03 * len(products)


@pytest.mark.parametrize(
    ("length_spread", "wave_rows"), [(0.0, 2_000), (0.5, 2_000), (0.0, 500)]
)
def test_approx_top_products_have_exact_scores_and_high_recall(
    spark, tmp_path, set_limit, length_spread, wave_rows
):
    set_limit(BROADCAST_BYTES, 100 * wave_rows)
    set_limit(BLOCK_ROWS, wave_rows)
    rng = np.random.default_rng(6)
    customers = rng.normal(size=(3_000, 10)).astype(np.float32)
    products = (
        rng.normal(size=(2_000, 10)) * rng.lognormal(0, length_spread, (2_000, 1))
    ).astype(np.float32)
    tables = {
        "customer_factors": enumerate(customers),
        "product_factors": zip(map(str, range(2_000)), products),
    }
    recommendations_df = queries.approx_top_products(
        spark, write_data_folder(tmp_path, **tables)
    )

    table = recommendations_df.orderBy("customer_id", "place").toArrow()
    recommended_ids = np.reshape(table["product_id"].cast(pa.int64()), (3_000, 10))
    scores = np.reshape(table["score"], (3_000, 10))
    true_scores = customers.astype(float) @ products.astype(float).T
    assert np.allclose(scores, np.take_along_axis(true_scores, recommended_ids, axis=1))
    assert (np.diff(scores) < 0).all()
    assert np.mean(scores >= np.sort(true_scores)[:, [-10]] - 1e-9) > 0.93
    assert len(np.unique(recommended_ids)) < 0.75 * len(products)


def test_approx_top_products_are_exact_for_few_customers(spark, odd_dir):
    assert_same_rows(
        queries.approx_top_products(spark, odd_dir),
        queries.top_products_saved(spark, odd_dir),
    )


def test_co_occurrence_counts_are_exact_with_skewed_customers_across_tiles(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(overlap, "TILE_PRODUCTS", 7)
    monkeypatch.setattr(overlap, "PAIRS_PER_TASK", 2_000)
    review_probabilities = [1.0, 0.8, 0.8, *[0.05] * 60]
    reviewed_pairs = np.argwhere(
        np.random.default_rng(8).random((len(review_probabilities), 60))
        < np.c_[review_probabilities]
    ).tolist()
    data_dir = write_data_folder(
        tmp_path,
        reviews=[
            make_review(customer_id=c, product_id=f"P{p}") for c, p in reviewed_pairs
        ],
    )
    assert_same_rows(
        queries.also_reviewed(spark, data_dir), run_sql(ALSO_REVIEWED_SQL, data_dir)
    )
