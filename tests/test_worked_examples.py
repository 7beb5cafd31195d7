"""Test queries on small review datasets against hand-calculated results."""

import math
from datetime import date

import pytest
from pytest import approx

from reviewlake.queries import lake, metrics, recommender, sentiment
from tests.builders import (
    HEADER,
    to_archive_line,
    make_timestamp,
    make_review,
    write_data_folder,
)

# Review keys that hash into the recommender's train and test sets, respectively.
TRAIN_KEYS, TEST_KEYS = "CDFG", "ABEL"


@pytest.fixture
def result(spark, tmp_path_factory):
    def run_query(query, reviews: list[dict], **tables) -> list[tuple]:
        result_df = query(
            spark,
            write_data_folder(
                tmp_path_factory.mktemp("shop"), reviews=reviews, **tables
            ),
        )
        return [
            tuple(row.values())
            for row in result_df.orderBy(result_df.columns).toArrow().to_pylist()
        ]

    return run_query


def make_reviews_with_ratings(*ratings: str, **fields) -> list[dict]:
    return [make_review(star_rating=rating, **fields) for rating in ratings]


def make_customer_product_reviews(
    keys: str, *ratings: tuple[int, str, int]
) -> list[dict]:
    return [
        make_review(key, customer_id=c, product_id=p, star_rating=str(r))
        for key, (c, p, r) in zip(keys, ratings)
    ]


def test_describe_measures_skips_unparseable_values_and_returns_null_stddev_for_single_value(
    result,
):
    reviews = [
        make_review(star_rating=" 2", helpful_votes=5, total_votes=None),
        *make_reviews_with_ratings("10", "N/A", helpful_votes=None, total_votes=None),
        make_review(star_rating="1", review_body=None),
    ]
    assert result(metrics.describe_measures, reviews) == [
        ("count", 2, 1, 0),
        ("max", 10, 5, None),
        ("mean", 6, 5, None),
        ("min", 2, 5, None),
        ("stddev", approx(math.sqrt(32)), None, None),
    ]


def test_verified_gap_requires_both_groups_and_standard_error_requires_two_ratings_each(
    result,
):
    reviews = [
        *make_reviews_with_ratings("5", "3", "x"),
        *make_reviews_with_ratings("1", "2", "3", verified_purchase="N"),
        *make_reviews_with_ratings("1", verified_purchase="y"),
        *make_reviews_with_ratings("4", product_category="Books"),
        *make_reviews_with_ratings(
            "5", "5", product_category="Books", verified_purchase="N"
        ),
        *make_reviews_with_ratings("2", product_category="Toys"),
    ]
    assert result(metrics.verified_gap, reviews) == [
        ("Books", 1, 2, 4, 5, -1, None),
        ("PC", 2, 3, 4, 2, 2, approx(math.sqrt(2 / 2 + 1 / 3))),
        ("Toys", 1, 0, 2, None, None, None),
    ]


def test_keep_or_drop_requires_confidence_interval_to_exclude_neutral_rating(result):
    ratings_by_product = {
        "bad": "12",
        "good": "45",
        "neutral": "33",
        "single": "5",
        "unrated": "x",
        "wide": "35",
    }
    reviews = [
        row
        for product, ratings in ratings_by_product.items()
        for row in make_reviews_with_ratings(*ratings, product_id=product)
    ]
    assert result(metrics.product_keep_or_drop, reviews) == [
        ("bad", 2, 1.5, approx(0.52), approx(2.48), "drop"),
        ("good", 2, 4.5, approx(3.52), approx(5.48), "keep"),
        ("neutral", 2, 3, 3, 3, "unclear"),
        ("single", 1, 5, None, None, "unclear"),
        ("wide", 2, 4, approx(2.04), approx(5.96), "unclear"),
    ]


def test_running_mean_is_weighted_by_monthly_rating_count(result):
    reviews = [
        *make_reviews_with_ratings(*"123", day="2014-01-31"),
        *make_reviews_with_ratings("", day="2014-02-01"),
        *make_reviews_with_ratings("5", day="2014-04-02"),
    ]
    assert result(metrics.product_rating_history, reviews) == [
        ("P1", date(2014, 1, 1), 3, 2, 3, 2),
        ("P1", date(2014, 4, 1), 1, 5, 4, 2.75),
    ]


INGESTED_REVIEWS = [
    make_review("A"),
    make_review("A"),
    make_review("B", "2014-05-01", review_headline=None),
    make_review("B", "2014-05-01", hours=1, review_headline=""),
    make_review("B", "2014-06-01", hours=1),
    make_review("C", "2010-01-01", hours=1),
]


def test_load_audit_counts_key_as_new_only_in_first_load(result):
    assert result(lake.load_audit, INGESTED_REVIEWS) == [
        (make_timestamp(0), date(2014, 3, 1), date(2014, 5, 1), 3, 2, 0, 2),
        (make_timestamp(1), date(2010, 1, 1), date(2014, 6, 1), 3, 2, 1, 1),
    ]


def test_duplicate_keys_distinguishes_exact_duplicates_from_versions_and_null_from_empty(
    result,
):
    assert result(lake.duplicate_keys, INGESTED_REVIEWS) == [
        ("A", 2, 1, 1, 1, make_timestamp(0), make_timestamp(0)),
        ("B", 3, 2, 3, 2, make_timestamp(0), make_timestamp(1)),
    ]


def test_slice_coverage_reports_daily_gaps_and_overlaps(result):
    raw_lines = [
        HEADER,
        *(to_archive_line(make_review(day=f"2014-03-0{day}")) for day in (1, 2, 2, 4)),
    ]
    load_slices = [
        (slice_no, date(2014, 3, start), date(2014, 3, end))
        for slice_no, start, end in ((7, 1, 2), (5, 2, 3), (9, 4, 1))
    ]
    review_lines = [("a.tsv", *line) for line in enumerate(raw_lines, 1)]
    daily_coverage = result(
        lake.slice_coverage, [], review_lines=review_lines, load_slices=load_slices
    )
    assert len(daily_coverage) == 170 + 17 * 365 + 4
    assert [row for row in daily_coverage if row[1:] != (0, None, 0, 0)] == [
        (date(2014, 3, 1), 1, 7, 1, 0),
        (date(2014, 3, 2), 2, 7, 2, 2),
        (date(2014, 3, 3), 1, 5, 0, 0),
        (date(2014, 3, 4), 0, None, 1, -1),
    ]


def test_confusion_matrix_has_all_nine_cells_and_ties_predict_negative(result):
    unit_vector = [1.0, *[0.0] * 99]
    model_tables = {
        "word_vectors": [("good", unit_vector)],
        "sentiment_weights": [
            (0, 0.0, [0.0] * 100),
            (1, 0.0, [0.0] * 100),
            (2, 0.0, unit_vector),
        ],
    }
    reviews = [
        *make_reviews_with_ratings("5", "4", "1", review_body="it is good"),
        *make_reviews_with_ratings("5", review_body="no known word"),
        *make_reviews_with_ratings("3", review_body="1 2 3"),
    ]
    assert result(sentiment.sentiment_confusion, reviews, **model_tables) == [
        (0, 0, 0, 0, 0),
        (0, 1, 0, 0, None),
        (0, 2, 1, 1, approx(1 / 3)),
        (1, 0, 0, None, 0),
        (1, 1, 0, None, None),
        (1, 2, 0, None, 0),
        (2, 0, 1, approx(1 / 3), 1),
        (2, 1, 0, 0, None),
        (2, 2, 2, approx(2 / 3), approx(2 / 3)),
    ]


def test_baselines_use_training_means_and_drop_same_cold_start_rows(result):
    train_reviews = make_customer_product_reviews(
        TRAIN_KEYS, (1, "A", 5), (1, "B", 3), (2, "A", 1)
    )
    test_reviews = make_customer_product_reviews(
        TEST_KEYS, (2, "B", 4), (1, "A", 5), (3, "A", 1), (1, "C", 1)
    )
    assert result(recommender.baseline_rmse, [*train_reviews, *test_reviews]) == [
        ("customer_mean", 2, 2, approx(math.sqrt((9 + 1) / 2))),
        ("global_mean", 2, 2, approx(math.sqrt((1 + 4) / 2))),
        ("product_mean", 2, 2, approx(math.sqrt((1 + 4) / 2))),
    ]


def test_recommendation_quality_counts_unknown_relevant_products_and_excludes_training_pairs(
    result,
):
    factor_tables = {
        "customer_factors": [(1, [1.0]), (2, [1.0])],
        "product_factors": [("A", [4.0]), ("B", [3.0]), ("C", [2.0]), ("D", [1.0])],
    }
    train_reviews = make_customer_product_reviews(TRAIN_KEYS, (1, "A", 5), (2, "C", 1))
    test_reviews = make_customer_product_reviews(
        TEST_KEYS, (1, "A", 5), (1, "C", 4), (1, "unknown", 5), (2, "B", 3)
    )
    ideal_dcg = 1 + 1 / math.log2(3)
    assert result(
        recommender.recommendation_quality,
        [*train_reviews, *test_reviews],
        **factor_tables,
    ) == [
        ("popularity", 1, 3, approx(0.1), 0.5, approx(1 / ideal_dcg)),
        ("saved_model", 1, 3, approx(0.1), 0.5, approx(1 / math.log2(3) / ideal_dcg)),
    ]


def test_also_reviewed_requires_two_shared_customers_and_breaks_ties_by_lowest_id(
    result,
):
    customers_by_product = {"A": [1, 1, 2, 3], "B": [1, 2], "C": [2, 3, None], "D": [3]}
    reviews = [
        make_review(customer_id=c, product_id=product)
        for product, customers in customers_by_product.items()
        for c in customers
    ]
    assert result(recommender.also_reviewed, reviews) == [
        (product, rank, related_product, 2, approx(2 / 3))
        for product, rank, related_product in (
            ("A", 1, "B"),
            ("A", 2, "C"),
            ("B", 1, "A"),
            ("C", 1, "A"),
        )
    ]
