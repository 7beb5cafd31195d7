"""Check that every query with reference SQL returns exactly what DuckDB computes from the same tables."""

from functools import partial

import pyarrow as pa
import pytest

from reviewlake.queries import (
    lake_sql,
    metrics_sql,
    recommender_sql,
    sentiment_sql,
    streams_sql,
    text_sql,
)
from reviewlake.queries.catalogue import QUERIES
from reviewlake.session import run_concurrently
from tests.compare import assert_same_rows, run_sql

REFERENCE_SQL = {
    name: sql
    for name in QUERIES
    for module in (
        lake_sql,
        metrics_sql,
        recommender_sql,
        sentiment_sql,
        streams_sql,
        text_sql,
    )
    if (sql := getattr(module, f"{name.upper()}_SQL", None))
}

# Together, these queries cover every code path that selects a strategy based on data size.
SIZE_DEPENDENT_QUERIES = (
    "backfill_history",
    "upsert_reviews",
    "repair_lake",
    "purge_withdrawn_reviews",
    "refresh_product_ratings",
    "review_tokens",
    "review_terms",
    "review_vectors",
    "review_tfidf",
    "unknown_terms",
    "sentiment_score",
    "rating_matrix",
    "rating_split",
    "recommendation_titles",
    "recommend_unseen",
    "recommendation_quality",
    "also_reviewed",
    "saved_model_rmse",
)


@pytest.fixture(scope="module", params=REFERENCE_SQL)
def results(
    spark, small_dir, odd_dir, empty_dir, request
) -> dict[str, tuple[pa.Table, pa.Table]]:
    """Return the query and reference SQL results for each dataset. Datasets run concurrently to save time."""

    def run_query_and_reference(data_dir: str) -> tuple[pa.Table, pa.Table]:
        return QUERIES[request.param](spark, data_dir).toArrow(), run_sql(
            REFERENCE_SQL[request.param], data_dir
        )

    datasets = {"sample": small_dir, "odd": odd_dir, "empty": empty_dir}
    return dict(
        zip(
            datasets,
            run_concurrently(
                spark,
                [
                    partial(run_query_and_reference, data_dir)
                    for data_dir in datasets.values()
                ],
            ),
        )
    )


@pytest.mark.parametrize("shop", ["sample", "odd", "empty"])
def test_query_matches_reference_sql(results, shop):
    assert_same_rows(*results[shop])


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_data_strategies_match_reference_sql(spark, odd_dir, name):
    assert_same_rows(
        QUERIES[name](spark, odd_dir), run_sql(REFERENCE_SQL[name], odd_dir)
    )
