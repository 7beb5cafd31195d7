"""Tests for the physical plan properties that the queries need in order to scale."""

import re

import pytest

from reviewlake.queries import lake, metrics, recommender, sentiment, text


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain(query) -> str:
        query(spark, odd_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "query",
    [
        metrics.clean_reviews,
        text.review_sentences,
        text.review_tokens,
        text.review_terms,
        text.review_vectors,
        sentiment.sentiment_split,
        sentiment.sentiment_score,
    ],
)
def test_text_processing_avoids_shuffles_and_row_at_a_time_udfs(plan_of, query):
    operators = extract_operators(plan_of(query))
    assert "Exchange" not in operators
    assert operators.count("ArrowEvalPython") <= 1
    assert "BatchEvalPython" not in operators


@pytest.mark.parametrize(
    "query",
    [
        recommender.rating_matrix,
        recommender.product_lookup,
        metrics.product_draws,
        text.term_vocabulary,
    ],
)
def test_row_numbering_avoids_global_window(plan_of, query):
    plan = plan_of(query)
    assert "Window" not in extract_operators(plan)
    assert "SinglePartition" not in plan


@pytest.mark.parametrize(
    "query",
    [
        lake.slice_coverage,
        lake.validate_lake,
        recommender.baseline_rmse,
        recommender.recommend_unseen,
    ],
)
def test_plan_has_no_cartesian_or_nested_loop_join(plan_of, query):
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        extract_operators(plan_of(query))
    )


@pytest.mark.parametrize(
    "query",
    [
        lake.latest_reviews,
        metrics.null_profile,
        metrics.describe_measures,
        sentiment.product_sentiment,
    ],
)
def test_single_scan_is_partially_aggregated_before_single_shuffle(plan_of, query):
    operators = extract_operators(plan_of(query))
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, 1)
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(recommender.saved_model_rmse)
    assert "EqualTo(product_category,PC)" in plan
    assert "GreaterThanOrEqual(review_date,1998-07-15)" in plan
    assert "review_body" not in plan
