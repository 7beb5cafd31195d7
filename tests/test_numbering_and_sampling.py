"""Tests for row numbering, dense ID assignment and deterministic sampling."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from reviewlake.operators import numbering
from reviewlake.operators.sampling import sample_with_replacement, stratified_holdout
from reviewlake.queries import sentiment
from tests.builders import make_df
from tests.compare import assert_same_rows, values
from tests.faults import inject_task_failures


@pytest.mark.usefixtures("many_tasks")
def test_row_numbers_follow_code_point_order_despite_task_failures(spark):
    keys = ["", "\uffff", "👍", "a", "B", *map(str, range(300))]
    keys_df = make_df(spark, [(key,) for key in keys], "key string").repartition(2)
    numbered = numbering.add_row_numbers(
        inject_task_failures(keys_df), ["key"], "number", first=5
    )
    assert numbered.size == len(keys)
    assert numbered.rows.select(spark_partition_id()).distinct().count() > 1
    assert values(numbered.rows, "number", "key") == list(enumerate(sorted(keys), 5))


def test_assign_dense_ids_raises_on_overflow(spark, monkeypatch):
    monkeypatch.setattr(numbering, "INT_MAX", 9)
    with pytest.raises(OverflowError):
        numbering.assign_dense_ids(spark.range(10), ["id"], "number")


def test_sample_with_replacement_depends_only_on_distinct_values(spark):
    distinct_df = spark.range(10)
    skewed_df = distinct_df.union(spark.range(500).select(lit(3))).repartition(3)
    sample_df = sample_with_replacement(distinct_df, "id", 30)
    assert values(sample_df, "draw_no") == list(range(30))
    assert_same_rows(sample_with_replacement(skewed_df, "id", 30), sample_df)


def test_stratified_holdout_applies_per_stratum_fractions(spark):
    df = spark.range(3_000).withColumn("stratum", (col("id") % 3).cast("string"))
    split_df = stratified_holdout(df, "stratum", {"0": 0.5, "1": 1.0}, "id")
    counts = Counter(values(split_df, "stratum", "side"))
    assert 430 < counts["0", "test"] < 570
    assert counts["1", "test"] == counts["2", "train"] == 1_000


def test_stratified_sample_keeps_all_rows_without_train_test_leakage(spark, odd_dir):
    sample_df = sentiment.stratified_sample(spark, odd_dir)
    assert_same_rows(
        sample_df.drop("side"),
        sentiment.sentiment_corpus(spark, odd_dir).select("review_id", "star_rating"),
    )
    assert_same_rows(sample_df, sentiment.stratified_sample(spark, odd_dir))

    rows = sample_df.collect()
    ids_by_split = {
        split: {row.review_id for row in rows if row.side == split}
        for split in ("train", "test", "excluded")
    }
    assert not ids_by_split["train"] & ids_by_split["test"]
    assert {"HOT"} <= ids_by_split["excluded"] <= ids_by_split["test"]
    test_counts = Counter(row.star_rating for row in rows if row.side == "test")
    for rating, stratum_size in Counter(row.star_rating for row in rows).items():
        assert (
            abs(test_counts[rating] - 0.2 * stratum_size)
            <= 2 * math.sqrt(stratum_size) + 1
        )
