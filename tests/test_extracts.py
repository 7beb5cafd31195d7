"""Tests for writing and reading the CSV extracts."""

import csv
from itertools import product

import pytest

from reviewlake.plans.extracts import EXTRACTS, read_extract, write_extracts
from reviewlake.queries import metrics
from reviewlake.sources.extracts import read_csv, write_csv
from tests.builders import make_df, make_lake_table, make_review
from tests.compare import assert_same_rows, values


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    # Synthetic corrupted text: every string of up to three characters that need special handling in CSV.
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in product('a ,"\\\r\n\t#\0é', repeat=length)
    ]
    schema = "first string, number int, last string"
    df = make_df(
        spark,
        [(text, i, text) for i, text in enumerate([None, "null", "007", *texts])],
        schema,
    )
    write_csv(df, str(tmp_path))
    assert_same_rows(read_csv(spark, str(tmp_path), schema), df)


@pytest.mark.usefixtures("many_tasks")
def test_rerun_overwrites_extracts_and_sorts_products_across_files(spark, tmp_path):
    ratings = ["2", "N/A", "5", "1", "3", "4"]
    rows = [
        make_review(product_id=f"P{rating}", star_rating=rating) for rating in ratings
    ]
    make_lake_table(
        spark,
        tmp_path / "table",
        [*rows, make_review(customer_id=None), make_review(day="2015-01-01")],
    )
    output_dir = tmp_path / "extracts"

    assert write_extracts(spark, str(tmp_path), str(output_dir), "table") == (8, 7, 1)
    assert write_extracts(
        spark, str(tmp_path), str(output_dir), "table", "2014-01-01", "2014-12-31"
    ) == (7, 6, 1)
    assert {path.name for path in output_dir.iterdir()} == set(EXTRACTS)
    assert values(
        read_extract(spark, str(output_dir), "star-rating-dist"), "star_rating"
    ) == sorted(ratings)

    files = sorted(output_dir.glob("avg-product-rating/*.csv"))
    ranked_ids = [
        row["product_id"]
        for path in files
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert len(files) > 1
    assert ranked_ids == ["P5", "P4", "P3", "P2", "P1", "PN/A"]


def test_avg_product_rating_sorts_descending_with_nulls_last(spark, odd_dir):
    averages = [
        row.avg_stars for row in metrics.avg_product_rating(spark, odd_dir).collect()
    ]
    non_null_averages = [avg for avg in averages if avg is not None]
    assert averages[-1] is None
    assert averages[: len(non_null_averages)] == sorted(non_null_averages, reverse=True)
