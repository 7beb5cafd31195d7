"""End-to-end CLI tests, from argument parsing to persisted output."""

import shutil

import pytest

from reviewlake import cli
from reviewlake.commands import COMMANDS
from reviewlake.sources.lake import LakeTable
from tests import odd_shop
from tests.builders import (
    list_data_files,
    make_review,
    write_archive_file,
    write_data_folder,
)
from tests.compare import values


@pytest.fixture
def run(spark, capsys):
    def run_job(*args) -> str:
        cli.run(spark, cli.build_parser().parse_args(list(map(str, args))))
        return capsys.readouterr().out

    return run_job


@pytest.mark.parametrize("job", [*COMMANDS, "query"])
def test_help_prints_usage_for_every_job(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"])
    assert f"usage: reviewlake {job}" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("job", "most"),
    [
        ("ingest", 5),
        ("validate", 5),
        ("extracts", 5),
        ("train-sentiment", 5),
        ("score-sentiment", 3),
        ("recommend", 5),
    ],
)
def test_main_jobs_have_only_optional_arguments(job, most):
    parser = cli.build_parser()
    assert parser.parse_args([job]) != parser.parse_args([job, *["x"] * most])
    with pytest.raises(SystemExit):
        parser.parse_args([job, *["x"] * (most + 1)])


def test_query_runs_by_name_and_saves_result(spark, run, odd_dir, tmp_path):
    assert "N/A" in run("--save", tmp_path / "result", "query", "safe_rating", odd_dir)
    assert sum(
        values(spark.read.parquet(str(tmp_path / "result")), "review_count")
    ) == len(odd_shop.REVIEWS)


def test_check_archive_reports_invalid_fields_and_rejected_lines(spark, run, tmp_path):
    archive = write_archive_file(
        tmp_path / "archive", [make_review(total_votes="many"), "short"]
    )
    assert "total_votes" in run("check-archive", archive, tmp_path)
    assert values(
        spark.read.parquet(str(tmp_path / "rejected-lines")), "line_no", "reason"
    ) == [(3, "short")]


def test_pipeline_runs_from_ingest_to_charts(run, tmp_path):
    archive = write_archive_file(
        tmp_path / "archive", [make_review("A"), make_review("B", "2015-01-01")]
    )
    run(
        "ingest",
        archive,
        tmp_path,
        "table",
        "2014-01-01",
        "2014-12-31",
        "--grain",
        "month",
    )
    assert "false" in run("validate", archive, tmp_path, "table")
    run("repair", archive, tmp_path / "table", tmp_path / "report")
    assert "false" not in run("validate", archive, tmp_path, "table")
    run("extracts", tmp_path, tmp_path / "extracts", "table")
    run("charts", tmp_path / "extracts")
    chart_points = "".join(
        path.read_text() for path in tmp_path.glob("extracts/chart-points/*.csv")
    )
    assert "review-qty-evolution,2015,PC,1.0" in chart_points


def test_backfilled_table_supports_upsert_reload_ingest_and_compaction(
    spark, run, tmp_path
):
    archive = write_archive_file(
        tmp_path / "archive", [make_review("A"), make_review("B", "2015-01-01")]
    )
    data_dir = write_data_folder(
        tmp_path, **odd_shop.FIXED_TABLES, review_updates=[make_review("C", batch_no=1)]
    )
    run("backfill", archive, tmp_path / "table", f"{data_dir}/load_slices.parquet")
    run(
        "upsert",
        f"{data_dir}/review_updates.parquet",
        tmp_path / "table",
        tmp_path / "quarantine",
    )
    run("reload", archive, tmp_path / "table", "2015-01-01", "2015-12-31")
    run("ingest", archive, tmp_path, "table", "2015-01-01")
    run("compact", tmp_path / "table", tmp_path / "monthly")
    assert values(
        LakeTable(spark, str(tmp_path / "monthly")).read(), "review_id"
    ) == list("ABC")


def test_quoted_flag_is_consistent_across_jobs_that_read_the_archive(
    spark, run, tmp_path
):
    archive = write_archive_file(
        tmp_path / "archive",
        [make_review("A", review_headline='"a\tb"'), make_review('"B"')],
    )
    plan_path = (
        f"{write_data_folder(tmp_path, **odd_shop.FIXED_TABLES)}/load_slices.parquet"
    )
    run("backfill", archive, tmp_path / "table", plan_path, "--quoted")
    run("reload", archive, tmp_path / "table", "2014-01-01", "2014-12-31", "--quoted")
    files_before = list_data_files(tmp_path / "table")

    assert "false" in run("validate", archive, tmp_path, "table")
    assert "false" not in run(
        "validate",
        archive,
        tmp_path,
        "table",
        "--quoted",
        "--previews",
        tmp_path / "previews",
    )
    run("repair", archive, tmp_path / "table", tmp_path / "report", "--quoted")
    run("purge", archive, tmp_path / "table", "--quoted")
    run("publish", archive, tmp_path / "published", "--quoted")
    assert list_data_files(tmp_path / "table") == files_before
    for output_path in (
        "table",
        "published/lake/reviews",
        "previews/archive.parquet",
        "previews/lake.parquet",
    ):
        df = spark.read.parquet(str(tmp_path / output_path))
        assert values(df, "review_id", "review_headline") == [
            ("A", "a\tb"),
            ("B", "Fine"),
        ]


def test_trained_model_scores_text_argument(run, odd_dir, tmp_path):
    assert "majority_f1" in run("train-sentiment", odd_dir, tmp_path, "reviews.parquet")
    output = run(
        "score-sentiment", tmp_path, "--text", "awful useless lamp\ngreat perfect lamp"
    ).replace(" ", "")
    assert "|awfuluselesslamp|3|0|" in output
    assert "|greatperfectlamp|3|2|" in output


def test_learnt_lexicon_can_replace_text_preparation_artefact(
    spark, run, odd_dir, tmp_path
):
    shutil.copytree(odd_dir, tmp_path / "model")
    run(
        "learn-lexicon",
        f"{odd_dir}/reviews.parquet",
        odd_dir,
        tmp_path / "learnt",
        "--min-count",
        2,
    )
    run(
        "score-sentiment",
        tmp_path,
        "model",
        "learnt",
        "--texts",
        f"{odd_dir}/unrated_texts.parquet",
    )
    assert spark.read.parquet(f"{tmp_path}/scored_texts.parquet").count() == len(
        odd_shop.TABLES["unrated_texts"]
    )


def test_saved_recommender_returns_only_unseen_products(spark, run, odd_dir, tmp_path):
    run("recommend", odd_dir, tmp_path, "reviews.parquet")
    run("recommend-saved", tmp_path, "--unseen-in", f"{odd_dir}/reviews.parquet")
    recommendations = set(
        values(
            spark.read.parquet(f"{tmp_path}/top_products.parquet"),
            "customer_id",
            "product_id",
        )
    )
    assert recommendations
    assert recommendations.isdisjoint(
        (row["customer_id"], row["product_id"]) for row in odd_shop.REVIEWS
    )


@pytest.mark.parametrize(
    ("job", "arriving", "folders", "result"),
    [
        ("stream-lines", "review_lines", ["table", "state"], "table"),
        ("stream-updates", "review_updates", ["table", "state"], "table"),
        ("stream-counts", "reviews", ["state"], "state/base"),
        ("stream-ratings", "review_updates", ["state"], "state/counts/base"),
        ("stream-sentiment", "unrated_texts", ["state", "saved"], "state/scored"),
    ],
)
def test_streaming_job_processes_available_input_and_terminates(
    spark, run, odd_dir, tmp_path, job, arriving, folders, result
):
    for artefact in ("model", "text-preparation"):
        shutil.copytree(odd_dir, tmp_path / "saved" / artefact)
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{odd_dir}/{arriving}.parquet", tmp_path / "inbox")
    run(job, tmp_path / "inbox", *(tmp_path / name for name in folders))
    assert not spark.read.parquet(str(tmp_path / result)).isEmpty()
