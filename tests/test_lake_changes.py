"""Tests for merge, reload, repair and compaction: which files change on disk, and whether reruns are idempotent."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from reviewlake.operators.reconciliation import compare_days, subtotals
from reviewlake.operators.versions import get_latest_records, with_merge_outcome
from reviewlake.periods import Period
from reviewlake.plans import maintenance
from reviewlake.plans.product_ratings import ProductRatings
from reviewlake.plans.upsert import merge, upsert
from reviewlake.plans.validation import ValidationError
from reviewlake.schema import UPDATE_SCHEMA, VERSION_COLUMNS
from reviewlake.settings import SMALL_FILE_BYTES
from reviewlake.sources.archive import read_archive
from reviewlake.sources.journal import Journal
from reviewlake.sources.lake import PartitionGrain, LakeTable
from reviewlake.sources.progress import ProgressTracker
from tests.builders import (
    make_lake_df,
    list_data_files,
    make_df,
    make_lake_table,
    make_timestamp,
    make_review,
    write_archive_file,
)
from tests.compare import assert_same_rows, values
from tests.counters import count_rows_read
from tests.faults import killed_at

A = make_review("A", "2014-01-01")
B = make_review("B", "2014-01-02")
C = make_review("C", "2015-01-01")


def assert_table_contains_exactly(table: LakeTable, rows: list[dict]) -> None:
    assert_same_rows(table.read().select(*VERSION_COLUMNS), make_df(table.spark, rows))


def list_2015_partition_files(table: LakeTable) -> set[str]:
    return {name for name in list_data_files(table.path) if "=2015" in name}


def list_parquet_files(folder: Path) -> set[str]:
    return {str(path.relative_to(folder)) for path in folder.rglob("*.parquet")}


def test_get_latest_records_keeps_whole_row_and_breaks_ties_by_greatest_value(spark):
    latest = make_review(hours=1, review_headline="", review_body=None)
    rows = [
        make_review(hours=0, marketplace="ZZ"),
        make_review(hours=1, review_headline=None),
        latest,
    ]
    assert_same_rows(get_latest_records(make_df(spark, rows)), make_df(spark, [latest]))


@pytest.mark.parametrize("batch_numbers", [(1, 2), (2, 1)])
def test_upsert_handles_moved_new_stale_and_invalid_rows(
    spark, tmp_path, batch_numbers
):
    table = make_lake_table(spark, tmp_path / "table", [A, B, B, C])
    untouched_files = list_2015_partition_files(table)
    moved = make_review("A", "2014-06-01", hours=2)
    inserted = make_review("D", "2014-01-02")
    batches = [make_review("A", "2014-03-01", hours=1), inserted, make_review(None)], [
        moved,
        make_review("B", hours=-1),
    ]
    updates = [
        {**row, "batch_no": batch_no}
        for batch_no, rows in zip(batch_numbers, batches)
        for row in rows
    ]

    for _ in range(2):
        upsert(
            table, make_df(spark, updates, UPDATE_SCHEMA), str(tmp_path / "quarantine")
        )
        assert_table_contains_exactly(table, [moved, B, C, inserted])
    assert list_2015_partition_files(table) == untouched_files
    assert values(spark.read.parquet(str(tmp_path / "quarantine")), "review_id") == [
        None
    ]


def test_additional_batch_scans_its_partitions_once(spark, tmp_path):
    existing_rows = [make_review(f"R{n}") for n in range(1000)]

    def count_upsert_reads(num_batches: int) -> int:
        table = make_lake_table(spark, tmp_path / f"table-{num_batches}", existing_rows)
        updates_df = make_df(
            spark,
            [make_review(f"R{n}", hours=1, batch_no=n) for n in range(num_batches)],
            UPDATE_SCHEMA,
        )
        return count_rows_read(
            spark, lambda: upsert(table, updates_df, str(tmp_path / "quarantine"))
        )

    assert (
        len(existing_rows)
        <= count_upsert_reads(2) - count_upsert_reads(1)
        < 1.1 * len(existing_rows)
    )


@pytest.mark.parametrize("strategies", [[], ["as_if_large"]])
def test_upsert_applies_each_batch_on_top_of_earlier_batches(
    spark, tmp_path, request, strategies
):
    for fixture_name in strategies:
        request.getfixturevalue(fixture_name)
    untouched = make_review("E", review_body=None)
    null_body_update = make_review("B", "2014-01-02", hours=1, review_body=None)
    existing_rows = [A, make_review("A", "2013-01-01", hours=-1), B, B, C, untouched]
    moved = make_review("A", "2014-06-01", hours=2)
    inserted = make_review("D", hours=1, star_rating=None)
    tie_winner = {**moved, "review_date": date(2014, 7, 1)}
    batches = [
        [moved, moved, make_review("D", "2012-01-01"), make_review(None)],
        [
            make_review("A", "2014-05-01", hours=1),
            C,
            {**C, "review_body": None},
            make_review("B", None, hours=9),
        ],
        [make_review(None, None)],
        [tie_winner, null_body_update, inserted],
    ]
    updates = [
        {**row, "batch_no": batch_no}
        for batch_no, rows in enumerate(batches, -1)
        for row in rows
    ]
    table = make_lake_table(spark, tmp_path / "table", existing_rows)

    previous_versions = upsert(
        table, make_df(spark, updates, UPDATE_SCHEMA), str(tmp_path / "quarantine")
    )
    assert_table_contains_exactly(
        table, [tie_winner, null_body_update, C, inserted, untouched]
    )
    assert values(spark.read.parquet(str(tmp_path / "quarantine")), "batch_no") == [
        -1,
        0,
        1,
    ]
    expected = [
        ("A", "updated"),
        ("B", "updated"),
        ("C", "kept"),
        ("D", "inserted"),
        ("E", "kept"),
    ]
    for baseline_dfs in (previous_versions, [make_df(spark, existing_rows)]):
        assert (
            values(
                with_merge_outcome(table.read(), *baseline_dfs), "review_id", "outcome"
            )
            == expected
        )


def test_empty_upsert_leaves_files_unchanged(spark, tmp_path):
    table = make_lake_table(spark, tmp_path / "table", [A, B])
    files_before = list_data_files(table.path)
    previous_versions = upsert(
        table, make_df(spark, [], UPDATE_SCHEMA), str(tmp_path / "quarantine")
    )
    assert values(with_merge_outcome(table.read(), *previous_versions), "outcome") == [
        "kept",
        "kept",
    ]
    assert list_data_files(table.path) == files_before


@pytest.mark.parametrize("strategies", [[], ["as_if_large"]])
def test_merge_rewrites_only_changed_partitions(spark, tmp_path, request, strategies):
    for name in strategies:
        request.getfixturevalue(name)
    table = make_lake_table(spark, tmp_path, [A, B, C])
    files_before, stale_rows = list_data_files(tmp_path), [
        C,
        C,
        make_review("B", "2013-01-01", hours=-1),
        {**A, "total_votes": 1},
    ]
    assert merge(table, make_lake_df(spark, stale_rows)) == set()
    assert list_data_files(tmp_path) == files_before

    moved = make_review("A", "2014-06-01", hours=1)
    merge(table, make_lake_df(spark, [*stale_rows, moved]))
    changed_partitions = {
        name.split("/")[0] for name in list_data_files(tmp_path) ^ files_before
    }
    assert changed_partitions == {"review_date=2014-01-01", "review_date=2014-06-01"}
    assert_table_contains_exactly(table, [moved, B, C])

    files_before, inserted = list_data_files(tmp_path), make_review("D", "2015-01-01")
    merge(table, make_lake_df(spark, [inserted]))
    assert files_before < list_data_files(tmp_path)
    assert_table_contains_exactly(table, [moved, B, C, inserted])


def test_repeated_merges_limit_file_count_without_reshuffling_unchanged_rows(
    spark, tmp_path, set_limit
):
    days = [f"2014-01-{day:02}" for day in range(1, 21)]
    rows = {
        (day, n): make_review(f"{day}/{n}", day) for day in days for n in range(200)
    }
    table = make_lake_table(spark, tmp_path, rows.values())
    set_limit(
        SMALL_FILE_BYTES,
        2 * max((tmp_path / name).stat().st_size for name in list_data_files(tmp_path)),
    )

    for n in range(3):
        corrections = {
            (day, n): make_review(f"{day}/{n}", day, hours=1) for day in days
        }
        merge(table, make_lake_df(spark, corrections.values()))
        rows |= corrections
    assert_table_contains_exactly(table, list(rows.values()))
    for day in days:
        files = (tmp_path / f"review_date={day}").glob("*.parquet")
        assert sorted(pq.read_metadata(file).num_rows for file in files) == [3, 197]


def test_merge_rerun_recovers_from_crash_between_insert_and_delete(spark, tmp_path):
    table = make_lake_table(spark, tmp_path, [A, B, C])
    moved = make_review("A", "2015-01-01", hours=1)
    with killed_at(LakeTable, "replace"):
        merge(table, make_lake_df(spark, [moved]))
    merge(table, make_lake_df(spark, [moved]))
    assert_table_contains_exactly(table, [moved, B, C])


def test_purge_removes_all_rows_of_deleted_reviews_and_skips_other_partitions(
    spark, tmp_path
):
    table = make_lake_table(
        spark, tmp_path, [A, A, B, make_review("B", "2014-01-01", hours=1), C]
    )
    untouched_files = list_2015_partition_files(table)
    active_keys_df = make_df(spark, [A, A, C, make_review("D"), make_review(None)])
    assert maintenance.purge_deleted_reviews(table, active_keys_df) == {
        date(2014, 1, 1),
        date(2014, 1, 2),
    }
    assert maintenance.purge_deleted_reviews(table, active_keys_df) == set()
    assert_table_contains_exactly(table, [A, A, C])
    assert list_2015_partition_files(table) == untouched_files


@pytest.mark.parametrize("grain", [PartitionGrain.DAY, PartitionGrain.YEAR])
def test_reload_overwrites_only_days_in_period(spark, tmp_path, grain):
    table = make_lake_table(spark, tmp_path / "table", [A, A, B, C], grain)
    untouched_files = list_2015_partition_files(table)
    late_review = make_review("D", "2014-01-03", hours=9)
    archive_df = read_archive(
        spark,
        write_archive_file(
            tmp_path / "archive",
            [late_review, late_review, make_review("E", "2014-01-04")],
        ),
    )

    for _ in range(2):
        maintenance.reload_period(
            table, archive_df, Period.of("2014-01-02", "2014-01-03"), make_timestamp(9)
        )
        assert_table_contains_exactly(table, [A, A, late_review, late_review, C])
    assert list_2015_partition_files(table) == untouched_files


def test_repair_reloads_only_days_with_mismatched_totals(spark, tmp_path):
    table = make_lake_table(spark, tmp_path / "table", [A, A, B, C])
    untouched_files = list_2015_partition_files(table)
    report_dir = str(tmp_path / "report")
    archive_df = read_archive(
        spark,
        write_archive_file(tmp_path / "archive", [A, {**C, "review_body": "Edited."}]),
    )

    assert maintenance.repair_mismatched_days(
        table, archive_df, report_dir, load_time=make_timestamp(9)
    ) == [date(2014, 1, 1), date(2014, 1, 2)]
    assert values(
        spark.read.csv(f"{report_dir}/faulty-dates", header=True), "review_date"
    ) == ["2014-01-01", "2014-01-02"]
    assert maintenance.repair_mismatched_days(table, archive_df, report_dir) == []
    assert_table_contains_exactly(table, [{**A, "updated_ts": make_timestamp(9)}, C])
    assert list_2015_partition_files(table) == untouched_files


def test_repair_raises_if_mismatch_persists(spark, tmp_path, monkeypatch):
    table = make_lake_table(spark, tmp_path / "table", [A, A])
    archive_df = read_archive(spark, write_archive_file(tmp_path / "archive", [A]))
    monkeypatch.setattr(table, "replace", lambda *args, **kwargs: None)
    with pytest.raises(ValidationError):
        maintenance.repair_mismatched_days(table, archive_df, str(tmp_path / "report"))


def test_reconciliation_is_exact_with_very_large_rating(spark):
    def compute_subtotals(*ratings: str):
        return subtotals(
            make_df(spark, [make_review(star_rating=rating) for rating in ratings])
        )

    large_rating = "9" * 25
    assert values(
        compare_days(
            compute_subtotals("0.1", large_rating, "4"),
            compute_subtotals("4", "0.1", large_rating),
        ),
        "agrees",
    ) == [True]
    assert values(
        compare_days(
            compute_subtotals(large_rating, "4"), compute_subtotals(large_rating, "5")
        ),
        "agrees",
    ) == [False]


def test_compaction_rerun_overwrites_monthly_table(spark, tmp_path):
    table = make_lake_table(spark, tmp_path / "table", [A, A, B, C])
    for _ in range(2):
        monthly_counts_df = maintenance.compact(table, str(tmp_path / "monthly"))
        assert values(monthly_counts_df, "rows_before", "rows_after") == [
            (1, 1),
            (3, 2),
        ]
    assert len(list_data_files(tmp_path / "monthly")) == 2
    assert_table_contains_exactly(
        LakeTable(spark, str(tmp_path / "monthly")), [A, B, C]
    )


def test_compaction_rejects_source_path_as_target(spark, tmp_path):
    with pytest.raises(ValueError, match="destroy"):
        maintenance.compact(make_lake_table(spark, tmp_path, [A]), f"file:{tmp_path}/")


def test_product_ratings_apply_corrections_exactly_once_despite_crashes(
    spark, tmp_path
):
    steps = [
        (
            [make_review("A", star_rating="1"), make_review("B"), make_review("C")],
            [("P1", 3, 3)],
        ),
        ([make_review("A", hours=2, product_id="P2")], [("P1", 2, 4), ("P2", 1, 4)]),
        (
            [make_review("A", hours=1), make_review("B"), make_review("C", hours=0.5)],
            [("P1", 2, 4), ("P2", 1, 4)],
        ),
        ([make_review("A", hours=3, review_body=None)], [("P1", 2, 4)]),
        ([make_review("C", hours=1, star_rating="5")], [("P1", 2, 4.5)]),
    ]
    for step_no, (versions, expected) in enumerate(steps):
        ratings = ProductRatings(spark, str(tmp_path))
        for call_no in (1, 2):
            with killed_at(ProgressTracker, "record", call_no):
                ratings.apply(f"step-{step_no}", make_df(spark, versions))
        for _ in range(2):
            ratings.apply(f"step-{step_no}", make_df(spark, versions))
        assert (
            values(ratings.read(), "product_id", "rated_count", "avg_stars") == expected
        )


def test_product_ratings_skip_stale_rows_and_touch_one_bucket_per_correction(
    spark, tmp_path
):
    ratings = ProductRatings(spark, str(tmp_path))
    ratings.apply("lake", make_df(spark, [make_review(f"R{n}") for n in range(100)]))
    files_before = list_parquet_files(tmp_path)
    ratings.apply(
        "stale",
        make_df(
            spark, [make_review("R1"), make_review("R2", hours=-1, star_rating="1")]
        ),
    )
    assert list_parquet_files(tmp_path) == files_before

    ratings.apply(
        "correction", make_df(spark, [make_review("R1", hours=1, star_rating="5")])
    )
    (bucket,) = {path.name for path in tmp_path.glob("ledger/level-0/bucket=*")}
    assert files_before < list_parquet_files(tmp_path)
    for path in tmp_path.glob("ledger/base/*/*.parquet"):
        if path.parent.name != bucket:
            path.write_text("Spoilt for the test: opening this file would fail.")
    ratings.apply(
        "another", make_df(spark, [make_review("R1", hours=2, star_rating="2")])
    )
    assert values(ratings.read(), "rated_count", "avg_stars") == [(100, 3.98)]


def test_journal_retains_every_step_and_compacts_into_few_levels(spark, tmp_path):
    journal = Journal(spark, str(tmp_path), spark.range(0).schema, DataFrame.distinct)
    for step in range(9):
        assert journal.add(f"step-{step}", spark.range(step, step + 1))
        assert not journal.add(f"step-{step}", spark.range(99))
        assert values(journal.read(), "id") == list(range(step + 1))
    assert len(list(tmp_path.glob("level-*"))) == 4
