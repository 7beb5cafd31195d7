"""Tests for loading the archive into the lake: ingestion, backfill and the pipeline that publishes the extracts."""

import gzip
import logging
from datetime import UTC, date, datetime

import pytest

from reviewlake.periods import Period
from reviewlake.plans.backfill import backfill
from reviewlake.plans.extracts import read_extract
from reviewlake.plans.ingest import ingest, quarantine_rejects
from reviewlake.plans.publish import publish
from reviewlake.plans.validation import ValidationError, validate
from reviewlake.queries import inputs, lake, lake_sql
from reviewlake.schema import SLICE_SCHEMA
from reviewlake.session import session_defaults
from reviewlake.sources.archive import read_archive, read_lines, write_archive
from reviewlake.sources.lake import LakeTable
from reviewlake.sources.progress import ProgressTracker
from reviewlake.sources.tables import read_table
from tests.builders import (
    HEADER,
    to_archive_line,
    list_data_files,
    make_df,
    make_review,
    write_archive_file,
    write_data_folder,
)
from tests.compare import assert_same_rows, run_sql, values
from tests.counters import count_rows_read
from tests.faults import killed_at


@pytest.fixture
def archive(tmp_path) -> str:
    """Write an archive in which review A has two dates, B is duplicated and the last two lines are invalid."""
    ids_and_dates = [
        ("A", "2010-05-01"),
        ("B", "2011-05-01"),
        ("B", "2011-05-01"),
        ("A", "2012-05-01"),
        (None, "2012-05-01"),
    ]
    return write_archive_file(
        tmp_path / "archive",
        [*(make_review(*args) for args in ids_and_dates), "short\tline"],
    )


@pytest.mark.parametrize("shop", ["small_dir", "odd_dir", "empty_dir"])
def test_ingest_loads_all_valid_lines_with_single_load_timestamp(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    start = datetime.now(UTC)
    loaded = lake.ingest_reviews(spark, data_dir).toArrow()
    assert_same_rows(
        loaded.drop_columns("updated_ts"), run_sql(lake_sql.LOADED_ROWS_SQL, data_dir)
    )
    load_times = set(loaded["updated_ts"].to_pylist())
    assert len(load_times) == min(1, len(loaded))
    assert all(start <= load_time <= datetime.now(UTC) for load_time in load_times)


def test_second_ingest_appends_and_preserves_existing_files(spark, archive, tmp_path):
    first_load_files = list_data_files(
        ingest(spark, archive, str(tmp_path), "table", "2010-05-01", "2011-05-01").path
    )
    table = ingest(spark, archive, str(tmp_path), "table", "2011-05-01", "2012-04-30")
    assert values(table.read(), "review_id") == list("ABBBB")
    assert first_load_files < list_data_files(table.path)
    assert {name.split("/")[0] for name in first_load_files} == {
        "review_date=2010-05-01",
        "review_date=2011-05-01",
    }


def test_ingest_supports_filesystem_defined_only_in_session_config(
    spark, archive, tmp_path
):
    with session_defaults(
        spark, {"fs.viewfs.mounttable.shop.link./lake": tmp_path.as_uri()}
    ):
        table = ingest(spark, archive, "viewfs://shop/lake")
        assert values(
            table.read(Period.of("2011-01-01", "2011-12-31")), "review_id"
        ) == ["B", "B"]
    assert list_data_files(tmp_path / "reviews")


def test_read_archive_handles_gzip_and_crlf_line_endings(spark, tmp_path):
    (tmp_path / "part.tsv.gz").write_bytes(
        gzip.compress(f"{HEADER}\r\n{to_archive_line(make_review())}\r\n".encode())
    )
    assert values(read_archive(spark, str(tmp_path)), "review_id", "review_date") == [
        ("R1", date(2014, 3, 1))
    ]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    files = {
        "large.tsv": ["", *(f"line {n}" for n in range(500))],
        "small.tsv": ["twin", "twin"],
    }
    for name, lines in files.items():
        write_archive_file(tmp_path, lines, name)
    with session_defaults(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 700,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        numbered_lines = values(
            read_lines(spark, str(tmp_path)), "file_name", "line_no", "line_text"
        )
    assert numbered_lines == [
        (name, *line)
        for name, lines in files.items()
        for line in enumerate([HEADER, *lines], 1)
    ]


def test_write_archive_adds_header_to_every_file(spark, odd_dir, tmp_path):
    lines_df = read_table(spark, odd_dir, "review_lines")
    write_archive(lines_df.repartition(3), str(tmp_path / "files"))
    files = [
        path.read_text(encoding="utf-8").split("\n")[:-1]
        for path in tmp_path.glob("files/part-*")
    ]
    assert [file[0] for file in files] == [HEADER] * 3
    assert sorted(line for file in files for line in file[1:]) == values(
        lines_df.filter("line_no > 1"), "line_text"
    )


def test_header_loaded_and_rejected_counts_sum_to_line_count(spark, odd_dir, tmp_path):
    lines_df = read_table(spark, odd_dir, "review_lines")
    loaded_df = inputs.load_archived_reviews(spark, odd_dir)
    rejected_df = quarantine_rejects(lines_df, str(tmp_path))
    assert (
        lines_df.filter("line_no = 1").count() + loaded_df.count() + rejected_df.count()
        == lines_df.count()
    )
    assert len(list(tmp_path.glob("rejected-lines/reason=*"))) == 7


def test_quote_parsing_is_opt_in(spark, tmp_path):
    # Synthetic headlines, one for each quoting case.
    headlines = {
        "INNER": 'a 5" disk',
        "OPEN": '"never closed',
        "TAB": '"a\tb"',
        "WRAPPED": '"say \\"hi\\""',
    }
    lines = [
        HEADER,
        *(
            to_archive_line(make_review(key, review_headline=headline))
            for key, headline in headlines.items()
        ),
    ]
    data_dir = write_data_folder(
        tmp_path, review_lines=[("a.tsv", *line) for line in enumerate(lines, 1)]
    )

    plain = dict(
        values(lake.ingest_reviews(spark, data_dir), "review_id", "review_headline")
    )
    quoted = dict(
        values(
            lake.ingest_quoted_archive(spark, data_dir), "review_id", "review_headline"
        )
    )
    differences = dict(
        values(lake.quoting_differences(spark, data_dir), "review_id", "status")
    )
    assert plain == {key: headlines[key] for key in ("INNER", "OPEN", "WRAPPED")}
    assert quoted == {"INNER": 'a 5" disk', "TAB": "a\tb", "WRAPPED": 'say "hi"'}
    assert differences == {"OPEN": "missing", "TAB": "extra", "WRAPPED": "changed"}


def test_validation_passes_for_correct_quoted_load_and_fails_for_old_lake(
    spark, tmp_path, monkeypatch
):
    def make_line_rows(file_name: str, *headlines: str) -> list[tuple]:
        lines = [
            HEADER,
            *(
                to_archive_line(make_review(review_headline=headline))
                for headline in headlines
            ),
        ]
        return [(file_name, *line) for line in enumerate(lines, 1)]

    archive_tables = {
        "review_lines": make_line_rows("a.tsv", "plain"),
        "quoted_lines": make_line_rows("b.tsv", '"a\tb"', '"a\tb"', '"open'),
    }
    monkeypatch.setattr(
        LakeTable,
        "replace",
        lambda *_, **__: pytest.fail("The repair rewrote a partition."),
    )
    totals_df = lake.validate_quoted_load(
        spark, write_data_folder(tmp_path, **archive_tables, reviews=[make_review()])
    )
    assert totals_df.count() == 48
    assert values(
        totals_df.filter("NOT agrees"), "lake", "metric", "source_total", "lake_total"
    ) == [
        ("old", "helpful_votes", 3, 1),
        ("old", "row_count", 3, 1),
        ("old", "star_rating", 12, 4),
        ("old", "total_votes", 6, 2),
    ]


def test_validation_logs_source_and_lake_rows_and_detects_missing_load(
    spark, archive, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "reviewlake")
    ingest(spark, archive, str(tmp_path), "table", end="2011-12-31")
    totals_df = validate(
        spark, archive, str(tmp_path), "table", "2009-01-01", "2012-12-31"
    )
    row_counts = values(
        totals_df.filter("metric = 'row_count'"), "end_date", "difference", "agrees"
    )
    assert row_counts == [
        (date(2011, 12, 31), 0, True),
        (date(2012, 12, 31), -1, False),
    ]
    assert caplog.text.count("review_id=") == 4 + 3


def test_backfill_resumes_from_interrupted_slice(spark, archive, tmp_path):
    year_ranges = [(3, 2012, 2012), (1, 2010, 2011), (2, 2011, 2011)]
    slices_df = make_df(
        spark,
        [
            (slice_no, date(start, 1, 1), date(end, 12, 31))
            for slice_no, start, end in year_ranges
        ],
        SLICE_SCHEMA,
    )
    table = LakeTable(spark, str(tmp_path / "table"))
    with killed_at(ProgressTracker, "record", call=2):
        backfill(archive, table, slices_df)

    assert backfill(archive, table, slices_df) == [2, 3]
    assert backfill(archive, table, slices_df) == []
    expected = [("A", date(2012, 5, 1), 3), ("B", date(2011, 5, 1), 2)]
    assert values(table.read(), "review_id", "review_date", "slice_no") == expected


def test_backfill_skips_table_scan_for_slice_of_new_reviews(spark, tmp_path):
    bulk_reviews = [make_review(f"R{n}", "2010-05-01") for n in range(1000)]
    write_archive_file(tmp_path / "archive", bulk_reviews)
    archive = write_archive_file(
        tmp_path / "archive", [make_review("A", "2011-05-01")], "later.tsv"
    )
    slices_df = make_df(
        spark,
        [(year, date(year, 1, 1), date(year, 12, 31)) for year in (2010, 2011)],
        SLICE_SCHEMA,
    )
    table = LakeTable(spark, str(tmp_path / "table"))

    # Each row is read five times: to parse, list dates, find duplicate keys, deduplicate and write.
    assert count_rows_read(
        spark, lambda: backfill(archive, table, slices_df)
    ) < 5.1 * len(bulk_reviews)
    assert table.read().count() == len(bulk_reviews) + 1


def test_backfill_deduplicates_reviews_across_slices_and_runs(spark, tmp_path):
    versions = [
        make_review("A", f"{year}-05-01", review_body=None)
        for year in (2010, 2011, 2012)
    ]
    edge_cases = [
        make_review("B", "2011-05-01"),
        make_review("B", "2011-06-01"),
        make_review(None, "2011-05-01"),
        make_review("C", None),
        "",
    ]
    archive = write_archive_file(
        tmp_path / "archive", [*versions, *edge_cases, *edge_cases]
    )
    year_ranges = [(1, 2012, 2012), (2, 2011, 2011), (3, 2012, 2010), (4, 2010, 2010)]
    slices_df = make_df(
        spark,
        [
            (slice_no, date(start, 1, 1), date(end, 12, 31))
            for slice_no, start, end in year_ranges
        ],
        SLICE_SCHEMA,
    )
    table = LakeTable(spark, str(tmp_path / "table"))

    assert backfill(archive, table, slices_df, max_slices=1) == [1]
    assert backfill(archive, table, slices_df) == [2, 3, 4]
    expected = [
        ("A", date(2010, 5, 1), 4, None),
        ("B", date(2011, 6, 1), 2, "It works well."),
    ]
    assert (
        values(table.read(), "review_id", "review_date", "slice_no", "review_body")
        == expected
    )


def test_publish_is_idempotent_across_restarts(spark, archive, tmp_path):
    run_dir = str(tmp_path / "run")
    with killed_at(ProgressTracker, "record"):
        publish(spark, archive, run_dir)

    assert publish(spark, archive, run_dir, stop_after="validate") == [
        "load",
        "validate",
    ]
    assert publish(spark, archive, run_dir) == ["extract"]
    assert publish(spark, archive, run_dir) == []
    partitions = {
        name.split("/")[0] for name in list_data_files(f"{run_dir}/lake/reviews")
    }
    assert partitions == {f"review_date={year}-05-01" for year in (2010, 2011, 2012)}
    yearly_counts_df = read_extract(
        spark, f"{run_dir}/extracts", "review-qty-evolution"
    )
    assert values(yearly_counts_df, "year", "review_count") == [
        (2010, 1),
        (2011, 2),
        (2012, 1),
    ]


def test_publish_writes_no_extracts_when_validation_fails(spark, archive, tmp_path):
    run_dir = tmp_path / "run"
    publish(spark, archive, str(run_dir), stop_after="load")
    write_archive_file(tmp_path / "archive", [make_review("LATE")], "late.tsv")
    with pytest.raises(ValidationError):
        publish(spark, archive, str(run_dir))
    assert (run_dir / "validation").exists()
    assert not (run_dir / "extracts").exists()
