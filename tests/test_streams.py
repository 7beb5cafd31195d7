"""Test that streaming jobs process each row exactly once across crashes and restarts."""

import os
from collections.abc import Callable
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from reviewlake.queries import streams, streams_sql
from reviewlake.schema import LINE_SCHEMA, TEXT_SCHEMA, VERSION_SCHEMA
from reviewlake.sentiment.model import SentimentModel
from reviewlake.sources.lake import LakeTable
from reviewlake.sources.progress import ProgressTracker
from reviewlake.streaming.evolution import count_reviews
from reviewlake.streaming.feed import FileFeed, replay_as_stream
from reviewlake.streaming.lake import ingest_lines, upsert_updates
from reviewlake.streaming.ratings import track_product_ratings
from reviewlake.streaming.sentiment import score_texts
from reviewlake.text.preparation import TextPreprocessor
from tests.builders import (
    HEADER,
    to_archive_line,
    make_df,
    make_lake_table,
    make_timestamp,
    make_review,
)
from tests.compare import assert_same_rows, run_sql, values
from tests.counters import count_rows_read
from tests.faults import killed_at


@pytest.fixture
def feed(spark, tmp_path) -> FileFeed:
    return FileFeed(spark, str(tmp_path / "inbox"), str(tmp_path / "progress"))


def append_to_inbox(feed: FileFeed, rows: list, schema=VERSION_SCHEMA) -> None:
    make_df(feed.spark, rows, schema).write.parquet(feed.inbox, mode="append")


def run_with_batch_replay(
    feed: FileFeed,
    job: Callable[[], DataFrame],
    first: list,
    second: list,
    schema=VERSION_SCHEMA,
):
    """Run the job on two batches, deleting checkpoint commits in between to simulate a crash after the sink write."""
    append_to_inbox(feed, first, schema)
    job()
    for commit in Path(feed.progress).glob("*/commits/*"):
        commit.unlink()
    append_to_inbox(feed, second, schema)
    return job()


@pytest.mark.parametrize("shop", ["small_dir", "odd_dir", "empty_dir"])
def test_stream_ingest_matches_reference_sql(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    loaded = streams.stream_ingest(spark, data_dir).toArrow()
    assert loaded["updated_ts"].null_count == 0
    assert_same_rows(
        loaded.drop_columns("updated_ts"),
        run_sql(streams_sql.STREAMED_ROWS_SQL, data_dir),
    )


def test_each_line_is_loaded_or_quarantined_exactly_once(spark, feed, tmp_path):
    texts = [
        HEADER,
        to_archive_line(make_review("A")),
        "",
        to_archive_line(make_review("A")),
        to_archive_line(make_review("B", None)),
    ]
    lines = [("a.tsv", line_no, text) for line_no, text in enumerate(texts, 1)]
    table = LakeTable(spark, str(tmp_path / "table"))
    quarantine = str(tmp_path / "quarantine")

    loaded = run_with_batch_replay(
        feed,
        lambda: ingest_lines(feed, table, quarantine),
        lines[:3],
        lines[3:],
        LINE_SCHEMA,
    )
    assert values(loaded, "line_no") == [2, 4]
    assert values(spark.read.parquet(quarantine), "line_no", "reason") == [
        (3, "blank"),
        (5, "no_date"),
    ]
    with pytest.raises(ValueError, match="written by a stream"):
        table.append(loaded)


def test_stream_ingest_rejects_table_written_by_batch_jobs(spark, feed, tmp_path):
    append_to_inbox(feed, [], LINE_SCHEMA)
    with pytest.raises(ValueError, match="written by batch jobs"):
        ingest_lines(
            feed,
            make_lake_table(spark, tmp_path / "table", [make_review()]),
            str(tmp_path / "quarantine"),
        )


def test_each_update_is_merged_or_quarantined_exactly_once(spark, feed, tmp_path):
    table = make_lake_table(spark, tmp_path / "table", [make_review("A")])
    quarantine = str(tmp_path / "quarantine")
    first = [make_review("A", "2015-01-01", hours=2), make_review("B", None)]
    second = [make_review("A", hours=1), make_review("C")]
    merged = run_with_batch_replay(
        feed, lambda: upsert_updates(feed, table, quarantine), first, second
    )
    assert values(merged, "review_id", "review_date") == [
        ("A", date(2015, 1, 1)),
        ("C", date(2014, 3, 1)),
    ]
    assert values(spark.read.parquet(quarantine), "review_id") == ["B"]


def test_upsert_matches_review_appended_externally_between_runs(spark, feed, tmp_path):
    table = make_lake_table(spark, tmp_path / "table", [make_review("A")])
    quarantine = str(tmp_path / "quarantine")
    append_to_inbox(feed, [make_review("A", hours=1)])
    upsert_updates(feed, table, quarantine)
    table.append(make_df(spark, [make_review("B", "2010-01-01")]))
    append_to_inbox(feed, [make_review("B", hours=1)])
    merged = upsert_updates(feed, table, quarantine)
    assert values(merged, "review_id", "review_date") == [
        ("A", date(2014, 3, 1)),
        ("B", date(2014, 3, 1)),
    ]


def test_upsert_inserts_new_reviews_without_table_scan(spark, feed, tmp_path):
    existing = [make_review(f"R{n}") for n in range(1000)]
    table = make_lake_table(spark, tmp_path / "table", existing)
    quarantine = str(tmp_path / "quarantine")
    append_to_inbox(feed, [make_review("A")])
    upsert_updates(feed, table, quarantine)

    append_to_inbox(feed, [make_review("B")])
    assert (
        count_rows_read(spark, lambda: upsert_updates(feed, table, quarantine))
        < len(existing) / 10
    )
    assert table.read().count() == len(existing) + 2
    assert len(ProgressTracker(spark, f"{feed.progress}/dates/applied")) == 3


def test_batch_with_duplicate_and_invalid_updates_completes_after_crash(
    spark, feed, tmp_path
):
    table = make_lake_table(spark, tmp_path / "table", [make_review("A")])
    quarantine = str(tmp_path / "quarantine")
    update = make_review("A", "2015-01-01", hours=1, review_body=None)
    append_to_inbox(feed, [update, update, make_review(None)])
    with killed_at(LakeTable, "replace"):
        upsert_updates(feed, table, quarantine)

    append_to_inbox(feed, [make_review("A", None, hours=2)])
    assert_same_rows(
        upsert_updates(feed, table, quarantine).select(VERSION_SCHEMA.names),
        make_df(spark, [update]),
    )
    assert values(spark.read.parquet(quarantine), "stream_batch") == [0, 1]


def test_state_store_uses_requested_partition_count(spark, feed, tmp_path):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    append_to_inbox(feed, [make_review("A")])
    count_reviews(feed, str(tmp_path / "counts"), state_partitions=3)
    assert sorted(
        path.name for path in Path(feed.progress).glob("evolution/state/0/[0-9]*")
    ) == ["0", "1", "2"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def test_duplicate_reviews_are_counted_once_per_group(feed, tmp_path):
    first = [make_review("A"), make_review("A")]
    second = [make_review("A"), make_review("B"), make_review("A", "1990-01-01")]
    counts = run_with_batch_replay(
        feed, lambda: count_reviews(feed, str(tmp_path / "counts")), first, second
    )
    assert values(counts, "year", "row_count", "review_count") == [
        (1990, 1, 1),
        (2014, 4, 2),
    ]


def test_file_with_old_modification_time_is_processed(feed, tmp_path):
    append_to_inbox(feed, [make_review("A")])
    count_reviews(feed, str(tmp_path / "counts"))
    append_to_inbox(feed, [make_review("B")])
    for path in Path(feed.inbox).iterdir():
        os.utime(path, (make_timestamp().timestamp(), make_timestamp().timestamp()))
    assert values(count_reviews(feed, str(tmp_path / "counts")), "review_count") == [2]


def test_counts_are_recomputed_after_crash_before_progress_is_recorded(feed, tmp_path):
    for rows in [make_review("A")], [make_review("A"), make_review("B")]:
        append_to_inbox(feed, rows)
        with killed_at(ProgressTracker, "record"):
            count_reviews(feed, str(tmp_path / "counts"))
        counts = count_reviews(feed, str(tmp_path / "counts"))
    assert values(counts, "row_count", "review_count") == [(3, 2)]


def test_newer_review_version_retracts_previous_rating(feed, tmp_path):
    first = [
        make_review("A", star_rating="1"),
        make_review("B", hours=1),
        make_review("C"),
    ]
    second = [
        make_review("A", hours=1, product_id="P2"),
        make_review("B", star_rating="1"),
        make_review("C", hours=1, star_rating=""),
    ]
    ratings = run_with_batch_replay(
        feed,
        lambda: track_product_ratings(feed, str(tmp_path / "ratings")),
        first,
        second,
    )
    assert values(ratings, "product_id", "rated_count", "avg_stars") == [
        ("P1", 1, 4),
        ("P2", 1, 4),
    ]


def test_each_text_is_scored_exactly_once_and_counted_by_event_date(
    spark, feed, odd_dir, tmp_path
):
    artefacts = SentimentModel.load(spark, odd_dir), TextPreprocessor.load(
        spark, odd_dir
    )
    first = [(1, "great", make_timestamp(0)), (2, None, make_timestamp(900))]
    second = [(3, "great", make_timestamp(23.9))]
    daily = run_with_batch_replay(
        feed,
        lambda: score_texts(feed, *artefacts, str(tmp_path)),
        first,
        second,
        TEXT_SCHEMA,
    )
    assert values(daily, "written_date", "text_count") == [
        (date(2016, 1, 1), 2),
        (date(2016, 2, 7), 1),
    ]
    assert values(spark.read.parquet(str(tmp_path / "scored")), "text_id") == [1, 2, 3]


def test_replay_delivers_each_row_exactly_once_across_batches(spark):
    snapshots = []
    replay_as_stream(
        spark.range(90),
        "id",
        lambda feed: snapshots.append(values(spark.read.parquet(feed.inbox), "id")),
    )
    assert snapshots == [list(range(30)), list(range(60)), list(range(90))]
