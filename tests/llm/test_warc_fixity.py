"""Tests that WARC archives round-trip and fixity audits report exactly the injected corruption. All pages are synthetic."""

import gzip
import io
import random
import shutil
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewlake.llm import warc
from reviewlake.llm.fixity import MerkleTrees, list_replica_files
from tests.builders import make_df
from tests.compare import values
from tests.faults import inject_task_failures
from tests.llm import corpus

DATE = "2024-01-31T12:00:00Z"
FIRST = "part-00000-0000.warc.gz"
SECOND = "part-00000-0001.warc.gz"

EDGE_CASE_PAGES = [
    (
        1,
        "http://example.com/é",
        "<p>one\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n</p>",
    ),
    (2, None, None),
    (None, "http://example.com/a\r\nContent-Length: 1", ""),
    (4, "http://example.com/long", "x" * 3_000_000),
    (5, "http://example.com/twin", "twin"),
    (5, "http://example.com/twin", "twin"),
]


def spans_of(path: Path) -> list[warc.Span]:
    return list(warc.scan_spans(io.BytesIO(path.read_bytes()), payloads=True))


def corrupt_byte(path: Path, offset: int) -> None:
    """Flip one bit of the byte at ``offset`` to simulate corruption."""
    content = bytearray(path.read_bytes())
    content[offset] ^= 0x10
    path.write_bytes(content)


def build_merkle_trees(spark, folder: Path, replica_names: str = "abc") -> MerkleTrees:
    return MerkleTrees.build(
        list_replica_files(spark, {name: str(folder / name) for name in replica_names}),
        list(replica_names),
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Path:
    """Write an archive of two WARC files, each spanning several 64 KiB ranges."""
    folder = tmp_path_factory.mktemp("archive")
    pages = [
        (n, f"http://example.com/{n}", random.Random(n).randbytes(5_000).hex())
        for n in range(60)
    ]
    warc.write_archive(
        make_df(spark, pages, corpus.PAGE_SCHEMA).coalesce(1),
        str(folder),
        DATE,
        file_bytes=200_000,
    )
    return folder


@pytest.fixture
def replicas(archive, tmp_path) -> Path:
    for name in "abc":
        shutil.copytree(archive, tmp_path / "the replicas" / name)
    return tmp_path / "the replicas"


def test_edge_case_pages_round_trip_despite_task_failures(spark, tmp_path):
    pages_df = inject_task_failures(
        corpus.with_conflicting_columns(
            make_df(spark, EDGE_CASE_PAGES, corpus.PAGE_SCHEMA)
        )
    )
    assert warc.write_archive(pages_df, str(tmp_path), DATE) == len(EDGE_CASE_PAGES)
    expected = [
        (url and url.replace("\r\n", "%0D%0A"), (html or "").encode())
        for _, url, html in EDGE_CASE_PAGES
    ]
    actual = values(
        warc.read_spans(warc.list_files(spark, str(tmp_path))), "url", "payload"
    )
    assert actual == sorted(expected, key=lambda page: page[0] or "")


def test_archive_file_is_valid_gzip_with_standard_warc_records(archive):
    content = gzip.decompress((archive / FIRST).read_bytes())
    assert content.startswith(
        b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert content.count(b"\r\nContent-Length: 10000\r\n\r\n") == len(
        spans_of(archive / FIRST)
    )


@settings(deadline=None, database=None)
@given(
    st.integers(0, 20_000),
    st.integers(0, 7_000),
    st.sampled_from([b"", b"\x1f\x8b\x08" * 3, gzip.compress(b"x")]),
)
def test_scan_spans_covers_corrupted_file_and_recovers_intact_records(
    archive, start, num_removed, inserted_bytes
):
    original_spans = spans_of(archive / FIRST)[:5]
    content = (archive / FIRST).read_bytes()[
        : original_spans[-1].offset + original_spans[-1].length
    ]
    corrupted = content[:start] + inserted_bytes + content[start + num_removed :]
    spans = list(warc.scan_spans(io.BytesIO(corrupted), payloads=False))
    assert [span.offset for span in spans] + [len(corrupted)] == [0] + [
        span.offset + span.length for span in spans
    ]
    intact_digests = {
        span.digest
        for span in original_spans
        if not start - span.length < span.offset < start + num_removed
    }
    assert intact_digests <= {span.digest for span in spans if span.record_id}


def test_identical_replicas_share_root_hash_and_skip_traversal(spark, replicas):
    files_df = corpus.with_conflicting_columns(
        list_replica_files(spark, {name: str(replicas / name) for name in "ab"})
    )
    dirty_files_df = files_df.union(files_df.filter("replica = 'a'")).union(
        files_df.replace(FIRST, None, "file")
    )
    trees = MerkleTrees.build(dirty_files_df, ["a", "b"])
    assert trees.roots()["a"] == trees.roots()["b"] is not None
    assert len(trees.mismatches()) == 1
    assert trees.damage().collect() == []


def test_bit_flip_is_located_by_traversing_one_branch(spark, replicas):
    span = spans_of(replicas / "a" / FIRST)[20]
    corrupt_byte(replicas / "a" / FIRST, span.offset + 1_000)
    trees = build_merkle_trees(spark, replicas, "ab")
    assert [level.count() for level in trees.mismatches()] == [1] * 6
    assert trees.damage().collect() == [
        (
            "a",
            FIRST,
            span.offset,
            span.length,
            "unreadable",
            span.record_id,
            span.url,
            "b",
        )
    ]


@pytest.mark.usefixtures("as_if_large")
def test_majority_vote_identifies_altered_missing_and_extra_records(
    spark, archive, replicas
):
    first_spans = spans_of(archive / FIRST)
    second_spans = spans_of(archive / SECOND)
    corrupt_byte(replicas / "a" / FIRST, first_spans[3].offset + 4)
    (replicas / "b" / SECOND).write_bytes(
        (archive / SECOND).read_bytes()[: second_spans[-2].offset + 10]
    )
    (replicas / "c" / "stray.warc.gz").write_bytes(
        (archive / FIRST).read_bytes()[: first_spans[0].length]
    )
    assert values(
        build_merkle_trees(spark, replicas).damage(),
        "replica",
        "file",
        "offset",
        "problem",
        "repair_from",
    ) == [
        ("a", FIRST, first_spans[3].offset, "altered", "b"),
        ("b", SECOND, second_spans[-2].offset, "unreadable", "a"),
        ("b", SECOND, second_spans[-1].offset, "missing", "a"),
        ("c", "stray.warc.gz", 0, "extra", None),
    ]


def test_saved_tree_detects_changes_without_original_files(spark, replicas, tmp_path):
    for name in ("before", "after"):
        MerkleTrees.build(
            list_replica_files(spark, {name: str(replicas / "a")}), [name]
        ).save(str(tmp_path / name))
        corrupt_byte(replicas / "a" / SECOND, 4)
    trees = MerkleTrees.load(
        spark, [str(tmp_path / "before"), str(tmp_path / "after")], ["before", "after"]
    )
    assert values(trees.damage(), "replica", "file", "offset", "problem") == [
        ("after", SECOND, 0, "altered")
    ]


def test_missing_replica_reports_all_records_missing(spark, replicas):
    trees = build_merkle_trees(spark, replicas, "za")
    assert trees.roots()["z"] is None
    assert values(trees.damage(), "replica", "problem") == [("z", "missing")] * 60


def test_empty_archive_has_no_files_and_no_damage(spark, tmp_path):
    assert (
        warc.write_archive(
            make_df(spark, [], corpus.PAGE_SCHEMA), str(tmp_path / "a"), DATE
        )
        == 0
    )
    (tmp_path / "b").mkdir()
    assert build_merkle_trees(spark, tmp_path, "ab").damage().collect() == []
