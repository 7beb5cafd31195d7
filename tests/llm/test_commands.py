"""End-to-end tests for the corpus CLI."""

import numpy as np
import pytest

from reviewlake import cli
from reviewlake.llm.commands import build_parser
from tests.builders import make_df
from tests.llm import corpus


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> str:
        cli.run(spark, build_parser().parse_args(list(map(str, args))))
        return capsys.readouterr().out

    return run_command


def test_shards_command_writes_token_ids(spark, run, tmp_path):
    make_df(spark, [(1, [5, 6])], "doc_id bigint, token_ids array<int>").write.parquet(
        str(tmp_path / "encoded")
    )
    run("shards", tmp_path / "encoded", tmp_path / "shards", "--sequence-tokens", 4)
    assert np.fromfile(tmp_path / "shards" / "shard-0000000.bin", "<u2").tolist() == [
        5,
        6,
        49407,
        49407,
    ]


def test_archive_and_audit_commands(run, tmp_path):
    corpus_dir = corpus.write_corpus(
        tmp_path, pages=[(1, "http://example.com/", "<p>A made-up page.</p>")]
    )
    run(
        "archive",
        f"{corpus_dir}/pages.parquet",
        tmp_path / "kept",
        "2024-01-31T12:00:00Z",
    )
    assert "missing" in run("audit", f"{tmp_path}/kept,{tmp_path}/lost")


def test_query_command_runs_query_by_name(run, tmp_path):
    assert "n_tokens" in run("query", "token_digests", corpus.write_corpus(tmp_path))
