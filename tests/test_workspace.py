"""Test intermediate result storage, session config defaults and concurrent actions."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from reviewlake.session import run_concurrently, session_defaults
from reviewlake.workspace import (
    checkpoint,
    create_scratch_folder,
    get_shared_folder,
    stage,
)


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_folder = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(shared_folder.glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(3))
    assert set(shared_folder.glob("*/rdd-*")) - existing_checkpoints
    assert all(
        str(shared_folder) in path for path in stage(checkpointed_df).inputFiles()
    )
    assert Path(create_scratch_folder(spark, "test")).parent == shared_folder


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_session_defaults_preserve_explicit_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with session_defaults(spark, {configured_key: 99, unset_key: 99}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "4",
            "99",
        )
    assert spark.conf.get(unset_key) == "0"


def test_run_concurrently_preserves_result_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, [spark.range(5).count, lambda: "quick"]) == [
        5,
        "quick",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(5).count, lambda: 1 / 0])
