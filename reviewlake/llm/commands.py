"""CLI corpus jobs that read or write their own files, each taking a Spark session and command-line arguments."""

import argparse

from pyspark.sql import DataFrame, SparkSession

from reviewlake import cli
from reviewlake.llm import queries, recipes, warc
from reviewlake.llm.fixity import MerkleTrees, list_replica_files
from reviewlake.llm.training_order import ShardLayout
from reviewlake.queries.catalogue import collect_public_functions


def write_shards(
    spark: SparkSession,
    documents: str,
    output: str,
    *,
    key: str = ShardLayout.key,
    sequence_tokens: int = ShardLayout.sequence_tokens,
    shard_sequences: int = ShardLayout.shard_sequences,
) -> DataFrame:
    """Write the Parquet table ``documents`` to the empty directory ``output`` as token shards in training order.

    The table must have a ``doc_id`` column, and either ``text`` to tokenise or ``token_ids``.
    """
    layout_options = {
        "key": key,
        "sequence_tokens": sequence_tokens,
        "shard_sequences": shard_sequences,
    }
    return recipes.write_training_shards(
        spark.read.parquet(documents), output, **layout_options
    ).index(spark)


def archive_pages(spark: SparkSession, pages: str, output: str, date: str) -> None:
    """Write the Parquet table ``pages`` to the empty directory ``output`` as WARC, with capture timestamp ``date``."""
    warc.write_archive(spark.read.parquet(pages), output, date)


def audit_replicas(spark: SparkSession, folders: str) -> DataFrame:
    """Locate corruption in the replicas of a WARC archive. ``folders`` is comma-separated, most trusted first."""
    replicas = folders.split(",")
    return MerkleTrees.build(
        list_replica_files(spark, {folder: folder for folder in replicas}), replicas
    ).damage()


def build_parser() -> argparse.ArgumentParser:
    commands = {
        "shards": write_shards,
        "archive": archive_pages,
        "audit": audit_replicas,
    }
    return cli.build_parser(
        "reviewlake.llm",
        "Training-data preparation on Spark.",
        commands,
        collect_public_functions(queries),
    )
