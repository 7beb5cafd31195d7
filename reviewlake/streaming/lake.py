"""Streaming ingestion and upserts into lake tables."""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp

from reviewlake.operators.archive_checks import find_rejected_lines
from reviewlake.operators.joins import lookup_join
from reviewlake.operators.versions import has_key_and_date
from reviewlake.plans.upsert import merge_updates
from reviewlake.schema import LINE_SCHEMA, VERSION_SCHEMA
from reviewlake.sources.archive import parse_lines
from reviewlake.sources.journal import Journal
from reviewlake.sources.lake import LakeTable
from reviewlake.sources.progress import ProgressTracker
from reviewlake.streaming.feed import FileFeed


def ingest_lines(feed: FileFeed, table: LakeTable, quarantine: str) -> DataFrame:
    """Append incoming archive lines to a dedicated table and return the table's rows.

    Lines without a key or a date are written to ``quarantine``, partitioned by reason. Both outputs are file sinks,
    whose commit logs hide any partial output from a failed batch.
    """
    lines = feed.read(LINE_SCHEMA)
    reviews = parse_lines(lines, keep=["file_name", "line_no"]).filter(
        has_key_and_date()
    )
    reviews = reviews.withColumn("updated_ts", current_timestamp())
    reject_writer = (
        find_rejected_lines(lines, period=None)
        .writeStream.format("parquet")
        .partitionBy("reason")
    )
    feed.run(
        lake=table.stream_writer(reviews),
        quarantine=reject_writer.option("path", quarantine),
    )
    return (
        table.read()
        if table.exists()
        else feed.spark.createDataFrame([], reviews.schema)
    )


def upsert_updates(feed: FileFeed, table: LakeTable, quarantine: str) -> DataFrame:
    """Upsert incoming review versions into a keyed table and return the table's rows.

    Alongside its checkpoint, the job maintains an index of every date each review has had, bucketed by key. Each
    batch looks up its keys in the index instead of scanning the table. The index is refreshed with a full scan only
    if another writer has changed the table since the last run. Replaying a batch is safe: the merge is idempotent,
    and each batch has its own folder in ``quarantine``.
    """
    versions = feed.read(VERSION_SCHEMA)
    index_cols = ["review_id", "review_date"]
    date_index = Journal(
        feed.spark,
        f"{feed.progress}/dates",
        versions[index_cols].schema,
        DataFrame.distinct,
        key="review_id",
    )
    indexed_fingerprints = ProgressTracker(feed.spark, f"{feed.progress}/noted-states")

    def merge_batch(updates: DataFrame, batch_id: int) -> None:
        incoming = updates.filter(has_key_and_date()).select(index_cols)
        matched = lookup_join(
            date_index.near(incoming), incoming.select("review_id"), "review_id", "semi"
        )
        partitions = table.partitions_of(matched)
        # Index the new dates after the lookup, since these rows are not stored yet, but before the merge, so that a
        # replay also checks their partitions.
        date_index.add(f"batch-{batch_id}", incoming)
        merge_updates(
            table, updates, f"{quarantine}/stream_batch={batch_id}", partitions
        )

    table.prepare_change()
    if table.exists():
        existing = table.read()
        if (fingerprint := _fingerprint_table(existing)) not in indexed_fingerprints:
            date_index.add(fingerprint, existing.select(index_cols))
    feed.run(upsert=versions.writeStream.foreachBatch(merge_batch))
    merged = table.read()
    if (fingerprint := _fingerprint_table(merged)) not in indexed_fingerprints:
        indexed_fingerprints.record(fingerprint)
    return merged


def _fingerprint_table(df: DataFrame) -> str:
    """Hash the table's file paths. Spark gives every file a unique name, so any write changes the fingerprint."""
    return (
        "table-"
        + hashlib.sha256("\n".join(sorted(df.inputFiles())).encode()).hexdigest()
    )
