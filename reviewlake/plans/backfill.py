"""Backfill the full history in date slices without creating duplicate reviews."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    col,
    collect_set,
    explode,
    lit,
    when,
)

from reviewlake.operators.joins import fits_broadcast
from reviewlake.periods import Period
from reviewlake.plans.ingest import with_load_timestamp
from reviewlake.plans.upsert import select_join_keys, merge
from reviewlake.sources.archive import filter_loadable, read_archive
from reviewlake.sources.lake import LakeTable
from reviewlake.sources.progress import ProgressTracker
from reviewlake.workspace import stage, stage_partitioned

log = logging.getLogger(__name__)


def backfill(
    archive: str,
    table: LakeTable,
    slices: DataFrame,
    max_slices: int | None = None,
    *,
    quoted: bool = False,
) -> list[int]:
    """Merge the planned slices into ``table`` in ``slice_no`` order and return the slice numbers processed.

    If a review appears in several slices, the last slice wins. Completed slices are recorded with the table and
    skipped on the next run, so the job can resume after being killed at any point or limited by ``max_slices``.
    """
    progress = ProgressTracker(table.spark, f"{table.path}/_backfill")
    pending_slices = [
        row
        for row in slices.orderBy("slice_no").collect()
        if _step_name(row) not in progress
    ][:max_slices]
    archive_df = read_archive(table.spark, archive, quoted=quoted)
    reviews = with_load_timestamp(archive_df).withColumn(
        "slice_no", lit(None).cast("bigint")
    )
    table.prepare_change(like=reviews)
    if not pending_slices:
        return []

    # Parse the archive once for all slices. Sorting by date lets each slice skip Parquet pages outside its range.
    full_period = Period(
        min(row.start_date for row in pending_slices),
        max(row.end_date for row in pending_slices),
    )
    parsed_df = stage(
        filter_loadable(reviews, full_period).sortWithinPartitions("review_date")
    )
    review_dates = [
        row.review_date for row in parsed_df.select("review_date").distinct().collect()
    ]
    periods = [Period(row.start_date, row.end_date) for row in pending_slices]
    overlaps_df = stage_partitioned(
        _find_overlapping_reviews(table, parsed_df, periods), "turn"
    )
    partitions_df = overlaps_df.select("turn", explode("places").alias("place"))
    partitions_by_slice = dict(
        partitions_df.groupBy("turn").agg(collect_set("place")).collect()
    )
    can_broadcast = fits_broadcast(overlaps_df.select("review_id"))

    for slice_index, (slice_row, period) in enumerate(zip(pending_slices, periods)):
        if any(period.start <= day <= period.end for day in review_dates):
            slice_df = parsed_df.filter(period.covers()).withColumn(
                "slice_no", lit(slice_row.slice_no).cast("bigint")
            )
            keys = select_join_keys(
                overlaps_df.filter(col("turn") == slice_index), can_broadcast
            )
            existing_df = table.read_partitions(
                partitions_by_slice.get(slice_index, [])
            ).join(keys, "review_id", "semi")
            merge(
                table,
                slice_df,
                version="slice_no",
                rivals=existing_df,
                few_keys=can_broadcast,
            )
        progress.record(_step_name(slice_row))
        log.info("Finished %s", _step_name(slice_row))
    return [row.slice_no for row in pending_slices]


def _find_overlapping_reviews(
    table: LakeTable, parsed_df: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """Find the reviews in each period that will already be in the table when that period is merged.

    ``turn`` is the period's index and ``places`` lists the partitions that may hold the review. A single pass over
    the keys covers all periods, collecting only distinct period indexes and partitions per key.
    """
    period_indexes = array_compact(
        array(*(when(period.covers(), index) for index, period in enumerate(periods)))
    )
    incoming_keys = parsed_df.select(
        "review_id", "review_date", explode(period_indexes).alias("turn")
    )
    existing_keys = table.read().select(
        "review_id", "review_date", lit(-1).alias("turn")
    )
    all_keys = existing_keys.unionByName(incoming_keys)
    key_summary = all_keys.groupBy("review_id").agg(
        array_remove(collect_set("turn"), F.min("turn")).alias("later_turns"),
        collect_set(table.grain.partition_of_row()).alias("places"),
    )
    return key_summary.select(
        "review_id", "places", explode("later_turns").alias("turn")
    )


def _step_name(slice_row: Row) -> str:
    return f"slice-{slice_row.slice_no}-from-{slice_row.start_date}-to-{slice_row.end_date}"
