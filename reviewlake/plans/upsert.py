"""Upsert into a lake table, keeping only the latest version of each ``review_id``."""

import logging
from collections import defaultdict
from collections.abc import Collection
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    array_append,
    bool_or,
    broadcast,
    col,
    collect_set,
    count_if,
    explode,
    isnull,
    lit,
    size,
    when,
)

from reviewlake.functions.ratings import parse_int_rating
from reviewlake.operators.joins import fits_broadcast
from reviewlake.operators.versions import (
    find_changed_reviews,
    has_key_and_date,
    get_latest_records,
    build_version_history,
)
from reviewlake.periods import is_in_dates
from reviewlake.schema import VERSION_COLUMNS
from reviewlake.session import run_concurrently
from reviewlake.sources.lake import LakeTable, conform_to_schema
from reviewlake.workspace import stage, stage_partitioned

log = logging.getLogger(__name__)


class UpsertResult(NamedTuple):
    """The table's rows for the review IDs in the updates, before and after the upsert."""

    before: DataFrame
    after: DataFrame


def merge(
    table: LakeTable,
    rows: DataFrame,
    version: str = "updated_ts",
    partitions: Collection[date] | None = None,
    *,
    rivals: DataFrame | None = None,
    few_keys: bool = False,
) -> set[date]:
    """Merge rows that have a key and a date into a table that is unique by key, creating it if needed.

    Incoming rows are compared with ``rivals``, the existing versions of the same reviews. If omitted, those are read
    from ``partitions``, which by default are found by scanning the key column. Set ``few_keys`` if the join keys are
    already known to be small enough to broadcast.

    Only partitions with superseded rows are rewritten; insert-only partitions get a new file. Both kinds are
    returned. Stale and duplicate rows cause no writes.
    """
    table.prepare_change(like=rows)
    few_keys = few_keys or fits_broadcast(rows.select("review_id"))
    if rivals is None:
        keys = select_join_keys(rows, few_keys)
        if partitions is None:
            partitions = table.partitions_of(
                table.read().join(keys, "review_id", "semi")
            )
        rivals = table.read_partitions(partitions).join(keys, "review_id", "semi")

    observation = Observation()
    is_update = size("old_dates") > 0
    metrics = collect_set(table.grain.partition_of_row()).alias("places"), bool_or(
        is_update
    ).alias("replacing")
    changes_df = stage(
        find_changed_reviews(rivals, conform_to_schema(rows, rivals), version).observe(
            observation, *metrics
        )
    )
    latest_df = changes_df.drop("old_dates")
    superseded_dates = changes_df.select(explode("old_dates").alias("review_date"))
    target_partitions = set(observation.get["places"])
    rewrite_partitions = (
        table.partitions_of(superseded_dates) if observation.get["replacing"] else set()
    )

    # Append first, so that a failure between the two writes loses no data and a rerun drops the old versions.
    upserts_df = latest_df.withColumn("_place", table.grain.partition_of_row())
    needs_rewrite = is_in_dates("_place", rewrite_partitions)
    if target_partitions - rewrite_partitions:
        table.append(upserts_df.filter(~needs_rewrite).drop("_place"))
    if rewrite_partitions:
        superseded_keys = select_join_keys(changes_df.filter(is_update), few_keys)
        rewrite_df = upserts_df.filter(needs_rewrite).drop("_place")
        table.replace(
            rewrite_partitions,
            rewrite_df,
            keep=lambda df: df.join(superseded_keys, "review_id", "anti"),
        )
    return target_partitions | rewrite_partitions


def merge_updates(
    table: LakeTable,
    updates: DataFrame,
    quarantine: str,
    partitions: Collection[date] | None = None,
    *,
    rivals: DataFrame | None = None,
    few_keys: bool = False,
) -> set[date]:
    """Merge one update batch. Rows missing a key or date go to ``quarantine``, overwriting any earlier attempt."""
    quarantine_invalid = partial(
        updates.filter(~has_key_and_date()).write.parquet, quarantine, mode="overwrite"
    )
    merge_valid = partial(
        merge,
        table,
        _to_lake_rows(updates),
        partitions=partitions,
        rivals=rivals,
        few_keys=few_keys,
    )
    return run_concurrently(table.spark, [merge_valid, quarantine_invalid])[0]


def upsert(table: LakeTable, updates: DataFrame, quarantine: str) -> UpsertResult:
    """Remove duplicates left in the table by plain inserts, then merge each update batch in order.

    One key lookup covers all batches, since an update can only match a row found by it or one from an earlier batch.
    """
    table.prepare_change(like=_to_lake_rows(updates))
    partitions_by_batch = _find_partitions_by_batch(table, updates)
    if partitions_with_duplicates := partitions_by_batch.pop(None, []):
        table.replace(
            partitions_with_duplicates,
            get_latest_records(table.read_partitions(partitions_with_duplicates)),
        )

    existing_df = table.read_partitions(set().union(*partitions_by_batch.values()))
    template_df = existing_df.withColumn(
        "batch_no", lit(None).cast(updates.schema["batch_no"].dataType)
    )
    incoming_df = conform_to_schema(
        _to_lake_rows(updates.filter("batch_no IS NOT NULL"), "batch_no"), template_df
    )
    can_broadcast = fits_broadcast(incoming_df.select("review_id"))
    matched_df = existing_df.join(
        select_join_keys(incoming_df, can_broadcast), "review_id", "semi"
    )
    history_df = stage_partitioned(
        build_version_history(matched_df, incoming_df), "until"
    )

    for batch_no, batch_df in split_update_batches(updates).items():
        previous_df = history_df.filter(col("until") == batch_no).select(
            existing_df.columns
        )
        changed_partitions = merge_updates(
            table,
            batch_df,
            f"{quarantine}/batch_no={batch_no}",
            rivals=previous_df,
            few_keys=can_broadcast,
        )
        log.info(
            "Delivery %d changed %d partitions of %s",
            batch_no,
            len(changed_partitions),
            table.path,
        )
    return UpsertResult(
        *(
            history_df.filter(isnull(bound)).select(existing_df.columns)
            for bound in ("since", "until")
        )
    )


def split_update_batches(updates: DataFrame) -> dict[int, DataFrame]:
    """Split the updates by ``batch_no``, in arrival order."""
    batch_numbers = sorted(
        row.batch_no for row in updates.select("batch_no").distinct().collect()
    )
    return {
        batch_no: updates.filter(col("batch_no") == batch_no).drop("batch_no")
        for batch_no in batch_numbers
    }


def select_join_keys(rows: DataFrame, few_keys: bool) -> DataFrame:
    """Select the keys of ``rows`` for the right side of a semi or anti join."""
    keys = rows.select("review_id")
    return broadcast(keys) if few_keys else keys.distinct()


def _to_lake_rows(updates: DataFrame, *extra_cols: str) -> DataFrame:
    return updates.filter(has_key_and_date()).select(
        *VERSION_COLUMNS, parse_int_rating().alias("int_star_rating"), *extra_cols
    )


def _find_partitions_by_batch(
    table: LakeTable, updates: DataFrame
) -> defaultdict[int | None, list[date]]:
    """Map each batch to the partitions that hold or will hold its reviews, and ``None`` to those with duplicates.

    A single pass over the keys covers all batches, collecting only distinct partitions and batch numbers per key.
    """
    incoming_keys = updates.filter(has_key_and_date()).select(
        "review_id", "review_date", "batch_no"
    )
    all_keys = (
        table.read()
        .select("review_id", "review_date")
        .unionByName(incoming_keys, allowMissingColumns=True)
    )
    batch_numbers = collect_set("batch_no")
    has_duplicates = count_if(isnull("batch_no")) > 1
    key_summary = all_keys.groupBy("review_id").agg(
        when(has_duplicates, array_append(batch_numbers, None))
        .otherwise(batch_numbers)
        .alias("numbers"),
        collect_set(table.grain.partition_of_row()).alias("places"),
    )
    batch_partitions = key_summary.select(
        explode("numbers").alias("number"), explode("places").alias("place")
    )
    return defaultdict(
        list, batch_partitions.groupBy("number").agg(collect_set("place")).collect()
    )
