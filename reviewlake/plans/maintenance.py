"""Reload, repair, purge and compact a lake table. ``archive_df`` always refers to parsed archive reviews."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from reviewlake.functions.stats import total
from reviewlake.operators.joins import lookup_join
from reviewlake.operators.reconciliation import compare_days, subtotals
from reviewlake.operators.versions import get_latest_records
from reviewlake.periods import HISTORY, Period, is_in_dates
from reviewlake.plans.ingest import with_load_timestamp
from reviewlake.plans.validation import ValidationError
from reviewlake.sources.archive import filter_loadable
from reviewlake.sources.extracts import write_csv
from reviewlake.sources.files import StoragePath
from reviewlake.sources.lake import PartitionGrain, LakeTable
from reviewlake.workspace import checkpoint

log = logging.getLogger(__name__)


def reload_period(
    table: LakeTable,
    archive_df: DataFrame,
    period: Period,
    load_time: datetime | None = None,
) -> None:
    """Overwrite the table's rows in ``period`` from the archive. Dates missing from the archive end up empty."""
    reload_df = with_load_timestamp(filter_loadable(archive_df, period), load_time)
    table.prepare_change(like=reload_df)
    table.replace(
        table.partitions(period), reload_df, keep=lambda df: df.filter(~period.covers())
    )


def repair_mismatched_days(
    table: LakeTable,
    archive_df: DataFrame,
    report_dir: str,
    period: Period = HISTORY,
    load_time: datetime | None = None,
) -> list[date]:
    """Reload the dates in ``period`` whose totals do not match the archive, and return those dates.

    Their pre-repair totals are written to ``report_dir/faulty-dates``. Raises ``ValidationError`` if mismatches remain.
    """
    table.prepare_change()
    source_df = filter_loadable(archive_df, period)
    source_totals = checkpoint(subtotals(source_df))

    def find_mismatches() -> DataFrame:
        return checkpoint(
            compare_days(source_totals, subtotals(table.read(period))).filter(
                ~col("agrees")
            )
        )

    mismatches_df = find_mismatches()
    write_csv(mismatches_df, f"{report_dir}/faulty-dates")
    days = sorted(
        row.review_date for row in mismatches_df.select("review_date").collect()
    )
    log.info("%d days of %s disagree with the archive", len(days), table.path)
    if not days:
        return []

    needs_reload = is_in_dates("review_date", days)
    reload_df = with_load_timestamp(source_df.filter(needs_reload), load_time)
    table.replace(
        set(map(table.grain.partition_of, days)),
        reload_df,
        keep=lambda df: df.filter(~needs_reload),
    )
    if remaining := find_mismatches().count():
        raise ValidationError(
            f"{remaining} days of {table.path} still disagree with the archive after the repair."
        )
    return days


def purge_deleted_reviews(table: LakeTable, archive_keys: DataFrame) -> set[date]:
    """Delete reviews whose ``review_id`` is not in ``archive_keys`` and return the rewritten partitions.

    Only keys are shuffled to find those reviews, and unaffected partitions are not rewritten.
    """
    table.prepare_change()
    existing_df = table.read()
    existing_keys = existing_df.select("review_id", "review_date").distinct()
    deleted_df = checkpoint(
        existing_keys.join(
            archive_keys.select("review_id").distinct(), "review_id", "anti"
        )
    )
    if partitions := table.partitions_of(deleted_df):
        deleted_keys = deleted_df.select("review_id")
        table.replace(
            partitions,
            existing_df.limit(0),
            keep=lambda df: lookup_join(df, deleted_keys, "review_id", "anti"),
        )
    log.info(
        "Deleted withdrawn reviews from %d partitions of %s",
        len(partitions),
        table.path,
    )
    return partitions


def compact(source: LakeTable, path: str) -> DataFrame:
    """Write the latest record for each review to a month-partitioned table at ``path``, overwriting any existing one.

    Returns each month's row count before compaction and its row, day and vote counts after.
    """
    if f"{source.location.uri}/".startswith(f"{StoragePath(source.spark, path).uri}/"):
        raise ValueError(
            f"Writing to {path} would destroy {source.path} before it is read."
        )
    reviews = source.read()
    compacted_df = LakeTable.create(
        get_latest_records(reviews), path, PartitionGrain.MONTH
    ).read()
    month = PartitionGrain.MONTH.partition_of_row().alias("review_month")
    stats_before = reviews.groupBy(month).agg(count("*").alias("rows_before"))
    stats_after = compacted_df.groupBy(month).agg(
        count("*").alias("rows_after"),
        count_distinct("review_date").cast("int").alias("days_after"),
        total("total_votes").alias("votes_after"),
    )
    return stats_before.join(stats_after, "review_month", "left").fillna(0)
