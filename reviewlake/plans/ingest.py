"""Ingest the archive into the lake."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reviewlake.operators.archive_checks import find_rejected_lines
from reviewlake.periods import HISTORY, DateLike, Period
from reviewlake.plans import defaults
from reviewlake.sources.archive import filter_loadable, read_archive
from reviewlake.sources.lake import PartitionGrain, LakeTable

log = logging.getLogger(__name__)


def with_load_timestamp(
    reviews: DataFrame, load_time: datetime | None = None
) -> DataFrame:
    """Add the load timestamp as a constant ``updated_ts`` column, defaulting to the current time."""
    return reviews.withColumn("updated_ts", lit(load_time or datetime.now(UTC)))


def ingest(
    spark: SparkSession,
    archive: str = defaults.ARCHIVE_DIR,
    lake: str = defaults.LAKE_DIR,
    table: str = defaults.TABLE_NAME,
    start: DateLike = HISTORY.start,
    end: DateLike = HISTORY.end,
    *,
    quoted: bool = False,
    grain: PartitionGrain | str = PartitionGrain.DAY,
) -> LakeTable:
    """Append the archive's reviews from ``start`` to ``end`` to a lake table, creating it if needed.

    Unlike backfill and reload, this is not idempotent: loading a date twice duplicates its reviews.
    """
    target = LakeTable(spark, f"{lake}/{table}", grain)
    target.append(
        with_load_timestamp(
            filter_loadable(
                read_archive(spark, archive, quoted=quoted), Period.of(start, end)
            )
        )
    )
    log.info("Appended the reviews from %s to %s to %s", start, end, target.path)
    return target


def quarantine_rejects(
    lines: DataFrame, folder: str, period: Period = HISTORY
) -> DataFrame:
    """Write the lines that a load of ``period`` drops to ``folder/rejected-lines`` by reason; return them as stored."""
    rejected_df = find_rejected_lines(lines, period)
    path = f"{folder}/rejected-lines"
    rejected_df.hint("rebalance", "reason").write.partitionBy("reason").parquet(
        path, mode="overwrite"
    )
    return (
        lines.sparkSession.read.schema(rejected_df.schema)
        .parquet(path)
        .select(rejected_df.columns)
    )
