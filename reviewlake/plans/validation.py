"""Reconcile the lake against the archive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reviewlake.operators.reconciliation import compare_periods, subtotals
from reviewlake.periods import HISTORY, DateLike, Period
from reviewlake.plans import defaults
from reviewlake.plans.reporting import log_rows
from reviewlake.session import run_concurrently
from reviewlake.sources.archive import filter_loadable, read_archive
from reviewlake.sources.lake import LakeTable
from reviewlake.sources.tables import write_table

# Early periods are also checked separately, so that the much larger later years don't mask a mismatch in them.
STANDARD_PERIODS = (
    Period.of("1998-07-15", "1999-12-31"),
    Period.of("2000-01-01", "2002-12-31"),
    Period.of("2003-01-01", "2005-12-31"),
    Period.of("2006-01-01", "2008-12-31"),
    Period.of("2009-01-01", "2011-12-31"),
)

PREVIEW_ROWS = 5


class ValidationError(Exception):
    """Raised when a job requires the lake to match the archive and it does not."""


def validate(
    spark: SparkSession,
    archive: str = defaults.ARCHIVE_DIR,
    lake: str = defaults.LAKE_DIR,
    table: str = defaults.TABLE_NAME,
    start: DateLike = HISTORY.start,
    end: DateLike = HISTORY.end,
    *,
    quoted: bool = False,
    previews: str | None = None,
) -> DataFrame:
    """Compare archive and lake row, star and vote totals from ``start`` to ``end`` and per standard period in range.

    Each side is read once and neither is modified. Mismatches are reported in the result, not raised. ``quoted``
    must match the load's setting. A few rows of each side are logged, and written to the ``previews`` directory if set.
    """
    full_period = Period.of(start, end)
    source_df = filter_loadable(
        read_archive(spark, archive, quoted=quoted), full_period
    )
    lake_df = LakeTable(spark, f"{lake}/{table}").read(full_period)
    run_concurrently(
        spark,
        [
            partial(_preview_rows, "archive", source_df, previews),
            partial(_preview_rows, "lake", lake_df, previews),
        ],
    )
    return compare_totals(subtotals(source_df), lake_df, full_period)


def compare_totals(
    source_totals: DataFrame, lake_df: DataFrame, full_period: Period = HISTORY
) -> DataFrame:
    """Compare the archive's subtotals with the lake over ``full_period`` and each standard period within it."""
    subperiods = [
        period
        for period in STANDARD_PERIODS
        if full_period.start <= period.start and period.end <= full_period.end
    ]
    return compare_periods(
        source_totals, subtotals(lake_df), [*subperiods, full_period]
    )


def _preview_rows(side: str, rows: DataFrame, folder: str | None) -> None:
    if folder:
        # Writing a limit directly would launch a task per file, whereas collecting it stops after the first file.
        preview_df = rows.sparkSession.createDataFrame(
            rows.limit(PREVIEW_ROWS).toArrow(), rows.schema
        )
        rows = write_table(preview_df.coalesce(1), folder, side)
    log_rows(f"First rows of the {side}", rows, PREVIEW_ROWS, width=20)
