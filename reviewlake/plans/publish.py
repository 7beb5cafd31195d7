"""Run the load, validation and extract stages as one restartable pipeline."""

import logging

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from reviewlake.periods import HISTORY, DateLike, Period
from reviewlake.plans import defaults
from reviewlake.plans.extracts import write_extracts
from reviewlake.plans.ingest import with_load_timestamp
from reviewlake.plans.validation import ValidationError, validate
from reviewlake.sources.archive import filter_loadable, read_archive
from reviewlake.sources.extracts import write_csv
from reviewlake.sources.lake import PartitionGrain, LakeTable
from reviewlake.sources.progress import ProgressTracker
from reviewlake.workspace import checkpoint

log = logging.getLogger(__name__)


def publish(
    spark: SparkSession,
    archive: str,
    folder: str,
    start: DateLike = HISTORY.start,
    end: DateLike = HISTORY.end,
    *,
    quoted: bool = False,
    grain: PartitionGrain | str = PartitionGrain.DAY,
    stop_after: str | None = None,
) -> list[str]:
    """Build a lake, its validation report and its extracts from the archive, all under ``folder``.

    Extracts are written only if all totals match. A restart skips completed stages, and the load overwrites any
    partial output from an interrupted run, so nothing is loaded twice. Returns the names of the stages executed.
    """
    lake = f"{folder}/{defaults.LAKE_DIR}"
    report_dir = f"{folder}/validation"

    def run_load() -> None:
        reviews = with_load_timestamp(
            filter_loadable(
                read_archive(spark, archive, quoted=quoted), Period.of(start, end)
            )
        )
        LakeTable.create(
            reviews, f"{lake}/{defaults.TABLE_NAME}", PartitionGrain(grain)
        )

    def run_validation() -> None:
        totals = checkpoint(
            validate(
                spark, archive, lake, defaults.TABLE_NAME, start, end, quoted=quoted
            )
        )
        write_csv(totals, report_dir)
        if mismatch_count := totals.filter(~col("agrees")).count():
            raise ValidationError(
                f"{mismatch_count} totals of the lake disagree with the archive; see {report_dir}."
            )

    def run_extracts() -> None:
        write_extracts(
            spark,
            lake,
            f"{folder}/{defaults.EXTRACTS_DIR}",
            defaults.TABLE_NAME,
            start,
            end,
        )

    progress = ProgressTracker(spark, f"{folder}/_progress")
    executed_stages = []
    for name, run_stage in {
        "load": run_load,
        "validate": run_validation,
        "extract": run_extracts,
    }.items():
        if name not in progress:
            run_stage()
            progress.record(name)
            executed_stages.append(name)
            log.info("Finished stage %s", name)
        if name == stop_after:
            break
    return executed_stages
