"""Queries for lake ingestion, validation and maintenance."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reviewlake.operators import archive_checks, lake_checks, reconciliation, versions
from reviewlake.periods import HISTORY, Period
from reviewlake.plans import defaults, maintenance
from reviewlake.plans.backfill import backfill
from reviewlake.plans.extracts import read_extract
from reviewlake.plans.ingest import ingest, quarantine_rejects, with_load_timestamp
from reviewlake.plans.publish import publish
from reviewlake.plans.upsert import upsert
from reviewlake.plans.validation import compare_totals, validate
from reviewlake.queries import inputs
from reviewlake.schema import BUSINESS_COLUMNS, VERSION_COLUMNS
from reviewlake.sources.archive import extract_review_ids, filter_loadable, read_archive
from reviewlake.sources.lake import LakeTable
from reviewlake.sources.tables import read_table, table_file, table_path
from reviewlake.workspace import checkpoint, create_scratch_folder

READ_SLICE = Period.of("2009-01-01", "2011-12-31")
RELOAD_SLICE = Period.of("2014-01-01", "2014-12-31")
RELOAD_TIME = datetime(2016, 4, 1, tzinfo=UTC)
SLICES_BEFORE_RESTART = 4


def ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the TSV archive into a new lake table partitioned by day, and return the table."""
    table = ingest(
        spark,
        inputs.create_scratch_archive(spark, data_dir),
        create_scratch_folder(spark, "lake"),
    )
    return table.read().select(*BUSINESS_COLUMNS, "updated_ts")


def ingest_quoted_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive with double quotes parsed as field quoting, for files written in that format.

    Quoted fields are unquoted and may contain tabs. An unclosed quote consumes the rest of its line, including
    the date, so that line is not loaded.
    """
    table = ingest(
        spark,
        inputs.create_scratch_archive(spark, data_dir),
        create_scratch_folder(spark, "lake"),
        quoted=True,
    )
    return table.read().select(*BUSINESS_COLUMNS, "updated_ts")


def quoting_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reviews that quoted parsing would drop or change, to help choose between the two parsing modes."""
    archive_dir = inputs.create_scratch_archive(spark, data_dir)
    plain_df, quoted_df = (
        filter_loadable(read_archive(spark, archive_dir, quoted=quoted))
        for quoted in (False, True)
    )
    diff_df = reconciliation.compare_reviews(plain_df, quoted_df)
    return diff_df.withColumnsRenamed(
        {"source_rows": "plain_rows", "lake_rows": "quoted_rows"}
    )


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the archive in two runs following the slice plan, and return the table with one row per review."""
    archive_dir = inputs.create_scratch_archive(spark, data_dir)
    slices_df = read_table(spark, data_dir, "load_slices")
    table = inputs.create_empty_lake(spark)
    backfill(archive_dir, table, slices_df, max_slices=SLICES_BEFORE_RESTART)
    backfill(archive_dir, table, slices_df)
    return table.read().select(*BUSINESS_COLUMNS, "slice_no")


def validate_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts, star totals and vote totals between the archive and the lake for each period."""
    archive_dir = inputs.create_scratch_archive(spark, data_dir)
    previews_dir = create_scratch_folder(spark, "previews")
    return validate(
        spark, archive_dir, data_dir, table_file("reviews"), previews=previews_dir
    )


def validate_quoted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an archive with quoted fields, and validate the new and existing lakes using the load's parsing options.

    The new lake is then repaired using the same options, which is a no-op if the load was correct.
    """
    archive_df = read_archive(
        spark,
        inputs.create_scratch_archive(spark, data_dir, "quoted_lines"),
        quoted=True,
    )
    table = LakeTable.create(
        with_load_timestamp(filter_loadable(archive_df)),
        f"{create_scratch_folder(spark, 'lake')}/{defaults.TABLE_NAME}",
    )
    source_totals = checkpoint(reconciliation.subtotals(filter_loadable(archive_df)))
    lakes = {"new": table.read(), "old": inputs.reviews(spark, data_dir, HISTORY)}
    reports = [
        compare_totals(source_totals, lakes[name]).select(lit(name).alias("lake"), "*")
        for name in lakes
    ]
    pre_repair_report = checkpoint(DataFrame.union(*reports))
    maintenance.repair_mismatched_days(
        table, archive_df, create_scratch_folder(spark, "faulty-dates")
    )
    return pre_repair_report


def archive_to_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, validate and publish the extracts, with a restart after the load; return the yearly review counts."""
    archive_dir = inputs.create_scratch_archive(spark, data_dir)
    output_dir = create_scratch_folder(spark, "publish")
    publish(spark, archive_dir, output_dir, stop_after="load")
    publish(spark, archive_dir, output_dir)
    return read_extract(
        spark, f"{output_dir}/{defaults.EXTRACTS_DIR}", "review-qty-evolution"
    )


def archive_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every archive line that the load rejects, with the rejection reason."""
    return quarantine_rejects(
        read_table(spark, data_dir, "review_lines"),
        create_scratch_folder(spark, "quarantine"),
    )


def archive_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each archive file's header names and values against the declared schema."""
    return archive_checks.check_schema(read_table(spark, data_dir, "review_lines"))


def slice_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps and overlaps in the slice plan before a backfill, with the number of affected rows per day."""
    slices_df = read_table(spark, data_dir, "load_slices")
    return archive_checks.check_slice_coverage(
        slices_df, inputs.load_archived_reviews(spark, data_dir)
    )


def safe_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct rating string in the lake with its parsed integer value and row count."""
    return lake_checks.count_rating_values(inputs.reviews(spark, data_dir))


def lake_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the reviews as a lake table and read a three-year range using partition pruning."""
    return (
        inputs.create_scratch_lake(inputs.reviews(spark, data_dir))
        .read(READ_SLICE)
        .select(*BUSINESS_COLUMNS)
    )


def latest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each review, with the review's row count before deduplication."""
    return versions.get_latest_records_with_counts(inputs.reviews(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate review ids in the lake, distinguishing repeated loads from actual edits."""
    return lake_checks.find_duplicate_keys(inputs.reviews(spark, data_dir))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the lake's load history, with counts of new and reloaded keys per load."""
    return lake_checks.audit_loads(inputs.reviews(spark, data_dir))


def upsert_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each update batch into the stored lake, and return the table with each review's merge outcome."""
    reviews_df = inputs.reviews(spark, data_dir)
    table = inputs.create_scratch_lake(reviews_df)
    upsert_result = upsert(
        table,
        read_table(spark, data_dir, "review_updates"),
        create_scratch_folder(spark, "quarantine"),
    )
    return versions.with_merge_outcome(
        table.read().select(*VERSION_COLUMNS), upsert_result.before, upsert_result.after
    )


def reload_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite one year of the stored lake from the archive, and return the full table."""
    table = inputs.create_scratch_lake(inputs.reviews(spark, data_dir))
    maintenance.reload_period(
        table, inputs.load_archived_reviews(spark, data_dir), RELOAD_SLICE, RELOAD_TIME
    )
    return table.read().select(*VERSION_COLUMNS)


def repair_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload only the days whose lake totals do not match the archive, and return the full table."""
    table = inputs.create_scratch_lake(inputs.reviews(spark, data_dir))
    report_dir = create_scratch_folder(spark, "faulty-dates")
    maintenance.repair_mismatched_days(
        table,
        inputs.load_archived_reviews(spark, data_dir),
        report_dir,
        load_time=RELOAD_TIME,
    )
    return table.read().select(*VERSION_COLUMNS)


def purge_withdrawn_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete reviews whose key is no longer in the archive from the stored lake, and return the full table."""
    table = inputs.create_scratch_lake(inputs.reviews(spark, data_dir))
    maintenance.purge_deleted_reviews(
        table, extract_review_ids(read_table(spark, data_dir, "review_lines"))
    )
    return table.read().select(*VERSION_COLUMNS)


def compact_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lake into monthly partitions, dropping superseded versions, and return per-month statistics."""
    source_table = LakeTable(spark, table_path(data_dir, "reviews"))
    return maintenance.compact(
        source_table, create_scratch_folder(spark, "monthly-lake")
    )


def reconcile_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily totals between the archive and the lake, to locate the cause of a failed validation."""
    source_and_lake = inputs.load_archived_reviews(spark, data_dir), inputs.reviews(
        spark, data_dir, HISTORY
    )
    return reconciliation.compare_days(*map(reconciliation.subtotals, source_and_lake))


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reviews that differ between the archive and the lake, including differences that totals can't detect."""
    source_df = inputs.load_archived_reviews(spark, data_dir)
    return reconciliation.compare_reviews(
        source_df, inputs.reviews(spark, data_dir, HISTORY)
    )
