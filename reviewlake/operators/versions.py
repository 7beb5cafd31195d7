"""Deduplication and change tracking by record key: the latest row for each ``review_id`` is the current version."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_and,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    lead,
    lit,
    struct,
    when,
)

from reviewlake.functions.hashing import row_fingerprint
from reviewlake.operators.joins import lookup_join
from reviewlake.schema import REVIEW_FIELDS, VERSION_COLUMNS
from reviewlake.workspace import checkpoint


def has_key_and_date() -> Column:
    """Return true for rows with the non-null ``review_id`` and ``review_date`` that the lake requires."""
    return col("review_id").isNotNull() & col("review_date").isNotNull()


def get_latest_records_with_counts(
    df: DataFrame, version_col: str = "updated_ts"
) -> DataFrame:
    """Return the latest record for each review, with its row count before deduplication as ``copies``.

    The row with the highest ``version_col`` is kept. Ties go to the greatest row, comparing the review fields in
    order with nulls lowest, so the result is independent of input order. Using an aggregate lets each task
    deduplicate map-side before the shuffle.
    """
    latest_df = df.groupBy("review_id").agg(
        F.max(_version_sort_key(df, version_col)).alias("row"),
        count("*").alias("copies"),
    )
    return latest_df.select(*(f"row.{name}" for name in df.columns), "copies")


def get_latest_records(df: DataFrame, version_col: str = "updated_ts") -> DataFrame:
    return get_latest_records_with_counts(df, version_col).drop("copies")


def find_changed_reviews(
    existing_df: DataFrame, incoming_df: DataFrame, version_col: str = "updated_ts"
) -> DataFrame:
    """Return the latest record for each review that needs an upsert, with the ``old_dates`` of its existing rows.

    A review is omitted if it has exactly one existing row and no incoming row supersedes it.
    """
    combined_df = existing_df.withColumn("is_stored", lit(True)).unionByName(
        incoming_df.withColumn("is_stored", lit(False))
    )
    latest_df = combined_df.groupBy("review_id").agg(
        F.max(_version_sort_key(combined_df, version_col)).alias("row"),
        count_if("is_stored").alias("copies"),
        collect_set(when(col("is_stored"), col("review_date"))).alias("old_dates"),
    )
    changed_df = latest_df.filter("NOT row.is_stored OR copies > 1")
    return changed_df.select(
        *(f"row.{name}" for name in existing_df.columns), "old_dates"
    )


def build_version_history(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return each review's effective record from each batch containing it (``since``) to the next one (``until``).

    ``updates_df`` has the columns of ``existing_df`` plus ``batch_no``. ``since`` is null for the initially stored
    record and ``until`` is null for the current one. Rows are deduplicated per batch first, so even a hot key has
    only one row per batch in its window partition.
    """
    combined_df = existing_df.unionByName(updates_df, allowMissingColumns=True)
    latest_per_batch = combined_df.groupBy("review_id", "batch_no").agg(
        F.max(_version_sort_key(existing_df, "updated_ts")).alias("row")
    )
    batch_window = Window.partitionBy("review_id").orderBy(asc_nulls_first("batch_no"))
    history_df = latest_per_batch.select(
        F.max("row").over(batch_window).alias("row"),
        col("batch_no").alias("since"),
        lead("batch_no").over(batch_window).alias("until"),
    )
    return history_df.select(
        *(f"row.{name}" for name in existing_df.columns), "since", "until"
    )


def with_merge_outcome(
    merged_df: DataFrame, before_df: DataFrame, after_df: DataFrame | None = None
) -> DataFrame:
    """Label each review in ``merged_df`` as 'inserted', 'kept' or 'updated' relative to the pre-merge ``before_df``.

    A merge keeps the latest record, so a surviving row that already existed was also the latest before the merge.
    Comparing fingerprints is therefore enough to find the few changed reviews, and no text is shuffled to do so.
    Callers that know which reviews the merges touched can pass only those rows as ``before_df`` and ``after_df``,
    in which case ``merged_df`` is read only once.
    """
    old_versions, new_versions = (
        df.select(
            "review_id",
            row_fingerprint(VERSION_COLUMNS).alias("version"),
            lit(is_old).alias("old"),
        )
        for df, is_old in (
            (before_df, True),
            (merged_df if after_df is None else after_df, False),
        )
    )
    versions = (
        old_versions.union(new_versions)
        .groupBy("review_id", "version")
        .agg(bool_or("old").alias("old"))
    )
    outcome = when(~bool_or("old"), "inserted").when(~bool_and("old"), "updated")
    changed_df = checkpoint(
        versions.groupBy("review_id").agg(outcome.alias("outcome")).dropna()
    )
    return (
        lookup_join(merged_df, changed_df, "review_id")
        .select(*merged_df.columns, "outcome")
        .fillna("kept", "outcome")
    )


def _version_sort_key(df: DataFrame, version_col: str) -> Column:
    """Pack a row into a struct that sorts by version, then by the review fields, then by the remaining columns."""
    sort_cols = [version_col, *(name for name in REVIEW_FIELDS if name in df.columns)]
    return struct(*sort_cols, *(name for name in df.columns if name not in sort_cols))
