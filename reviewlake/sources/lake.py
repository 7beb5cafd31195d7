"""The lake table: plain Parquet files partitioned by day, month or year of ``review_date``."""

from __future__ import annotations

import fnmatch
import secrets
from collections.abc import Callable, Collection, Mapping
from datetime import date
from enum import StrEnum
from functools import partial
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, trunc
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from reviewlake.periods import ALL_TIME, Period, is_in_dates
from reviewlake.session import (
    run_concurrently,
    get_default_parallelism,
    session_defaults,
)
from reviewlake.settings import SMALL_FILE_BYTES
from reviewlake.sources.files import StoragePath

# Spark's readers skip names that start with an underscore or a dot.
_HIDDEN_PREFIXES = ("_", ".")

_FOLDERS_PER_GLOB = 200

# A task uses the same file name in every partition it writes, so a unique ID must include the partition directory.
_FILE_ID = "substring_index(_metadata.file_path, '/', -2)"

# A small write can still open thousands of files, so stop AQE from coalescing it into a single task.
_MAX_PARALLELISM_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}

# Rows take at least 10x their on-disk size in memory. Keep input splits small enough to sort without spilling.
_SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "32m"}

# Used unless the session sets a codec. Every merge rewrites its partitions, so good text compression pays off.
_CODEC = "zstd"


class PartitionGrain(StrEnum):
    """Time granularity of a table's partitions."""

    DAY = "day"
    MONTH = "month"
    YEAR = "year"

    @property
    def column(self) -> str:
        """The name of the partition column."""
        return "review_date" if self is PartitionGrain.DAY else f"review_{self}"

    @classmethod
    def of_folders(cls, names: Collection[str]) -> PartitionGrain | None:
        """Infer the grain from a table's directory listing. Return ``None`` if there are no date partitions."""
        columns = {name.partition("=")[0] for name in names if "=" in name}
        return next((grain for grain in cls if grain.column in columns), None)

    def partition_of(self, day: date) -> date:
        """Return the partition value for ``day``, which is the first day of its partition."""
        if self is PartitionGrain.YEAR:
            return day.replace(month=1, day=1)
        return day.replace(day=1) if self is PartitionGrain.MONTH else day

    def partition_of_row(self) -> Column:
        return (
            col("review_date")
            if self is PartitionGrain.DAY
            else trunc("review_date", self.value)
        )


class LakeTable:
    """A date-partitioned table of reviews. Concurrent writers are not supported.

    ``grain`` applies only to new tables; an existing table keeps the grain it was written with. Unpartitioned
    Parquet tables are supported as read-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        grain: PartitionGrain | str = PartitionGrain.DAY,
    ):
        self.spark = spark
        self.path = path
        self.location = StoragePath(spark, path)
        self.grain = PartitionGrain.of_folders(self.location.names()) or PartitionGrain(
            grain
        )
        self._schema: StructType | None = None

    @classmethod
    def create(
        cls, rows: DataFrame, path: str, grain: PartitionGrain = PartitionGrain.DAY
    ) -> LakeTable:
        """Create or overwrite the table at ``path`` with ``rows``. Fails if the path holds non-table files."""
        table = cls(rows.sparkSession, path)
        table.prepare_change()
        table.grain = grain
        table._write(rows, "overwrite")
        return table

    def exists(self) -> bool:
        return bool(_filter_visible(self.location.names()))

    def partitions(self, period: Period = ALL_TIME) -> set[date]:
        """Return the existing partitions that overlap ``period``."""
        return self._partitions_among(self.location.names(), period)

    def read(self, period: Period | None = None) -> DataFrame:
        """Read the table with its stored schema. If ``period`` is given, filter to it and prune other partitions."""
        if period is None:
            return self._without_partition_column(self._load(self.path))
        names = self.location.names()
        df = (
            self._read_stored(self._partitions_among(names, period))
            if PartitionGrain.of_folders(names)
            else self.read()
        )
        return df.filter(period.covers())

    def read_partitions(self, partitions: Collection[date]) -> DataFrame:
        """Read the given partitions without listing the files of other partitions."""
        return self._read_stored(self.partitions().intersection(partitions))

    def partitions_of(self, rows: DataFrame) -> set[date]:
        """Collect the distinct partition values of dated ``rows``. The result is bounded by the number of dates."""
        return {
            row[0]
            for row in rows.select(self.grain.partition_of_row()).distinct().collect()
        }

    def prepare_change(self, like: DataFrame | None = None) -> None:
        """Validate that the table is writable and recover from an interrupted write. Call before planning a write.

        If the table doesn't exist and ``like`` is given, create an empty table with the schema of ``like``.
        """
        if self._written_by_stream():
            raise ValueError(
                f"{self.path} is written by a stream; batch changes to it would stay invisible."
            )
        names = self.location.names()
        for staging_dir in [
            name for name in names if name.startswith(".spark-staging-")
        ]:
            names += self._restore_missing_partitions(
                self.location / staging_dir, names
            )
        if _filter_visible(names) and PartitionGrain.of_folders(names) is None:
            raise ValueError(
                f"{self.path} holds something other than a date-partitioned table."
            )
        self.grain = PartitionGrain.of_folders(names) or self.grain
        if like is not None and not _filter_visible(names):
            # Write an empty placeholder partition so that the schema and grain can be inferred.
            self._write_empty(like, self._folder(date(1970, 1, 1)))

    def append(self, rows: DataFrame) -> None:
        """Append rows without deduplicating against existing data."""
        self.prepare_change()
        if existing_partitions := self.partitions():
            rows = conform_to_schema(
                rows, self._read_stored([min(existing_partitions)])
            )
        self._write(rows, "append")

    def stream_writer(self, rows: DataFrame) -> DataStreamWriter:
        """Return a writer that appends each micro-batch exactly once. The stream must be the table's only writer."""
        if self.exists() and not self._written_by_stream():
            raise ValueError(
                f"{self.path} was written by batch jobs; a stream's commit log would hide their rows."
            )
        writer = self._arranged(rows).writeStream.format("parquet")
        return writer.partitionBy(self.grain.column).option("path", self.path)

    def replace(
        self,
        partitions: Collection[date],
        rows: DataFrame,
        keep: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Overwrite ``partitions`` with ``rows`` plus the existing rows retained by the ``keep`` filter.

        ``rows`` must fall within those partitions or in new ones. Retained rows are copied without a shuffle, except
        for those in small files selected for compaction, which are shuffled with the new rows so that small files
        don't accumulate. Spark stages all output before swapping partitions in one at a time, so an interrupted
        overwrite can be completed by rerunning it.
        """
        self.prepare_change()
        existing_df = self.read_partitions(partitions)
        rows = conform_to_schema(rows, existing_df)
        old_file_sizes = self._file_sizes(partitions)
        if keep is None:
            output_df = self._arranged(rows)
        else:
            needs_compaction = self._in_surplus_file(old_file_sizes)
            rebalanced_df = self._arranged(
                rows.unionByName(keep(existing_df.filter(needs_compaction)))
            )
            output_df = rebalanced_df.unionByName(
                self._partitioned(keep(existing_df.filter(~needs_compaction)))
            )

        with session_defaults(output_df.sparkSession, _SMALL_SPLITS_CONF):
            self._save(output_df, "overwrite", "dynamic")
        # Dynamic overwrite skips partitions that receive no rows. Detect them by their leftover files and truncate them.
        stale_folders = {
            path.split("/")[-2]
            for path in old_file_sizes.keys() & self._files_of(partitions)
        }
        run_concurrently(
            self.spark,
            [partial(self._write_empty, rows, folder) for folder in stale_folders],
        )

    def _in_surplus_file(self, file_sizes: Mapping[str, int]) -> Column:
        """Return a predicate matching rows in small files that should be compacted.

        The largest small file of each partition is excluded, as it gains nothing from a shuffle. If those files total
        at most one small file per core, they are included, because shuffling is cheaper than an extra file each.
        """
        threshold = SMALL_FILE_BYTES.of(self.spark)
        small_files = sorted(
            (size, *path.split("/")[-2:])
            for path, size in file_sizes.items()
            if size < threshold
        )
        excluded_files = {folder: (size, name) for size, folder, name in small_files}
        if sum(
            size for size, _ in excluded_files.values()
        ) <= threshold * get_default_parallelism(self.spark):
            excluded_files = {}
        # If all files or none need compaction, a literal lets the optimiser eliminate the unused scan.
        if (num_to_compact := len(small_files) - len(excluded_files)) in (
            0,
            len(file_sizes),
        ):
            return lit(num_to_compact > 0)
        is_small = col("_metadata.file_size") < threshold
        excluded_ids = ", ".join(
            f"'{folder}/{quote(name)}'" for folder, (_, name) in excluded_files.items()
        )
        return (
            is_small & expr(f"{_FILE_ID} NOT IN ({excluded_ids})")
            if excluded_files
            else is_small
        )

    def _load(self, path: str | list[str], **options: str) -> DataFrame:
        # By default, partition discovery launches one listing task per directory.
        listing_conf = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_default_parallelism(
                self.spark
            )
        }
        with session_defaults(self.spark, listing_conf):
            df = self.spark.read.load(path, "parquet", self._schema, **options)
        self._schema = df.schema
        return df

    def _partitions_among(self, names: Collection[str], period: Period) -> set[date]:
        folders = fnmatch.filter(names, f"{self.grain.column}=????-??-??")
        partition_dates = (
            date.fromisoformat(name.partition("=")[2]) for name in folders
        )
        return {
            day
            for day in partition_dates
            if self.grain.partition_of(period.start) <= day <= period.end
        }

    def _read_stored(self, partitions: Collection[date]) -> DataFrame:
        if partitions and not self._written_by_stream():
            df = self._load(
                [f"{self.path}/{self._folder(day)}" for day in sorted(partitions)],
                basePath=self.path,
            )
        else:
            df = self._load(self.path).filter(
                is_in_dates(self.grain.column, partitions)
            )
        return self._without_partition_column(df)

    def _restore_missing_partitions(
        self, staging_dir: StoragePath, existing_names: Collection[str]
    ) -> set[str]:
        """Restore partitions from staging if Spark was killed between deleting the old directory and moving the new."""
        if (staging_dir / "_restored").exists() or not (
            staging_dir / "_SUCCESS"
        ).exists():
            return set()
        missing_folders = set(staging_dir.names("*=*")).difference(existing_names)
        for folder in missing_folders:
            (staging_dir / folder).rename(self.location / folder)
        (staging_dir / "_restored").touch()
        return missing_folders

    def _write(self, rows: DataFrame, mode: str) -> None:
        self._save(self._arranged(rows), mode, "static")
        self.prepare_change(like=rows)

    def _write_empty(self, rows: DataFrame, folder: str) -> None:
        rows.drop(self.grain.column).limit(0).write.parquet(
            f"{self.path}/{folder}", "overwrite"
        )

    def _save(self, partitioned_df: DataFrame, mode: str, overwrite_mode: str) -> None:
        partition_column = self.grain.column
        writer = partitioned_df.sortWithinPartitions(
            partition_column, "review_date"
        ).write.partitionBy(partition_column)
        # All jobs share the default attempt ID, so an append would also commit output left behind by a killed job.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbelow(2**31)
        )
        writer = writer.option(
            "compression",
            self.spark.conf.get("spark.sql.parquet.compression.codec", _CODEC),
        )
        with session_defaults(partitioned_df.sparkSession, _MAX_PARALLELISM_CONF):
            writer.option("partitionOverwriteMode", overwrite_mode).parquet(
                self.path, mode
            )

    def _arranged(self, rows: DataFrame) -> DataFrame:
        """Rebalance by partition column so that small partitions get one file and skewed ones span many tasks."""
        return self._partitioned(rows).hint("rebalance", self.grain.column)

    def _partitioned(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(self.grain.column, self.grain.partition_of_row())

    def _without_partition_column(self, rows: DataFrame) -> DataFrame:
        return (
            rows if self.grain is PartitionGrain.DAY else rows.drop(self.grain.column)
        )

    def _folder(self, partition: date) -> str:
        return f"{self.grain.column}={partition}"

    def _files_of(self, partitions: Collection[date]) -> set[str]:
        return {
            path
            for pattern in self._file_patterns(partitions)
            for path in self.location.paths(pattern)
        }

    def _file_sizes(self, partitions: Collection[date]) -> dict[str, int]:
        listings = map(self.location.sizes, self._file_patterns(partitions))
        return {path: size for listing in listings for path, size in listing.items()}

    def _file_patterns(self, partitions: Collection[date]) -> list[str]:
        folders = list(map(self._folder, partitions))
        groups = (
            ",".join(folders[start:][:_FOLDERS_PER_GLOB])
            for start in range(0, len(folders), _FOLDERS_PER_GLOB)
        )
        return [f"{{{group}}}/*.parquet" for group in groups]

    def _written_by_stream(self) -> bool:
        return (self.location / "_spark_metadata").exists()


def conform_to_schema(rows: DataFrame, target_df: DataFrame) -> DataFrame:
    """Align ``rows`` to the schema of ``target_df``. Missing columns become null; extra or mistyped ones raise.

    Parquet does not enforce a schema on write, so a mismatch would only cause errors or lost columns at read time.
    """
    if unexpected_columns := set(rows.dtypes) - set(target_df.dtypes):
        raise ValueError(f"The table has no columns like {sorted(unexpected_columns)}.")
    return target_df.limit(0).unionByName(rows, allowMissingColumns=True)


def _filter_visible(names: Collection[str]) -> list[str]:
    return [name for name in names if not name.startswith(_HIDDEN_PREFIXES)]
