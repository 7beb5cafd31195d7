"""Durable tracking of a job's completed steps."""

from pyspark.sql import SparkSession

from reviewlake.sources.files import StoragePath


class ProgressTracker:
    """Records each completed step as an empty marker file. File creation is atomic, so there are no partial records."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = StoragePath(spark, folder)

    def __contains__(self, step_id: str) -> bool:
        return (self._folder / step_id).exists()

    def __len__(self) -> int:
        return self._folder.count()

    def record(self, step_id: str) -> None:
        (self._folder / step_id).touch()
