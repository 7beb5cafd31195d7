"""Checkpointing and staging of intermediate results so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from reviewlake.sources.files import StoragePath


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may do without the setting."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = _create_folder(spark, tempfile.gettempdir(), "reviewlake")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder under the shared folder. It is deleted when the application exits."""
    return _create_folder(spark, get_shared_folder(spark), prefix)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet. Use for large results whose readers each need only a subset."""
    path = f"{create_scratch_folder(df.sparkSession, 'stage')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_partitioned(df: DataFrame, column: str) -> DataFrame:
    """Like :func:`stage`, but partition by ``column`` so that filters on it benefit from partition pruning."""
    path = f"{create_scratch_folder(df.sparkSession, 'stage')}/rows"
    df.write.partitionBy(column).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _create_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    folder = StoragePath(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
    folder.make_temporary()
    return folder.path
