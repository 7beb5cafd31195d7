"""Classifier training on a bounded, deterministic sample of labelled rows, and model persistence."""

import io
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    crc32,
    lit,
    octet_length,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from reviewlake.functions.hashing import SEED
from reviewlake.llm.task_files import resolve_empty_output_uri
from reviewlake.llm.words import sanitise_text
from reviewlake.operators.joins import lookup_join
from reviewlake.workspace import checkpoint, stage

ModelArrays = dict[str, np.ndarray]


class SampleLimits(NamedTuple):
    """Upper limits on a training sample's document count and total bytes of untruncated text."""

    rows: int
    text_bytes: int


def held_out(num_folds: int, fold: int) -> Column:
    """Return whether a row is in the given holdout fold, based on the CRC-32 of ``doc_id`` cast to a string."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def filter_binary_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``labels`` (``doc_id``, ``label``) that are 0 or 1 and have a matching document."""
    binary_labels = labels.where(col("label").isin(0, 1)).select(
        "doc_id", col("label").cast("int")
    )
    return binary_labels.join(documents.select("doc_id").distinct(), "doc_id", "semi")


def draw_balanced_sample(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Sample documents with their ``label`` by id hash, balancing the classes as far as their sizes allow.

    Only ids are ranked, and at most ``limits.rows`` of them are broadcast to look up their texts. Rows with a null id
    or label are dropped, as are texts larger than half of ``limits.text_bytes``. The ``draw`` column gives the sampling
    order, and ``population`` is the total number of rows with that label.
    """
    labels = checkpoint(labels.select("doc_id", "label").dropna())
    label_counts = labels.groupBy("label").agg(count("*").alias("population"))
    uniform_hash = xxhash64(lit(SEED), "doc_id") / 2.0**64 + 0.5
    ranked = lookup_join(labels, label_counts, "label").withColumn(
        "draw", uniform_hash * col("population")
    )
    sampled_ids = ranked.orderBy("draw", "doc_id", "label").limit(limits.rows)

    sampled_docs = documents.withColumn("text", sanitise_text("text")).join(
        broadcast(sampled_ids), "doc_id"
    )
    candidates = stage(
        sampled_docs.withColumn("row_hash", xxhash64(*sampled_docs.columns))
    )
    sizes = candidates.select(
        "draw", "row_hash", octet_length("text").alias("bytes")
    ).distinct()
    sizes = (
        sizes.where(col("bytes") <= limits.text_bytes // 2)
        .orderBy("draw", "row_hash")
        .limit(limits.rows)
    )
    # The unpartitioned window is safe: its input has no text column and at most limits.rows rows.
    cumulative_sizes = sizes.withColumn(
        "bytes", F.sum("bytes").over(Window.orderBy("draw", "row_hash"))
    )
    within_budget = broadcast(
        cumulative_sizes.where(col("bytes") <= limits.text_bytes).select("row_hash")
    )
    return candidates.join(within_budget, "row_hash").distinct()


def fit_on_executor(
    sample: DataFrame, fit_fn: Callable[[pa.Table], ModelArrays]
) -> ModelArrays:
    """Run ``fit_fn`` in a single task on the output of :func:`draw_balanced_sample`, in a deterministic row order."""
    schema = to_arrow_schema(sample.schema)

    def fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches([batch.cast(schema) for batch in batches], schema)
        yield pa.record_batch({"arrays": [_serialise_arrays(fit_fn(table))]})

    sorted_sample = sample.repartition(1).sortWithinPartitions("row_hash")
    model_rows = sorted_sample.mapInArrow(fit_sample, "arrays binary").collect()
    # Spark launches no task for a sample it knows is empty, so fit on the driver in that case.
    return (
        _deserialise_arrays(model_rows[0].arrays)
        if model_rows
        else fit_fn(schema.empty_table())
    )


def save_arrays(spark: SparkSession, arrays: ModelArrays, path: str) -> None:
    """Save model arrays to a new or empty folder. Raise ``FileExistsError`` if the folder is not empty."""
    output_uri = resolve_empty_output_uri(spark, path)
    spark.createDataFrame(
        pa.table({"arrays": [_serialise_arrays(arrays)]})
    ).write.parquet(output_uri, mode="append")


def load_arrays(spark: SparkSession, path: str) -> ModelArrays:
    return _deserialise_arrays(spark.read.parquet(path).first().arrays)


def _serialise_arrays(arrays: ModelArrays) -> bytes:
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    return buffer.getvalue()


def _deserialise_arrays(serialised: bytes) -> ModelArrays:
    return dict(np.load(io.BytesIO(serialised)))
