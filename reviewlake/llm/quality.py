"""Document quality scoring with a factorisation machine over hashed words, structural statistics and metadata.

The latent factors capture feature interactions: for example, a low distinct-word ratio suggests poor quality in a
short text but is normal in a long one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, asinh, coalesce, col, floor, lit, xxhash64

from reviewlake.llm import factorisation, ragged, structure, training, words
from reviewlake.llm.factorisation import (
    SparseFeatures,
    TrainingConfig,
    FactorisationMachine,
)
from reviewlake.llm.training import ModelArrays, SampleLimits

SAMPLE_LIMITS = SampleLimits(rows=6_000, text_bytes=32 * 1024 * 1024)
MIN_SCORE = 0.5

# The statistics are dense features whose interactions grow quadratically, so the factors need stronger regularisation.
TRAINING_CONFIG = TrainingConfig(factor_rate=0.03, factor_decay=0.01)

# When standardising a statistic, floor its standard deviation and clip its z-score to these limits.
_MIN_STDDEV = 0.05
_MAX_Z_SCORE = 4.0
_STATISTIC_SEED = 1


@dataclass(frozen=True)
class QualityModel:
    """A factorisation machine, each statistic's training mean and standard deviation, and the metadata column names."""

    machine: FactorisationMachine
    scales: np.ndarray
    metadata: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        metadata: Sequence[str] = (),
        sample_limits: SampleLimits = SAMPLE_LIMITS,
        fitting: TrainingConfig = TRAINING_CONFIG,
    ) -> QualityModel:
        """Train on ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``; 1 is good).

        ``metadata`` lists additional feature columns: numbers are bucketed by order of magnitude, and all other values,
        including null, are categorical. Training uses a sample capped by ``sample_limits``. Other columns, null ids
        and labels other than 0 and 1 are ignored, and rows are deduplicated. Unless both classes are present, every
        text gets the same score, which is 0.5 if there are no examples at all.
        """
        input_df = documents.select(
            "doc_id", "text", _metadata_keys(metadata).alias("metadata")
        )
        sample = training.draw_balanced_sample(
            input_df, training.filter_binary_labels(input_df, labels), sample_limits
        )
        return cls._of(
            {
                **training.fit_on_executor(sample, partial(_fit, fitting=fitting)),
                "metadata": np.array(metadata, str),
            }
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        return cls._of(training.load_arrays(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        arrays = {
            **self.machine._asdict(),
            "scales": self.scales,
            "metadata": np.array(self.metadata, str),
        }
        training.save_arrays(spark, arrays, path)

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the text is good quality.

        The text is never truncated. Identical rows get identical scores, and null text is treated as empty.
        """
        return words.apply_text_udf(
            self._scores, "double", text, _metadata_keys(self.metadata)
        )

    def keep_good(
        self, documents: DataFrame, min_score: float = MIN_SCORE
    ) -> DataFrame:
        """Filter to documents scoring at least ``min_score``, preserving all input columns regardless of name."""
        return documents.filter(self.score() >= min_score)

    @classmethod
    def _of(cls, arrays: ModelArrays) -> QualityModel:
        machine = FactorisationMachine(
            *(arrays[name] for name in FactorisationMachine._fields)
        )
        return cls(machine, arrays["scales"], tuple(arrays["metadata"].tolist()))

    def _scores(self, texts: pa.Array, metadata: pa.ListArray) -> pa.Array:
        features = _with_statistics(*_extract_features(texts, metadata), self.scales)
        return pa.array(self.machine.probabilities(features.within(self.machine.keys)))


def _fit(sample: pa.Table, fitting: TrainingConfig) -> ModelArrays:
    input_batches = factorisation.split_into_batches(sample)
    raw_features = [
        _extract_features(batch["text"], batch["metadata"]) for batch in input_batches
    ]
    statistics = np.vstack(
        [values for _, values in raw_features]
        or [np.zeros(len(structure.STATISTIC_NAMES))]
    )
    scales = np.stack(
        [statistics.mean(axis=0), np.maximum(statistics.std(axis=0), _MIN_STDDEV)]
    )
    feature_batches = [
        _with_statistics(*batch_features, scales) for batch_features in raw_features
    ]
    keys = factorisation.find_frequent_keys(feature_batches, fitting.min_documents)
    machine = factorisation.fit(
        keys, [batch.within(keys) for batch in feature_batches], sample, fitting
    )
    return {**machine._asdict(), "scales": scales}


def _metadata_keys(column_names: Sequence[str]) -> Column:
    def hash_category(name: str) -> Column:
        string_value = col(name).cast("string")
        magnitude = floor(asinh(string_value.try_cast("double"))).cast("string")
        return xxhash64(lit(name), coalesce(magnitude, string_value))

    return array(*map(hash_category, column_names)).cast("array<bigint>")


def _extract_features(
    texts: pa.Array, metadata: pa.ListArray
) -> tuple[SparseFeatures, np.ndarray]:
    """Return the sparse features (square-root term frequencies and metadata) and the unscaled text statistics."""
    tokens = words.split_words(texts)
    distinct_words, codes = tokens.distinct()
    counts = SparseFeatures.counted(
        len(texts),
        words.hash_strings(distinct_words),
        ragged.parent_indices(tokens.bounds),
        codes,
    )
    word_features = counts._replace(
        values=np.sqrt(
            counts.values / np.diff(tokens.bounds).astype(np.float32)[counts.rows]
        )
    )

    keys = metadata.flatten().to_numpy().view(np.uint64)
    row_idx = ragged.parent_indices(
        ragged.sizes_to_offsets(metadata.value_lengths().to_numpy())
    )
    metadata_features = SparseFeatures.counted(
        len(texts), keys, row_idx, np.arange(len(keys))
    )
    return word_features.beside(metadata_features), structure.compute_text_statistics(
        texts, distinct_words, codes, tokens.bounds
    )


def _with_statistics(
    features: SparseFeatures, statistics: np.ndarray, scales: np.ndarray
) -> SparseFeatures:
    keys = words.hash_strings(pa.array(structure.STATISTIC_NAMES), _STATISTIC_SEED)
    z_scores = np.clip(
        (statistics - scales[0]) / scales[1], -_MAX_Z_SCORE, _MAX_Z_SCORE
    ).astype(np.float32)
    row_idx, codes = np.indices(z_scores.shape, np.int32).reshape(2, -1)
    return features.beside(
        SparseFeatures(features.size, keys, row_idx, codes, z_scores.ravel())
    )
