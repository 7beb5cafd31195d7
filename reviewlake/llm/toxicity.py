"""Toxicity scoring with a factorisation machine over hashed terms.

Linear weights capture terms that are offensive on their own. Latent factors capture pairs that are offensive only in
combination, such as an insult and the name of a group, which a linear model cannot represent.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from reviewlake.llm import factorisation, ragged, training, words
from reviewlake.llm.factorisation import (
    SparseFeatures,
    TrainingConfig,
    FactorisationMachine,
)
from reviewlake.llm.training import ModelArrays, SampleLimits

SAMPLE_LIMITS = SampleLimits(rows=8_000, text_bytes=32 * 1024 * 1024)
TRAINING_CONFIG = TrainingConfig()

# Prefixes of longer words are also used as terms (stems), so inflections and compounds share features.
STEM_LENGTHS = range(3, 9)
_STEM_SEED = 1

# A stem is counted once per distinct word in the text that starts with it, up to this cap.
_MAX_WORDS_PER_TERM = 4

# A term is salient above this log-likelihood ratio, which only a few terms per million reach by chance. Each word with
# a salient term then weighs up to _SALIENT_VALUE times as much as all the other terms in the text combined.
_SALIENT_EVIDENCE = 10.0
_SALIENT_VALUE = 3.0


class Salience(NamedTuple):
    """Per-term strength of association with toxic training texts, and rate per word in clean texts."""

    strength: np.ndarray
    clean_rate: np.ndarray


class _TermCounts(NamedTuple):
    """Per-text counts of the distinct words matching each term, and of distinct words in total."""

    counts: SparseFeatures
    sizes: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted factorisation machine and the salience of each of its terms."""

    machine: FactorisationMachine
    salience: Salience

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        limits: SampleLimits = SAMPLE_LIMITS,
        fitting: TrainingConfig = TRAINING_CONFIG,
    ) -> ToxicityModel:
        """Train on ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``; 1 is toxic).

        Training uses a sample capped by ``limits``. Other columns, null ids and labels other than 0 and 1 are ignored,
        and duplicate rows count once. Unless both classes are present, every text gets the same score.
        """
        texts = documents.select("doc_id", "text")
        sample = training.draw_balanced_sample(
            texts, training.filter_binary_labels(texts, labels), limits
        )
        return cls._of(training.fit_on_executor(sample, partial(_fit, fitting=fitting)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        return cls._of(training.load_arrays(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        training.save_arrays(
            spark, self.machine._asdict() | self.salience._asdict(), path
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the text is toxic, scoring it in full without truncation.

        Identical texts get the same score, and null is treated as an empty string.
        """
        return words.apply_text_udf(self._scores, "double", text)

    @classmethod
    def _of(cls, arrays: ModelArrays) -> ToxicityModel:
        return cls(
            *(
                component(*(arrays[name] for name in component._fields))
                for component in (FactorisationMachine, Salience)
            )
        )

    def _scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            self.machine.probabilities(
                _weight_terms(_count_terms(texts), self.machine.keys, self.salience)
            )
        )


def _fit(sample: pa.Table, fitting: TrainingConfig) -> ModelArrays:
    sample_batches = factorisation.split_into_batches(sample)
    batches = [_count_terms(batch["text"]) for batch in sample_batches]
    labels = [batch["label"].to_numpy() for batch in sample_batches]
    keys = factorisation.find_frequent_keys(
        [batch.counts for batch in batches], fitting.min_documents
    )
    salience = _compute_salience(batches, labels, keys)
    for index, batch in enumerate(batches):
        batches[index] = _weight_terms(batch, keys, salience)
    return (
        factorisation.fit(keys, batches, sample, fitting)._asdict() | salience._asdict()
    )


def _count_terms(texts: pa.Array) -> _TermCounts:
    """Count the terms in each text: its distinct lowercased alphanumeric tokens and their stems."""
    tokens = words.split_terms(pc.utf8_lower(texts), "LMN")
    vocabulary, codes = tokens.distinct()
    word_counts = SparseFeatures.counted(
        len(texts),
        np.arange(len(vocabulary)),
        ragged.parent_indices(tokens.bounds),
        codes,
    )
    word_lengths = pc.utf8_length(vocabulary).to_numpy()

    def count_stems(length: int) -> SparseFeatures:
        is_longer = word_lengths > length
        stems = pc.utf8_slice_codeunits(
            vocabulary.filter(is_longer), 0, length
        ).dictionary_encode()
        entry_indices = np.flatnonzero(is_longer[word_counts.codes])
        stem_codes = stems.indices.to_numpy()[
            (np.cumsum(is_longer) - 1)[word_counts.codes[entry_indices]]
        ]
        return SparseFeatures.counted(
            len(texts),
            words.hash_strings(stems.dictionary, _STEM_SEED),
            word_counts.rows[entry_indices],
            stem_codes,
        )

    word_features = word_counts._replace(
        keys=words.hash_strings(vocabulary), values=np.ones_like(word_counts.values)
    )
    return _TermCounts(
        word_features.beside(*map(count_stems, STEM_LENGTHS)),
        np.bincount(word_counts.rows, minlength=len(texts)),
    )


def _weight_terms(
    terms: _TermCounts, keys: np.ndarray, salience: Salience
) -> SparseFeatures:
    """L2-normalise each text's terms, then boost salient terms so that long texts do not dilute them.

    The boost applies only to counts above those expected in a clean text of the same size, so long texts are not
    boosted by chance matches.
    """
    known_terms = terms.counts.within(keys)
    inverse_norms = 1 / np.sqrt(
        np.maximum(np.bincount(terms.counts.rows, minlength=known_terms.size), 1),
        dtype=np.float32,
    )
    values = inverse_norms[known_terms.rows]
    salient_indices = np.flatnonzero(
        (salience.strength[known_terms.keys] > 0)[known_terms.codes]
    )
    term_ids = known_terms.keys[known_terms.codes[salient_indices]]
    excess_counts = (
        known_terms.values[salient_indices]
        - salience.clean_rate[term_ids] * terms.sizes[known_terms.rows[salient_indices]]
    )
    values[salient_indices] += salience.strength[term_ids] * np.clip(
        excess_counts, 0, _MAX_WORDS_PER_TERM
    )
    return known_terms._replace(values=values)


def _compute_salience(
    batches: Sequence[_TermCounts], labels: Sequence[np.ndarray], keys: np.ndarray
) -> Salience:
    """Compute the salience of each term from labelled term counts.

    Strength increases as the fraction of a term's occurrences in toxic texts rises from the base rate to 1. It is 0
    unless the log-likelihood ratio exceeds ``_SALIENT_EVIDENCE``.
    """
    counts = np.zeros((2, len(keys)))
    word_totals = np.zeros(2)
    for batch, batch_labels in zip(batches, labels, strict=True):
        known_terms = batch.counts.within(keys)
        word_totals += np.bincount(batch_labels, batch.sizes, 2)
        capped_counts = np.minimum(known_terms.values, _MAX_WORDS_PER_TERM)
        counts[:, known_terms.keys] += [
            known_terms.by_key(
                capped_counts * (batch_labels == label)[known_terms.rows]
            )
            for label in (0, 1)
        ]
    if not word_totals.all():
        return Salience(*np.zeros_like(counts, np.float32))
    clean_counts, toxic_counts = counts
    base_rate = word_totals[1] / word_totals.sum()
    toxic_rate = np.clip(toxic_counts / (clean_counts + toxic_counts), 1e-9, 1 - 1e-9)
    log_likelihood_ratio = toxic_counts * np.log(
        toxic_rate / base_rate
    ) + clean_counts * np.log((1 - toxic_rate) / (1 - base_rate))
    excess_rate = np.maximum(toxic_rate - base_rate, 0) / (1 - base_rate)
    strength = np.where(
        log_likelihood_ratio > _SALIENT_EVIDENCE,
        _SALIENT_VALUE * np.square(excess_rate),
        0,
    )
    return Salience(
        strength.astype(np.float32), (clean_counts / word_totals[0]).astype(np.float32)
    )
