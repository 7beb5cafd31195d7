"""Word-level language identification with a linear-chain conditional random field (CRF).

Each document has a single language label, so code-switched training text is synthesised by concatenating spans from
different documents. The learnt transitions let a word shared by several languages take the language of its
neighbours, while real language switches are still detected.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from reviewlake.functions.hashing import SEED
from reviewlake.llm import chains, ragged, training, words
from reviewlake.llm.training import ModelArrays, SampleLimits
from reviewlake.llm.word_features import BUCKET_BITS, Lexicon, WordFeatures

UNDETERMINED = "und"
SAMPLE_LIMITS = SampleLimits(rows=3_000, text_bytes=16 * 1024 * 1024)
TRAINING_STEPS = 120
MIN_SHARE = 0.5

# Sequences per training step, words per sequence, and mean length in words of a single-language span.
_CHAINS, _CHAIN_WORDS, _SPAN_WORDS = 64, 48, 12
_LEARNING_RATE = 0.1
_TRANSITION_LEARNING_RATE = 0.5


class LanguageModel(NamedTuple):
    """CRF parameters: the sorted ``languages``, ``weights`` per feature bucket, ``transitions`` and the lexicon."""

    languages: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray
    word_hashes: np.ndarray
    entries: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        limits: SampleLimits = SAMPLE_LIMITS,
        steps: int = TRAINING_STEPS,
    ) -> LanguageModel:
        """Train on the ``text`` and ``lang`` of a sample drawn by ``doc_id`` and capped by ``limits``.

        Extra columns and rows with nulls or without letters are ignored, and duplicate rows count once. With no
        training data, the model labels every text as undetermined.
        """
        labels = documents.select("doc_id", col("lang").cast("string").alias("label"))
        sample = training.draw_balanced_sample(
            documents.select("doc_id", "text"), labels, limits
        )
        return cls(**training.fit_on_executor(sample, partial(_fit, steps=steps)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        return cls(**training.load_arrays(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        training.save_arrays(spark, self._asdict(), path)

    def identify(self, text: Column | str = "text") -> Column:
        """Return a struct of the text's dominant language (``lang``) and its expected fraction of words (``score``).

        Ties go to the language that sorts first. A text that is null or has no letters is ``und`` with score 0.
        """
        return words.apply_text_udf(
            partial(_detect_languages, self),
            "struct<lang: string, score: double>",
            text,
        )

    def label_words(self, text: Column | str = "text") -> Column:
        """Return an array of each ``word`` (run of letters) with its most likely ``lang`` and ``probability``."""
        return_type = "array<struct<word: string, lang: string, probability: double>>"
        return words.apply_text_udf(partial(_label_words, self), return_type, text)

    def keep_identified(
        self, documents: DataFrame, min_share: float = MIN_SHARE
    ) -> DataFrame:
        """Keep the documents in which one language has over ``min_share`` of the words. The schema is unchanged."""
        return documents.filter(self.identify()["score"] > min_share)


def _compute_marginals(
    model: LanguageModel, tokens: words.TokenisedTexts
) -> np.ndarray:
    vocabulary, codes = tokens.distinct()
    features = WordFeatures.of(
        pc.utf8_lower(vocabulary), Lexicon(model.word_hashes, model.entries)
    )
    potentials = chains.scores_to_potentials(features.scores(model.weights)).take(
        codes, axis=0
    )
    return chains.forward_backward(
        potentials, tokens.bounds, np.exp(model.transitions)
    ).marginals()


def _detect_languages(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    tokens = _tokenise(texts)
    expected_counts = ragged.segment_sums(
        _compute_marginals(model, tokens), tokens.bounds, np.float64
    )
    has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
        zero_copy_only=False
    ) & (np.diff(tokens.bounds) > 0)
    languages = np.where(
        has_letters, model.languages[expected_counts.argmax(axis=1)], UNDETERMINED
    )
    scores = (
        expected_counts.max(axis=1)
        / np.maximum(expected_counts.sum(axis=1), 1e-9)
        * (languages != UNDETERMINED)
    )
    return pa.StructArray.from_arrays(
        [pa.array(languages), pa.array(scores)], ["lang", "score"]
    )


def _label_words(model: LanguageModel, texts: pa.Array) -> pa.ListArray:
    tokens = _tokenise(texts)
    marginals = _compute_marginals(model, tokens)
    languages = pa.array(model.languages).take(marginals.argmax(axis=1))
    fields = [tokens.values, languages, pa.array(marginals.max(axis=1), pa.float64())]
    return ragged.to_list_array(
        pa.StructArray.from_arrays(fields, ["word", "lang", "probability"]),
        tokens.bounds,
    )


def _tokenise(texts: pa.Array) -> words.TokenisedTexts:
    return words.split_terms(texts, "LM")


def _fit(sample: pa.Table, steps: int) -> ModelArrays:
    """Maximise the likelihood of synthetic code-switched sequences with Adagrad."""
    tokens = _tokenise(pc.utf8_lower(sample["text"].combine_chunks()))
    vocabulary, codes = tokens.distinct()
    word_counts = np.diff(tokens.bounds)
    doc_labels = np.array(sample["label"].to_pylist(), str)[word_counts > 0]
    languages = np.unique(doc_labels) if len(doc_labels) else np.array([UNDETERMINED])
    num_langs = len(languages)
    word_languages = np.repeat(
        np.searchsorted(languages, doc_labels), word_counts[word_counts > 0]
    )
    counts = np.bincount(
        codes.astype(np.int64) * num_langs + word_languages,
        minlength=len(vocabulary) * num_langs,
    )
    lexicon = Lexicon.of(vocabulary, counts.reshape(-1, num_langs))
    codes_by_language = codes[np.argsort(word_languages, kind="stable")]
    language_offsets = ragged.sizes_to_offsets(np.bincount(word_languages))

    weights = np.zeros((2**BUCKET_BITS, num_langs), np.float32)
    transitions = np.zeros((num_langs, num_langs), np.float32)
    weight_accumulator = np.ones_like(weights)
    transition_accumulator = np.ones_like(transitions)
    sequence_offsets = np.arange(_CHAINS + 1) * _CHAIN_WORDS
    rng = np.random.default_rng(SEED)
    for _ in range(steps if num_langs > 1 else 0):
        positions, labels = _sample_mixed_language_spans(language_offsets, rng)
        features = WordFeatures.of(
            vocabulary.take(codes_by_language[positions]), lexicon
        )
        potentials = chains.scores_to_potentials(features.scores(weights))
        transition_potentials = np.exp(transitions)
        messages = chains.forward_backward(
            potentials, sequence_offsets, transition_potentials
        )

        active_buckets, gradient = features.gradient(
            messages.marginals() - np.eye(num_langs)[labels]
        )
        weight_accumulator[active_buckets] += np.square(gradient)
        weights[active_buckets] -= (
            _LEARNING_RATE * gradient / np.sqrt(weight_accumulator[active_buckets])
        )

        sequence_labels = labels.reshape(_CHAINS, _CHAIN_WORDS)
        gradient = chains.expected_transitions(
            messages, potentials, sequence_offsets, transition_potentials
        )
        np.subtract.at(gradient, (sequence_labels[:, :-1], sequence_labels[:, 1:]), 1)
        transition_accumulator += np.square(gradient)
        transitions -= (
            _TRANSITION_LEARNING_RATE * gradient / np.sqrt(transition_accumulator)
        )
    return LanguageModel(languages, weights, transitions, *lexicon)._asdict()


def _sample_mixed_language_spans(
    language_offsets: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample word positions and their language labels in spans, choosing each span's language uniformly."""
    switches = rng.random(_CHAINS * _CHAIN_WORDS) < 1 / _SPAN_WORDS
    span_ids = np.cumsum(switches)
    languages = rng.integers(len(language_offsets) - 1, size=span_ids[-1] + 1)[span_ids]
    offsets = rng.integers(2**40, size=span_ids[-1] + 1)[span_ids] + np.arange(
        len(span_ids)
    )
    return (
        language_offsets[languages] + offsets % np.diff(language_offsets)[languages],
        languages,
    )
