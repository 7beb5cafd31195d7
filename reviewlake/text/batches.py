"""Vectorised term operations on one Arrow batch of documents, run in Python workers."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reviewlake.functions.text import PUNCTUATION, TERM_STRIP_CHARS, NON_TERM_PATTERN
from reviewlake.functions.vectors import from_matrix


@dataclass(frozen=True)
class TermBatch:
    """Dictionary-encoded terms for a batch of ``size`` rows.

    Occurrence ``i``, in text order, is the term ``words[codes[i]]`` in row ``rows[i]``.
    """

    words: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    size: int

    @classmethod
    def from_bodies(
        cls, bodies: pa.Array, forms: pa.Array, lemmas: pa.Array
    ) -> TermBatch:
        """Tokenise, lemmatise and normalise. Words repeat often, so string operations run once per distinct token."""
        raw_tokens = cls.from_lists(pc.ascii_split_whitespace(bodies))
        stripped = pc.ascii_trim(raw_tokens.words, PUNCTUATION)
        lemmatised = pc.coalesce(lemmas.take(pc.index_in(stripped, forms)), stripped)
        cleaned = pc.replace_substring_regex(lemmatised, NON_TERM_PATTERN, "")
        terms = pc.ascii_lower(
            pc.ascii_trim(cleaned, TERM_STRIP_CHARS)
        ).dictionary_encode()
        normalised = replace(
            raw_tokens,
            words=terms.dictionary,
            codes=np.asarray(terms.indices)[raw_tokens.codes],
        )
        return normalised.without(pa.array([""]))

    @classmethod
    def from_lists(cls, lists: pa.Array) -> TermBatch:
        words = lists.flatten().dictionary_encode()
        return cls(
            words.dictionary,
            np.asarray(words.indices),
            np.asarray(lists.value_parent_indices()),
            len(lists),
        )

    def without(self, excluded_terms: pa.Array) -> TermBatch:
        keep_mask = ~np.asarray(pc.is_in(self.words, excluded_terms))[self.codes]
        return replace(self, codes=self.codes[keep_mask], rows=self.rows[keep_mask])

    def lengths(self) -> pa.Array:
        return pa.array(np.diff(self._offsets(self.rows)))

    def lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            self._offsets(self.rows), self.words.take(self.codes)
        )

    def bags(self) -> pa.Array:
        """Return each row's bag of words: its distinct terms and their frequencies."""
        offsets, codes, counts = self.counts_per_row(self.rows, self.codes)
        entries = pa.StructArray.from_arrays(
            [self.words.take(codes), counts.astype(np.int32)], ["term", "tf"]
        )
        return pa.ListArray.from_arrays(offsets, entries)

    def totals(self, groups: pa.Array) -> pa.Table:
        """Count occurrences and documents per group and term, given each row's group.

        Rows with a null term hold the group's totals across all terms.
        """
        offsets, codes, counts = self.counts_per_row(self.rows, self.codes)
        rows = np.repeat(np.arange(self.size), np.diff(offsets))
        lengths = np.asarray(self.lengths(), np.int64)
        per_term = pa.table({"group": groups.take(rows), "code": codes, "tf": counts})
        per_row = pa.table(
            {"group": groups, "code": pa.nulls(self.size, pa.int64()), "tf": lengths}
        )
        entries = pa.concat_tables([per_term, per_row.filter(lengths > 0)])
        sums = entries.group_by(["group", "code"], use_threads=False).aggregate(
            [("tf", "sum"), ("tf", "count")]
        )
        columns = [
            sums["group"],
            self.words.take(sums["code"]),
            sums["tf_sum"],
            sums["tf_count"],
        ]
        return pa.table(columns, names=["group", "term", "total_count", "doc_count"])

    def mean_vectors(self, tokens: pa.Array, vectors: np.ndarray) -> pa.Array:
        """Return each row's term count, the number of its terms found in ``tokens``, and its mean word vector.

        Step ``n`` adds the ``n``-th vector of every row that has one. Each row's vectors are summed in token index
        order, so the floating-point result is bitwise identical regardless of word order.
        """
        rows, token_ids = self.located_in(tokens)
        token_ids = np.sort(rows * len(tokens) + token_ids) - rows * len(tokens)
        offsets = self._offsets(rows)
        known_counts = np.diff(offsets)
        longest_first = np.argsort(-known_counts)
        starts = offsets[longest_first]
        sums = np.zeros((self.size, vectors.shape[1]))
        for step, num_active in enumerate(
            self.size - np.cumsum(np.bincount(known_counts))
        ):
            sums[:num_active] += vectors.take(
                token_ids[starts[:num_active] + step], axis=0
            )
        lengths = self.lengths()
        means = from_matrix(
            sums[np.argsort(longest_first)] / np.maximum(lengths, 1)[:, None]
        )
        return pa.StructArray.from_arrays(
            [lengths, known_counts, means], ["term_count", "known_count", "avg_wordvec"]
        )

    def located_in(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and ``vocabulary`` index of each in-vocabulary occurrence, in text order."""
        indices = np.asarray(
            pc.index_in(self.words, vocabulary).fill_null(-1), np.int64
        )[self.codes]
        return self.rows[indices >= 0], indices[indices >= 0]

    def counts_per_row(
        self, rows: np.ndarray, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-row counts in CSR layout: row offsets, each row's sorted distinct codes, and their counts."""
        width = codes.max(initial=0) + 1
        pairs, counts = np.unique(rows * width + codes, return_counts=True)
        return self._offsets(pairs // width), pairs % width, counts

    def _offsets(self, rows: np.ndarray) -> np.ndarray:
        return np.searchsorted(rows, np.arange(self.size + 1)).astype(np.int32)
