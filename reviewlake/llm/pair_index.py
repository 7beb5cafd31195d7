"""Vectorised BPE merging over a batch of words, using an inverted index from symbol pairs to their positions."""

import heapq
from typing import NamedTuple

import numpy as np

from reviewlake.llm import ragged

_NONE = -1
_INDEX_BATCH_SIZE = 100_000


class Merges(NamedTuple):
    """BPE merge rules: sorted ``pairs``, their ``ranks``, and the merged symbol ids (``products``) indexed by rank."""

    pairs: np.ndarray
    ranks: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, rules: list[tuple[int, int, int]]) -> "Merges":
        """Build the merge table from (left, right, merged) symbol id triples, ordered by rank."""
        left, right, merged_ids = np.array(rules, np.int32).reshape(-1, 3).T
        pairs = _pack_pair(left, right)
        order = np.argsort(pairs)
        return cls(pairs[order], np.append(order, _NONE).astype(np.int32), merged_ids)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.ranks[ragged.find(self.pairs, _pack_pair(left, right))]


class _PairIndex:
    """Stores each word's symbols as a doubly linked list and indexes the start positions of every mergeable pair.

    Positions are invalidated lazily: they stay indexed when a neighbour merges, and ``rank_at`` identifies stale ones.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, merges: Merges):
        self.symbols, self.merges = symbols.copy(), merges
        self.following = np.arange(1, len(symbols) + 1, dtype=np.int32)
        self.preceding = self.following - 2
        self.following[offsets[1:] - 1] = _NONE
        self.preceding[offsets[:-1]] = _NONE
        self.rank_at = np.full(len(symbols), _NONE, np.int32)
        self.occurrences: dict[int, list[np.ndarray]] = {}
        self.active_ranks: list[int] = []
        for start in range(0, len(symbols), _INDEX_BATCH_SIZE):
            self._enter(np.arange(start, min(start + _INDEX_BATCH_SIZE, len(symbols))))

    def merge_lowest_rank(self) -> None:
        rank = heapq.heappop(self.active_ranks)
        candidates = np.concatenate(self.occurrences.pop(rank), dtype=np.intp)
        left = candidates[self.rank_at[candidates] == rank]
        if not len(left):
            return
        if self.symbols[left[0]] == self.symbols[self.following[left[0]]]:
            left = self._without_overlaps(np.sort(left))
        right = self.following[left]
        successors = self.following[right]
        self.symbols[left], self.symbols[right] = self.merges.products[rank], _NONE
        self.rank_at[left] = self.rank_at[right] = _NONE
        self.following[left] = successors
        self.preceding[successors[successors != _NONE]] = left[successors != _NONE]
        affected = np.sort(np.concatenate([[_NONE], self.preceding[left], left]))
        self._enter(affected[1:][affected[1:] != affected[:-1]])

    def _without_overlaps(self, starts: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs: in a run of identical symbols, keep every second pair, starting from the left."""
        index = np.arange(len(starts))
        overlaps_previous = np.append(False, self.following[starts[:-1]] == starts[1:])
        return starts[
            (index - np.maximum.accumulate(np.where(overlaps_previous, 0, index))) % 2
            == 0
        ]

    def _enter(self, starts: np.ndarray) -> None:
        """Index the pairs that currently begin at ``starts`` by merge rank."""
        starts = starts[self.following[starts] != _NONE]
        ranks = self.rank_at[starts] = self.merges.rank_of(
            self.symbols[starts], self.symbols[self.following[starts]]
        )
        entries = np.sort(_pack_pair(ranks, starts)[ranks != _NONE])
        if not len(entries):
            return
        ranks = entries >> 32
        starts = entries.astype(np.int32)
        splits = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, begin, end in zip(
            ranks[splits].tolist(), splits, [*splits[1:], len(ranks)], strict=True
        ):
            if rank not in self.occurrences:
                self.occurrences[rank] = []
                heapq.heappush(self.active_ranks, rank)
            self.occurrences[rank].append(starts[begin:end])


def apply_merges(
    symbols: np.ndarray, offsets: np.ndarray, merges: Merges
) -> tuple[np.ndarray, np.ndarray]:
    """Apply merges within each word, lowest rank first, until no rule matches. Words must be non-empty."""
    index = _PairIndex(symbols, offsets, merges)
    while index.active_ranks:
        index.merge_lowest_rank()
    token_positions = np.flatnonzero(index.symbols != _NONE)
    return index.symbols[token_positions], np.searchsorted(token_positions, offsets)


def _pack_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right
