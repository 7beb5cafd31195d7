"""A keyed pseudorandom permutation of ``range(size)``, computed independently for each index."""

import hashlib
from collections.abc import Callable

import numpy as np

ROUNDS = 8

# The multipliers of the SplitMix64 finaliser.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class FeistelPermutation:
    """A Feistel network with cycle-walking, on the smallest even bit width that covers ``range(size)``.

    The network's domain has at most ``4 * size`` values. Reapplying it until the result is below ``size`` restricts
    the permutation to ``range(size)``. It is suitable for shuffling, but is not cryptographically secure.
    """

    def __init__(self, size: int, key: str):
        self._size = size
        self._half_bits = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
        self._half_mask = np.uint64(2 ** int(self._half_bits) - 1)
        self._round_keys = np.frombuffer(
            hashlib.shake_256(key.encode()).digest(8 * ROUNDS), "<u8"
        )

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(
            indices, lambda values: self._network(values, self._round_keys)
        )

    def backward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(
            indices, lambda values: self._network(values, self._round_keys[::-1])
        )

    def _walk(
        self, indices: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = indices.astype(np.uint64)
        if (values >= self._size).any():
            raise IndexError(f"only the numbers from 0 below {self._size} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self._size]
        return values.astype(np.int64)

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        left = values >> self._half_bits
        right = values & self._half_mask
        for round_key in round_keys:
            mixed = right + round_key
            for multiplier in _HASH_MULTIPLIERS:
                mixed = (mixed ^ (mixed >> np.uint64(30))) * multiplier
            left, right = right, left ^ ((mixed >> np.uint64(32)) & self._half_mask)
        return right << self._half_bits | left
