"""Batched forward-backward algorithm for a linear-chain conditional random field (CRF)."""

from typing import NamedTuple

import numpy as np

from reviewlake.llm import ragged

# Long chains are split into segments of this many positions, which are scanned in parallel.
SEGMENT_LENGTH = 256

# Relative tolerance for message convergence, as a multiple of machine epsilon.
_TOLERANCE_EPS_FACTOR = 64


class Messages(NamedTuple):
    """Forward and backward messages: the total weight of paths to and from each position and label, scaled per row."""

    forward: np.ndarray
    backward: np.ndarray

    def marginals(self) -> np.ndarray:
        """Return the probability of each label at each position, given the whole chain."""
        return _normalise_rows(self.forward * self.backward)


def scores_to_potentials(scores: np.ndarray) -> np.ndarray:
    """Exponentiate the scores, scaled so that each row's maximum is 1."""
    return np.exp(scores - scores.max(axis=1, keepdims=True))


def forward_backward(
    potentials: np.ndarray,
    offsets: np.ndarray,
    transitions: np.ndarray,
    stretch: int = SEGMENT_LENGTH,
) -> Messages:
    """Compute the messages for every chain. ``transitions[a, b]`` is the positive potential of label ``b`` after ``a``.

    ``stretch`` is the segment length for splitting long chains. It affects the messages only by rounding error.
    """
    forward = (
        _compute_incoming_messages(potentials, offsets, transitions, stretch)
        * potentials
    )
    backward = _compute_incoming_messages(
        potentials[::-1].copy(),
        offsets[-1] - offsets[::-1],
        transitions.T.copy(),
        stretch,
    )
    return Messages(forward, backward[::-1])


def expected_transitions(
    messages: Messages,
    potentials: np.ndarray,
    offsets: np.ndarray,
    transitions: np.ndarray,
) -> np.ndarray:
    """Return the expected count of each label-to-label transition, summed over all chains."""
    non_start_positions = np.flatnonzero(ragged.local_indices(offsets))
    prev_weights = messages.forward[non_start_positions - 1]
    next_weights = (potentials * messages.backward)[non_start_positions]
    normalisers = (prev_weights @ transitions * next_weights).sum(axis=1, keepdims=True)
    return transitions * (prev_weights.T @ (next_weights / normalisers))


def _compute_incoming_messages(
    potentials: np.ndarray, offsets: np.ndarray, transitions: np.ndarray, stretch: int
) -> np.ndarray:
    """Compute the message into each position from all preceding positions in its chain.

    A scan starts at every ``stretch``-th position as if the chain began there, and one matrix product advances all
    scans. Each continues into the next segment and corrects it until its message converges to the stored one. Every
    message is then consistent with its predecessor. With positive transitions the influence of the initial message
    decays quickly, so the number of steps does not grow with chain length.
    """
    incoming = np.ones_like(potentials) / len(transitions)
    ones = np.ones_like(transitions)
    has_next = np.ones(len(potentials), bool)
    has_next[offsets[offsets > 0] - 1] = False
    tolerance = _TOLERANCE_EPS_FACTOR * np.finfo(potentials.dtype).eps

    positions = np.flatnonzero(
        (ragged.local_indices(offsets) % stretch == 0) & has_next
    )
    messages = incoming.take(positions, axis=0)
    steps = 0
    while len(positions):
        messages = (messages * potentials.take(positions, axis=0)).dot(transitions)
        messages /= messages.dot(ones)
        positions, steps = positions + 1, steps + 1
        is_active = has_next[positions]
        if steps >= stretch:
            is_active &= (
                np.abs(messages - incoming.take(positions, axis=0))
                > tolerance * messages
            ).any(axis=1)
        incoming[positions] = messages
        positions = positions[is_active]
        messages = messages.compress(is_active, axis=0)
    return incoming


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / (matrix @ np.ones((matrix.shape[1], 1), matrix.dtype))
