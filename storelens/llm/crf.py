"""Batched forward-backward inference for a linear-chain conditional random field.

Throughout, ``word_ids`` holds a column index into ``potentials`` for each position, ``offsets``
splits the positions into chains, and ``transitions[a, b]`` is the score of label ``b`` following
label ``a``.
"""

from __future__ import annotations

import numpy as np

from storelens.llm import arrays

# Floor on log potentials, in nats relative to the best label, to prevent float32 underflow.
_MIN_LOG_POTENTIAL = -25.0
# A message has converged if every entry's relative change is below this rounding error threshold.
_CONVERGENCE_TOLERANCE = 1e-5

_Columns = np.ndarray | slice


def scores_to_potentials(scores: np.ndarray) -> np.ndarray:
    """Convert scores of shape (labels, words) to positive potentials, with 1 for the best label."""
    return np.exp(
        np.maximum(scores - scores.max(0), _MIN_LOG_POTENTIAL), dtype=np.float32
    )


def _normalize_messages(messages: np.ndarray) -> np.ndarray:
    return messages / messages.sum(0)


class _Trellis:
    """Forward and backward messages for all chains, one column per position in time-major order."""

    def __init__(
        self,
        potentials: np.ndarray,
        word_ids: np.ndarray,
        offsets: np.ndarray,
        transitions: np.ndarray,
    ) -> None:
        positions, step_offsets = arrays.time_major_order(offsets)
        self._column_of = np.empty_like(positions)
        self._column_of[positions] = np.arange(len(positions))
        self._factors = scores_to_potentials(transitions.ravel()).reshape(
            transitions.shape
        )
        self._local = potentials.take(word_ids[positions], axis=1)
        self._moves = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for prev_start, start, end in zip(
                step_offsets, step_offsets[1:], step_offsets[2:]
            )
        ]
        self._forward, self._backward = self._local.copy(), np.ones_like(self._local)
        for prev_cols, next_cols in self._moves:
            self._forward[:, next_cols] = self._sent_forward(prev_cols, next_cols)
        for prev_cols, next_cols in reversed(self._moves):
            self._backward[:, prev_cols] = self._sent_back(next_cols, prev_cols)

    def _sent_forward(self, source: _Columns, target: _Columns) -> np.ndarray:
        return _normalize_messages(
            self._factors.T @ self._forward[:, source] * self._local[:, target]
        )

    def _sent_back(self, source: _Columns, _: _Columns) -> np.ndarray:
        return _normalize_messages(
            self._factors @ (self._local[:, source] * self._backward[:, source])
        )

    def join(self, chunk_offsets: np.ndarray, offsets: np.ndarray) -> None:
        """Merge the chunks that meet at ``chunk_offsets`` into the chains defined by ``offsets``.

        Messages propagate in both directions from each chunk boundary until they converge.
        """
        is_interior = np.ones(offsets[-1] + 1, bool)
        is_interior[offsets] = False
        passes = [
            (self._forward, self._sent_forward, 1),
            (self._backward, self._sent_back, -1),
        ]
        for messages, message_fn, step in passes:
            frontier = chunk_offsets
            while len(frontier := frontier[is_interior[frontier]]):
                source, target = (
                    self._column_of[frontier - 1],
                    self._column_of[frontier],
                )[::step]
                old = _normalize_messages(messages[:, target])
                new = message_fn(source, target)
                messages[:, target] = new
                frontier = (
                    frontier[(np.abs(new - old) > _CONVERGENCE_TOLERANCE * new).any(0)]
                    + step
                )

    def probabilities(self) -> np.ndarray:
        """Return the marginal probability of each label at each position, in input order."""
        return _normalize_messages(self._forward * self._backward).take(
            self._column_of, axis=1
        )

    def transition_counts(self) -> np.ndarray:
        """Return the expected count of each label-to-label transition."""
        pair_weights = np.zeros_like(self._factors)
        for prev_cols, next_cols in self._moves:
            alpha = self._forward[:, prev_cols]
            weighted_beta = self._local[:, next_cols] * self._backward[:, next_cols]
            pair_weights += (
                alpha
                / (alpha * (self._factors @ weighted_beta)).sum(0)
                @ weighted_beta.T
            )
        return pair_weights * self._factors


def forward_backward(
    potentials: np.ndarray,
    word_ids: np.ndarray,
    offsets: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the label marginals at each position and the expected count of each transition.

    This takes one array operation per position in the longest chain, so chains should be short.
    """
    trellis = _Trellis(potentials, word_ids, offsets, transitions)
    return trellis.probabilities(), trellis.transition_counts()


def label_probabilities(
    potentials: np.ndarray,
    word_ids: np.ndarray,
    offsets: np.ndarray,
    transitions: np.ndarray,
    chunk_size: int = 128,
) -> np.ndarray:
    """Return the same marginals as :func:`forward_backward`, for chains of any length.

    Chunks of ``chunk_size`` positions are processed as one batch and then merged. The chunk size
    does not affect the result.
    """
    chunk_offsets = arrays.chunk_offsets(offsets, chunk_size)
    trellis = _Trellis(potentials, word_ids, chunk_offsets, transitions)
    trellis.join(chunk_offsets, offsets)
    return trellis.probabilities()
