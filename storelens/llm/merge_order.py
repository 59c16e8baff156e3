"""Determine which pieces can be adjacent in the output of a byte-pair encoding (BPE) model.

BPE repeatedly merges the adjacent pair that forms the best-ranked piece, leftmost first. A piece
sequence is the canonical encoding of its text if and only if every adjacent pair in it is canonical
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The merge order can therefore be
expressed as arc scores in a lattice.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd

_NO_MERGE_RANK = np.iinfo(np.int32).max

# Packs two ids into one key. Unlike a power of two, it distributes keys well in a hash table.
_PAIR_KEY_MULTIPLIER = np.int64(2_654_435_761)


def _merge_steps(
    piece: str, rank_by_piece: Mapping[str, int]
) -> Iterator[tuple[str, str, int]]:
    """Yield (first symbol, last symbol, next merge rank) at each step of applying BPE to ``piece``."""
    symbols, rank = list(piece), 0
    while rank != _NO_MERGE_RANK:
        ranks = [
            rank_by_piece.get(left + right, _NO_MERGE_RANK)
            for left, right in zip(symbols, symbols[1:])
        ]
        rank = min(ranks, default=_NO_MERGE_RANK)
        yield symbols[0], symbols[-1], rank
        if rank != _NO_MERGE_RANK:
            merge_index = ranks.index(rank)
            symbols[merge_index] += symbols.pop(merge_index + 1)


class MergeOrder:
    """The BPE merge sequence of each piece. ``ranks`` is indexed by id; lower ranks merge first."""

    def __init__(self, pieces: Mapping[str, int], ranks: Sequence[int]) -> None:
        rank_by_piece = {
            piece: int(ranks[piece_id]) for piece, piece_id in pieces.items()
        }
        # One row per (id, step). The last id is a sentinel for symbols that are never merged.
        self._inert = len(ranks)
        self._steps = max(map(len, pieces))
        step_table = np.full(
            ((self._inert + 1) * self._steps, 3),
            [self._inert, self._inert, _NO_MERGE_RANK],
        )
        self._is_built = np.ones(self._inert + 1, bool)
        rank_by_pair = {}
        for piece, piece_id in pieces.items():
            steps = [
                (pieces.get(first, self._inert), pieces.get(last, self._inert), rank)
                for first, last, rank in _merge_steps(piece, rank_by_piece)
            ]
            step_table[piece_id * self._steps :][: len(steps)] = steps
            self._is_built[piece_id] = steps[-1][0] == piece_id
            for split in range(1, len(piece)):
                if piece[:split] in pieces and piece[split:] in pieces:
                    rank_by_pair[
                        pieces[piece[:split]] * _PAIR_KEY_MULTIPLIER
                        + pieces[piece[split:]]
                    ] = rank_by_piece[piece]
        self._first, self._last, self._next_rank = np.ascontiguousarray(
            step_table.T, np.int32
        )
        self._joins = pd.Index(np.fromiter(rank_by_pair, np.int64))
        self._join_ranks = np.array([*rank_by_pair.values(), _NO_MERGE_RANK])

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE encodes each id pair's concatenated text as exactly those two pieces."""
        pair_indices, unique_pairs = pd.factorize(
            left * _PAIR_KEY_MULTIPLIER + right, size_hint=1 << 15
        )
        left, right = np.minimum(
            np.divmod(unique_pairs, _PAIR_KEY_MULTIPLIER), self._inert
        )
        allowed = self._is_built[left] & self._is_built[right]
        active_pairs = np.arange(len(unique_pairs))
        left = left * self._steps
        right = right * self._steps
        while len(active_pairs):
            left_rank = self._next_rank[left]
            right_rank = self._next_rank[right]
            boundary_keys = self._last[left] * _PAIR_KEY_MULTIPLIER + self._first[right]
            boundary_rank = self._join_ranks[self._joins.get_indexer(boundary_keys)]
            crosses_boundary = (boundary_rank < left_rank) & (
                boundary_rank <= right_rank
            )
            allowed[active_pairs[crosses_boundary]] = False
            still_active = ~crosses_boundary & (
                np.minimum(left_rank, right_rank) < _NO_MERGE_RANK
            )
            left = left + (left_rank <= right_rank)
            right = right + (left_rank > right_rank)
            active_pairs = active_pairs[still_active]
            left = left[still_active]
            right = right[still_active]
        return allowed[pair_indices]
