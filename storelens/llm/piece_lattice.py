"""Tokenization lattice and n-best path search for a SentencePiece vocabulary.

A forward Viterbi pass computes the best prefix score at every position. A backward A-star search
uses these scores as an exact heuristic, so it finds complete paths in descending score order
(Nagata, 1994).
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from storelens.llm import arrays
from storelens.llm.merge_order import MergeOrder

# Fixed-point score resolution in nats. Integer scores keep sums and ties exact.
SCORE_UNIT = 2.0**-16

NO_ALTERNATIVE = 1 << 30

_START_NODE = 0
_CODE_POINT_BITS = 21
_PAIR_SLOTS = 1 << 20


def _hash_adjacent_pairs(code_points: np.ndarray) -> np.ndarray:
    return (code_points[:-1] * np.uint32(40503) + code_points[1:]) & np.uint32(
        _PAIR_SLOTS - 1
    )


class PieceVocabulary:
    """A tokenizer vocabulary, indexed in a trie for matching.

    ``surfaces`` holds the decoded bytes for each id, and ``scores`` holds their log-probabilities.
    ``pieces`` maps each matchable string to its id. ``byte_ids`` holds the ids of the 256 byte
    fallback tokens used to encode out-of-vocabulary characters.

    A path's score is the sum of its piece scores. If BPE ``merges`` are given, only adjacent pieces
    that violate the merge order are penalised, so the canonical encoding is the only path scoring 0.
    """

    def __init__(
        self,
        surfaces: Sequence[bytes],
        scores: Sequence[float],
        pieces: Mapping[str, int],
        byte_ids: Sequence[int],
        merges: MergeOrder | None = None,
    ) -> None:
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.byte_ids = list(byte_ids)
        quantized_scores = np.rint(np.divide(scores, SCORE_UNIT)).astype(np.int64)
        # Two sentinel ids follow the vocabulary: one for byte fallback, one for path start and end.
        self.in_bytes = len(surfaces)
        self.boundary = len(surfaces) + 1
        self._scores = np.array(
            [*quantized_scores, 2 * quantized_scores.min(), 0], np.int32
        )
        self._merges = merges

        edges: dict[int, int] = {}
        piece_id_by_node = {}
        self._joined = np.zeros(_PAIR_SLOTS, bool)
        for piece, piece_id in pieces.items():
            node = -1
            for character in piece:
                node = edges.setdefault(
                    node << _CODE_POINT_BITS | ord(character), len(edges)
                )
            piece_id_by_node[node] = piece_id
        self._trie = pd.Index(np.fromiter(edges, np.int64))
        self._piece_at = np.array(
            [piece_id_by_node.get(node, -1) for node in range(len(edges) + 1)]
        )
        code_points, offsets = arrays.to_code_points(list(pieces))
        self._joined[
            np.delete(_hash_adjacent_pairs(code_points), offsets[1:-1] - 1)
        ] = True

    def cuts(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return split points shared by every path: text boundaries and positions no piece spans."""
        is_split_point = np.ones(len(code_points) + 1, bool)
        is_split_point[1:-1] = ~self._joined.take(_hash_adjacent_pairs(code_points))
        is_split_point[offsets] = True
        return np.flatnonzero(is_split_point)

    def matches(self, code_points: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Return a two-row array of match end positions and piece ids for each length, from 1 up."""
        has_next_char = np.ones(len(code_points), bool)
        has_next_char[offsets[1:] - 1] = False
        positions = np.arange(len(code_points))
        nodes = np.full(len(code_points), -1)
        matches_by_length = []
        while len(positions):
            nodes = self._trie.get_indexer(
                nodes << _CODE_POINT_BITS | code_points[positions]
            )
            piece_ids = self._piece_at[nodes]
            if not matches_by_length:
                piece_ids[piece_ids < 0] = self.in_bytes
            matched = np.flatnonzero(piece_ids >= 0)
            matches_by_length.append(np.array([positions[matched], piece_ids[matched]]))
            active = np.flatnonzero((nodes >= 0) & has_next_char[positions])
            positions = positions[active] + 1
            nodes = nodes[active]
        return matches_by_length

    def arc_scores(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the score of each arc from piece ``left[i]`` to piece ``right[i]``."""
        if self._merges is None:
            return self._scores[right]
        return (self._scores[left] + self._scores[right]) * ~self._merges.allows(
            left, right
        )

    def spelled(self, code_point: int) -> list[int]:
        """Return the byte fallback ids for a character's UTF-8 encoding."""
        return [self.byte_ids[byte] for byte in chr(code_point).encode()]


class Lattice:
    """A lattice over a batch of independent text segments, with forward Viterbi scores.

    Node 0 is the start of all paths. It is followed by one node per matched piece, ordered by end
    position within its segment, and then one end node per segment. This lets a single vectorised
    operation score the nodes with the same end position across all segments. ``totals`` holds each
    segment's best score. Ties go to the path whose final pieces are shortest.
    """

    def __init__(
        self, vocabulary: PieceVocabulary, code_points: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._vocabulary = vocabulary
        self._points = code_points
        self._bounds = offsets
        layer_offsets = self._connect()
        target_pieces = np.repeat(self._pieces, np.diff(self._first_arc))
        self._arc_scores = vocabulary.arc_scores(
            self._pieces[self._sources], target_pieces
        )
        self._forward = np.zeros(len(self._pieces), np.int64)
        for start, end in zip(layer_offsets, layer_offsets[1:]):
            arcs = slice(self._first_arc[start], self._first_arc[end])
            path_scores = self._forward[self._sources[arcs]] + self._arc_scores[arcs]
            arc_offsets = self._first_arc[start:end] - arcs.start
            np.maximum.reduceat(path_scores, arc_offsets, out=self._forward[start:end])
        self._first_end = layer_offsets[-2]
        self.totals = self._forward[self._first_end :]

    def _connect(self) -> list[int]:
        """Build the nodes and their incoming arcs, and return the offsets of the node layers."""
        n_code_points = len(self._points)
        offsets = self._bounds
        matches_by_length = self._vocabulary.matches(self._points, offsets)
        end_counts = np.zeros(n_code_points, np.int64)
        for ends, _ in matches_by_length:
            end_counts[ends] += 1
        positions, step_offsets = arrays.time_major_order(offsets)
        node_offsets = 1 + arrays.lengths_to_offsets(end_counts[positions])
        first_node = np.empty(n_code_points, np.int64)
        first_node[positions] = node_offsets[:-1]
        first_end_node = node_offsets[-1]
        n_nodes = node_offsets[-1] + len(offsets) - 1

        # A position's predecessors are the nodes that end immediately before it, or the start node.
        first_predecessor = np.roll(first_node, 1)
        n_predecessors = np.roll(end_counts, 1)
        first_predecessor[offsets[:-1]], n_predecessors[offsets[:-1]] = _START_NODE, 1
        self._pieces = np.full(n_nodes, self._vocabulary.boundary, np.int32)
        self._places, first_source, n_sources = (
            np.zeros(n_nodes, np.int32) for _ in range(3)
        )
        first_source[first_end_node:] = first_node[offsets[1:] - 1]
        n_sources[first_end_node:] = end_counts[offsets[1:] - 1]
        self._places[first_end_node:] = offsets[1:] - 1
        for extra_length, (ends, piece_ids) in enumerate(matches_by_length):
            nodes = first_node[ends]
            starts = ends - extra_length
            first_node[ends] = nodes + 1
            self._pieces[nodes], self._places[nodes] = piece_ids, ends
            first_source[nodes], n_sources[nodes] = (
                first_predecessor[starts],
                n_predecessors[starts],
            )

        self._first_arc = arrays.lengths_to_offsets(n_sources)
        self._sources = arrays.ranges(first_source, n_sources)
        return [*node_offsets[step_offsets].tolist(), int(n_nodes)]

    def _backtrack(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the best-path nodes in text order and each segment's margin over its second-best path."""
        margins = np.full(len(self.totals), NO_ALTERNATIVE)
        node_by_position = np.zeros(len(self._points), np.int64)
        segments = np.arange(len(self.totals))
        nodes = self._first_end + segments
        while len(nodes):
            n_arcs = self._first_arc[nodes + 1] - self._first_arc[nodes]
            arcs = arrays.ranges(self._first_arc[nodes], n_arcs)
            arc_offsets = n_arcs.cumsum() - n_arcs
            path_scores = self._forward[self._sources[arcs]] + self._arc_scores[arcs]
            score_gaps = np.repeat(self._forward[nodes], n_arcs) - path_scores
            optimal_indices = np.flatnonzero(score_gaps == 0)
            selected_indices = optimal_indices[
                np.searchsorted(optimal_indices, arc_offsets)
            ]
            score_gaps[selected_indices] = margins[segments]
            margins[segments] = np.minimum.reduceat(score_gaps, arc_offsets)
            nodes = self._sources[arcs[selected_indices]]
            nodes, segments = (
                nodes[nodes != _START_NODE],
                segments[nodes != _START_NODE],
            )
            node_by_position[self._places[nodes]] = nodes
        return node_by_position[node_by_position != _START_NODE], margins

    def best_paths(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the best-path token ids, the segment offsets into them, and each segment's margin.

        The margin is the score gap between the best and second-best paths, or ``NO_ALTERNATIVE``.
        """
        nodes, margins = self._backtrack()
        piece_ids = self._pieces[nodes]
        ends = self._places[nodes]
        oov_indices = np.flatnonzero(piece_ids == self._vocabulary.in_bytes)
        fallback_ids = list(
            map(self._vocabulary.spelled, self._points[ends[oov_indices]].tolist())
        )
        token_counts = np.ones(len(piece_ids), np.int64)
        token_counts[oov_indices] = list(map(len, fallback_ids))
        token_ids = np.repeat(piece_ids, token_counts)
        offsets = arrays.lengths_to_offsets(token_counts)
        token_ids[arrays.ranges(offsets[oov_indices], token_counts[oov_indices])] = (
            list(itertools.chain(*fallback_ids))
        )
        return token_ids, offsets[np.searchsorted(ends, self._bounds)], margins

    def search(self, segments: Sequence[int]) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield all paths through a sequence of segments, best first, using backward A-star search.

        Each result is the path's score gap from the best path and its token ids per segment.
        """
        tables = self._forward, self._first_arc, self._sources, self._arc_scores
        forward, first_arc, sources, arc_scores = map(memoryview, tables)
        end_nodes = [self._first_end + segment for segment in segments]
        prefix_scores = list(
            itertools.accumulate(
                (forward[end_node] for end_node in end_nodes), initial=0
            )
        )
        # Prefer the hypothesis closest to the start so that ties do not make the search fan out.
        frontier = [(-prefix_scores[-1], len(end_nodes), _START_NODE, 0, 0, None)]
        counter = itertools.count(1)
        while frontier:
            _, segment_index, node, _, suffix_score, suffix = heapq.heappop(frontier)
            if node != _START_NODE:
                suffix = (segment_index, node, suffix)
            elif segment_index:
                segment_index, node = segment_index - 1, end_nodes[segment_index - 1]
            else:
                yield prefix_scores[-1] - suffix_score, self._ids_by_stretch(
                    suffix, len(end_nodes)
                )
                continue
            for arc in range(first_arc[node], first_arc[node + 1]):
                source = sources[arc]
                score = suffix_score + arc_scores[arc]
                estimate = prefix_scores[segment_index] + forward[source] + score
                heapq.heappush(
                    frontier,
                    (-estimate, segment_index, source, next(counter), score, suffix),
                )

    def _ids_by_stretch(self, path: tuple | None, n_segments: int) -> list[list[int]]:
        token_ids = [[] for _ in range(n_segments)]
        while path:
            segment_index, node, path = path
            if (piece_id := self._pieces.item(node)) == self._vocabulary.in_bytes:
                token_ids[segment_index] += self._vocabulary.spelled(
                    self._points[self._places[node]]
                )
            else:
                token_ids[segment_index].append(piece_id)
        return token_ids
