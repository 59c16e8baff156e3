"""A generalised suffix automaton over the word sequences of benchmark items.

See Blumer et al., "The Smallest Automaton Recognizing the Subwords of a Text" (1985). A state
represents the substrings that share the same end positions in the items, and its suffix link points
to the state of their next shorter suffixes. There are at most two states and three transitions per
item word.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from typing import NamedTuple


class BenchmarkItem(NamedTuple):
    """A benchmark item as word IDs. Matching ``window`` consecutive words is contamination."""

    item_id: str
    words: Sequence[int]
    window: int


class _Builder:
    """Builds the automaton online, one word at a time."""

    def __init__(self) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.links = array("i", [-1])
        self.lengths = array("i", [0])

    def _add_state(self, length: int, link: int, transitions: dict[int, int]) -> int:
        self.moves.append(transitions)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.moves) - 1

    def _exact_target(self, state: int, word: int) -> int:
        """Return the target state exactly one word longer than ``state``, cloning if needed."""
        target = self.moves[state][word]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self._add_state(length, self.links[target], dict(self.moves[target]))
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.links[state]
        return clone

    def _extend(self, state: int, word: int) -> int:
        if word in self.moves[state]:
            return self._exact_target(state, word)
        new_state = self._add_state(self.lengths[state] + 1, 0, {})
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._exact_target(state, word)
        return new_state

    def add(self, words: Sequence[int]) -> None:
        """Index all substrings of one item."""
        state = 0
        for word in words:
            state = self._extend(state, word)


class SuffixAutomaton:
    """Matches any substring of the benchmark items and indexes their sliding windows."""

    def __init__(self, items: Sequence[BenchmarkItem]) -> None:
        builder = _Builder()
        for item in items:
            builder.add(item.words)
        self._links = builder.links
        self._lengths = builder.lengths
        self._first_move = array("i", [0])
        self._words = array("i")
        self._targets = array("i")
        for transitions in builder.moves:
            words = sorted(transitions)
            self._words.extend(words)
            self._targets.extend(transitions[word] for word in words)
            self._first_move.append(len(self._words))

        # Key each window by its state and length, packed into one integer.
        window_entries = sorted(
            (state << 32 | item.window, item_idx)
            for item_idx, item in enumerate(items)
            for state in self._window_states(builder, item)
        )
        self._windows = array("q", (window_key for window_key, _ in window_entries))
        self._owners = array("i", (item_idx for _, item_idx in window_entries))
        self._item_ids = [item.item_id for item in items]
        # Map each state to the nearest state on its suffix link chain that has a window, or 0.
        self._nearest = array("i", [0]) * len(self._links)
        for window_key in self._windows:
            self._nearest[window_key >> 32] = window_key >> 32
        for state in sorted(range(1, len(self._links)), key=self._lengths.__getitem__):
            self._nearest[state] = (
                self._nearest[state] or self._nearest[self._links[state]]
            )

    @staticmethod
    def _window_states(builder: _Builder, item: BenchmarkItem) -> set[int]:
        states, state = set(), 0
        for n_words, word in enumerate(item.words, 1):
            state = builder.moves[state][word]
            while builder.lengths[builder.links[state]] >= item.window:
                state = builder.links[state]
            if n_words >= item.window:
                states.add(state)
        return states

    def _move(self, state: int, word: int) -> int:
        """Return the next state for ``word``, or 0 if there is no such transition."""
        end = self._first_move[state + 1]
        idx = bisect_left(self._words, word, self._first_move[state], end)
        return self._targets[idx] if idx < end and self._words[idx] == word else 0

    def scan(self, words: Sequence[int]) -> Iterator[tuple[int, int, int, int]]:
        """Scan the words, tracking the longest item substring that ends at each position.

        Yields ``(end, match_length, state, window)`` for each occurrence of a window: its exclusive
        end offset, the longest match length, and the arguments for :meth:`owners`.
        """
        state = match_length = 0
        for end, word in enumerate(words, 1):
            while not (target := self._move(state, word)) and state:
                state = self._links[state]
                match_length = self._lengths[state]
            state, match_length = (target, match_length + 1) if target else (0, 0)
            window_state = self._nearest[state]
            while window_state:
                for window in self._window_lengths(window_state, match_length):
                    yield end, match_length, window_state, window
                window_state = self._nearest[self._links[window_state]]

    def _window_lengths(self, state: int, max_length: int) -> Iterator[int]:
        idx = bisect_left(self._windows, state << 32)
        end = bisect_right(self._windows, state << 32 | max_length, idx)
        while idx < end:
            yield self._windows[idx] - (state << 32)
            idx = bisect_right(self._windows, self._windows[idx], idx, end)

    def owners(self, state: int, window: int) -> list[str]:
        """Return the IDs of the items that have a window with this state and length."""
        key = state << 32 | window
        key_range = slice(
            bisect_left(self._windows, key), bisect_right(self._windows, key)
        )
        return [self._item_ids[item_idx] for item_idx in self._owners[key_range]]
