"""Batch word tokenization with constant-time substring hashing."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa

from storelens.llm.arrays import to_code_points, find_true_runs

# Odd 64-bit multipliers: the polynomial hash base, and one that mixes low bits into high bits.
_HASH_BASE = 0xD1342543DE82EF95
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_to_buckets(hashes: np.ndarray, bits: int, salt: int = 0) -> np.ndarray:
    """Map hashes to ``2**bits`` buckets. Different salts give unrelated bucket assignments."""
    salted = hashes + np.uint64(salt << 32)
    salted *= _HASH_MULTIPLIER
    salted >>= np.uint64(64 - bits)
    return salted.view(np.int64)


class TokenizedBatch:
    """A batch of texts split into words: lowercased runs of Unicode letters and combining marks.

    Word ``i`` spans ``starts[i]:ends[i]`` in the concatenated code points. Text ``t`` begins at
    code point ``text_starts[t]`` and contains words ``bounds[t]:bounds[t + 1]``. Null texts have
    no words.
    """

    def __init__(self, texts: pa.Array) -> None:
        code_points, self.text_starts = to_code_points(
            [(text or "") + " " for text in texts.to_pylist()]
        )
        code_points = code_points.astype(np.intp)
        counts = np.bincount(code_points)
        lowercase_map = np.zeros(len(counts), np.uint64)
        is_letter = np.zeros(len(counts), bool)
        for code_point in np.flatnonzero(counts).tolist():
            category = unicodedata.category(chr(code_point))[0]
            if category in "LM":
                lowercase_map[code_point], is_letter[code_point] = (
                    ord(chr(code_point).lower()[0]),
                    category == "L",
                )
        letters = lowercase_map[code_points]
        self.starts, self.ends = find_true_runs(letters != 0)
        if not is_letter[code_points[self.starts]].all():
            has_letter = np.logical_or.reduceat(is_letter[code_points], self.starts)
            self.starts, self.ends = self.starts[has_letter], self.ends[has_letter]
        self.bounds = np.searchsorted(self.starts, self.text_starts)

        powers = np.full(len(letters), _HASH_BASE, np.uint64)
        np.cumprod(powers, out=powers)
        letters *= powers
        self._prefixes = np.zeros(len(letters) + 1, np.uint64)
        np.cumsum(letters, out=self._prefixes[1:])
        powers *= np.uint64(pow(_HASH_BASE, -len(letters), 1 << 64))
        self._inverse_powers = powers[::-1]

    def __len__(self) -> int:
        return len(self.starts)

    def hash_of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a position-independent hash of the letters in each code point range."""
        return (self._prefixes[ends] - self._prefixes[starts]) * self._inverse_powers[
            starts
        ]

    def hashes(self) -> np.ndarray:
        """Return the hash of each full word."""
        return self.hash_of(self.starts, self.ends)
