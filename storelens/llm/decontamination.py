"""Detect and remove benchmark contamination in training data.

Normalised benchmark items are indexed in a generalised suffix automaton that each task uses to scan
its documents, so the corpus is never shuffled. Words are runs of ASCII letters, digits and
non-ASCII characters, with A-Z lower-cased, so matching ignores case, spacing and punctuation.
"""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm import arrays
from storelens.llm.batches import (
    KeepColumns,
    annotate,
    named,
    slice_batches,
    as_valid_utf8,
    unique_column_name,
)
from storelens.llm.spans import apply_redaction, replace_spans, to_code_point_offsets
from storelens.llm.suffix_automaton import BenchmarkItem, SuffixAutomaton
from storelens.workspace import materialize, release

OVERLAP_SCHEMA = (
    "struct<n_words: bigint, n_hit: bigint, longest_match: bigint, items: array<string>,"
    " spans: array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>,"
    " redacted: string>"
)

# Placeholder for a redacted span. It counts as a word, so adjacent text can't merge into a new leak.
ELLIPSIS = "…"

_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()
_SPAN_TYPE = pa.struct(
    dict.fromkeys(["first_word", "end_word", "start", "end"], pa.int64())
)


@dataclass(frozen=True)
class LeakLimits:
    """Leak detection thresholds and per-task memory limits.

    A match is a leak if it has at least ``min_words`` words or covers at least ``min_coverage`` of
    an item's words.

    Each automaton indexes ``block_bytes`` of item text and uses about ten times that in memory.
    Tasks load ``blocks_per_pass`` automata at once, so larger benchmarks need several corpus passes.
    """

    min_words: int = 10
    min_coverage: float = 1.0
    block_bytes: int = 1 << 20
    blocks_per_pass: int = 8

    def window(self, n_words: int) -> int:
        """Return the minimum match length that counts as a leak for an item of ``n_words``."""
        return max(
            1, min(self.min_words, n_words, math.ceil(self.min_coverage * n_words))
        )


class _BenchmarkBlock:
    """Suffix automaton and vocabulary for a size-limited subset of the benchmark."""

    def __init__(self, texts: list[tuple[str, bytes]], limits: LeakLimits) -> None:
        word_to_id: dict[bytes, int] = {}
        items, bigrams = [], set()
        for item_id, text in texts:
            words = text.translate(_NORMALIZATION_TABLE).split()
            if word_ids := [
                word_to_id.setdefault(word, len(word_to_id)) for word in words
            ]:
                items.append(
                    BenchmarkItem(item_id, word_ids, limits.window(len(word_ids)))
                )
                bigrams.update(
                    left << 32 | right for left, right in zip(word_ids, word_ids[1:])
                )
        self.automaton = SuffixAutomaton(items)
        self._vocabulary = pa.array(list(word_to_id), pa.large_binary())
        self._pairs = pd.Index(np.fromiter(bigrams, np.int64))
        self._shortest_window = min((item.window for item in items), default=1)

    def number(self, words: pa.Array) -> np.ndarray:
        """Encode words as vocabulary ids, using -1 for out-of-vocabulary words."""
        return (
            pc.index_in(words, self._vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )

    def stretches(
        self, word_ids: np.ndarray, row_offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return the candidate word ranges to scan with the automaton.

        A match cannot span a bigram that appears in no item. Splitting at those bigrams leaves
        most clean text in segments shorter than the minimum window, which can be skipped.
        """
        in_vocab = word_ids >= 0
        right = np.flatnonzero(in_vocab[:-1] & in_vocab[1:]) + 1
        can_extend = np.zeros(len(word_ids) + 1, bool)
        can_extend[right] = (
            self._pairs.get_indexer(word_ids[right - 1] << 32 | word_ids[right]) >= 0
        )
        can_extend[row_offsets] = False
        splits = np.flatnonzero(~can_extend)
        candidates = np.flatnonzero(
            (np.diff(splits) >= self._shortest_window) & in_vocab[splits[:-1]]
        )
        return zip(splits[candidates].tolist(), splits[candidates + 1].tolist())


@dataclass
class _Leaks:
    """Leaks found in one document: word index ranges, item ids and the longest match length."""

    ranges: list[tuple[int, int]] = field(default_factory=list)
    items: set[str] = field(default_factory=set)
    longest: int = 0

    def merged(self) -> np.ndarray:
        """Merge adjacent or overlapping ranges and return one range per row."""
        merged_ranges: list[list[int]] = []
        for start, end in sorted(self.ranges):
            if merged_ranges and start <= merged_ranges[-1][1]:
                merged_ranges[-1][1] = max(merged_ranges[-1][1], end)
            else:
                merged_ranges.append([start, end])
        return np.array(merged_ranges)


def _load_previous_leaks(earlier: pa.Array) -> defaultdict[int, _Leaks]:
    leaks = defaultdict(_Leaks)
    for row in pc.indices_nonzero(pc.struct_field(earlier, "n_hit")).to_pylist():
        overlap = earlier[row].as_py()
        ranges = [(span["first_word"], span["end_word"]) for span in overlap["spans"]]
        leaks[row] = _Leaks(ranges, set(overlap["items"]), overlap["longest_match"])
    return leaks


def _add_leaks(
    leaks: defaultdict[int, _Leaks],
    block: _BenchmarkBlock,
    word_ids: np.ndarray,
    row_offsets: np.ndarray,
) -> None:
    matched_windows = set()
    for start, stop in block.stretches(word_ids, row_offsets):
        row = int(row_offsets.searchsorted(start, "right")) - 1
        offset = start - int(row_offsets[row])
        for end, match_length, state, window in block.automaton.scan(
            word_ids[start:stop].tolist()
        ):
            leaks[row].ranges.append((offset + end - window, offset + end))
            leaks[row].longest = max(leaks[row].longest, match_length)
            matched_windows.add((row, state, window))
    for row, state, window in matched_windows:
        leaks[row].items.update(block.automaton.owners(state, window))


def _compute_overlap(
    blocks: list[_BenchmarkBlock], texts: pa.Array, earlier: pa.Array
) -> pa.Array:
    """Return an ``OVERLAP_SCHEMA`` struct per text, merging new matches with earlier passes."""
    data, text_starts = arrays.translate_bytes(texts, _NORMALIZATION_TABLE)
    in_word = data != _SPACE
    starts, ends = arrays.find_true_runs(in_word)
    row_offsets = np.searchsorted(starts, text_starts)
    words = arrays.binary_array(data[in_word], arrays.lengths_to_offsets(ends - starts))
    leaks = _load_previous_leaks(earlier)
    for block in blocks:
        _add_leaks(leaks, block, block.number(words), row_offsets)

    n_hit, longest_match = np.zeros((2, len(texts)), np.int64)
    items = [[]] * len(texts)
    spans = [[]] * len(texts)
    redacted = [None] * len(texts)
    for row, row_leaks in leaks.items():
        text, (first, end) = texts[row].as_py(), row_leaks.merged().T
        byte_offsets = np.array(
            [starts[row_offsets[row] + first], ends[row_offsets[row] + end - 1]]
        )
        char_offsets = to_code_point_offsets(
            text, byte_offsets - text_starts[row]
        ).tolist()
        n_hit[row], longest_match[row] = (end - first).sum(), row_leaks.longest
        items[row] = sorted(row_leaks.items)
        spans[row] = list(zip(first.tolist(), end.tolist(), *char_offsets))
        redacted[row] = replace_spans(
            text, ((*span, ELLIPSIS) for span in zip(*char_offsets))
        )
    return arrays.struct_array(
        n_words=np.diff(row_offsets),
        n_hit=n_hit,
        longest_match=longest_match,
        items=pa.array(items, pa.list_(pa.string())),
        spans=pa.array(spans, pa.list_(_SPAN_TYPE)),
        redacted=pa.array(redacted, pa.string()),
    )


def _build_benchmark_blocks(
    benchmark: DataFrame, limits: LeakLimits
) -> Iterator[_BenchmarkBlock]:
    """Build the benchmark automata on executors and stream them to the driver one at a time.

    Each block holds at most ``block_bytes`` of text plus one item.
    """

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def serialize_block() -> pa.RecordBatch:
            return pa.record_batch(
                {"block": [cloudpickle.dumps(_BenchmarkBlock(buffer, limits))]}
            )

        buffer, buffer_bytes = [], 0
        for batch in slice_batches(batches):
            for text, item_id in zip(*batch.to_pydict().values()):
                buffer.append((item_id, text))
                buffer_bytes += len(text)
                if buffer_bytes >= limits.block_bytes:
                    yield serialize_block()
                    buffer, buffer_bytes = [], 0
        if buffer:
            yield serialize_block()

    items_df = benchmark.select(
        as_valid_utf8("text").cast("binary").alias("text"),
        F.coalesce(as_valid_utf8("item_id"), F.lit("")).alias("item_id"),
    ).where(F.length("text") > 0)
    total_bytes = items_df.agg(F.sum(F.length("text"))).first()[0] or 1
    repartitioned_df = items_df.repartition(math.ceil(total_bytes / limits.block_bytes))
    blocks_df = materialize(repartitioned_df.mapInArrow(build_blocks, "block binary"))
    for row in blocks_df.toLocalIterator():
        yield pickle.loads(row.block)
    release(blocks_df)


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: LeakLimits = LeakLimits(),
    *,
    text_col: str = "text",
    output_col: str = "overlap",
    keep: KeepColumns = None,
) -> DataFrame:
    """Add a struct column describing the overlap between each full text and the benchmark.

    ``benchmark`` must have ``item_id`` and ``text`` columns. The struct contains ``n_words``;
    ``n_hit``, the number of leaked words; ``longest_match``, the longest leaked match in words;
    ``items``, the sorted ids of the leaked items; ``spans``, the word and code point offsets of
    each leak; and ``redacted``, the text with leaks removed, or null if there are none.

    Null or empty texts have no words, and items with no words never match. A null item id is
    treated as the empty string, and rows that share an item id count as one item.
    """
    overlap_col = unique_column_name(docs, "found")
    keep_cols = list(docs.columns if keep is None else keep)
    passthrough_cols = list(dict.fromkeys([*keep_cols, text_col]))
    inputs = [as_valid_utf8(text_col), named(overlap_col)]
    df = docs.withColumn(overlap_col, F.lit(None).cast(OVERLAP_SCHEMA))
    materialized_dfs = []
    blocks = _build_benchmark_blocks(benchmark, limits)
    pass_blocks = list(islice(blocks, limits.blocks_per_pass))
    for next_block in blocks:
        overlap_df = annotate(
            df,
            inputs,
            partial(_compute_overlap, pass_blocks),
            overlap_col,
            OVERLAP_SCHEMA,
            passthrough_cols,
        )
        df = materialize(overlap_df)
        release(*materialized_dfs)
        pass_blocks = [next_block, *islice(blocks, limits.blocks_per_pass - 1)]
        materialized_dfs = [df]
    return annotate(
        df,
        inputs,
        partial(_compute_overlap, pass_blocks),
        output_col,
        OVERLAP_SCHEMA,
        keep_cols,
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: LeakLimits = LeakLimits(),
    *,
    max_share: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Redact leaked spans and drop documents whose fraction of leaked words exceeds ``max_share``.

    Uncontaminated rows (including those with null or empty text) and all other columns are unchanged.
    """
    overlap_col = unique_column_name(docs, "overlap")
    overlap_df = find_benchmark_overlap(
        docs, benchmark, limits, text_col=text_col, output_col=overlap_col
    )
    within_limit = (
        named(overlap_col)["n_hit"] <= max_share * named(overlap_col)["n_words"]
    )
    return apply_redaction(overlap_df.where(within_limit), text_col, overlap_col)
