"""Text spans and redaction. Offsets are zero-based code point indices with exclusive ends."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.batches import named

FINDINGS_SCHEMA = (
    "struct<spans: array<struct<kind: string, start: bigint, end: bigint, score: double>>,"
    " redacted: string>"
)

_SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "score": "double"}
)
_FINDINGS_ARROW_TYPE = pa.struct(
    {"spans": pa.list_(_SPAN_ARROW_TYPE), "redacted": pa.string()}
)


class Span(NamedTuple):
    """A detected text span with its kind and a confidence score from 0 to 1."""

    kind: str
    start: int
    end: int
    score: float


def find_matching_rows(texts: pa.Array, pattern: str) -> list[int]:
    """Return the indices of texts containing a match. RE2 prefilters much faster than Python."""
    return pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist()


def to_code_point_offsets(text: str, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert UTF-8 byte offsets to code point offsets."""
    if text.isascii():
        return byte_offsets
    continuation_offsets = np.flatnonzero(
        np.frombuffer(text.encode(), np.uint8) & 0xC0 == 0x80
    )
    return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)


def replace_spans(text: str, replacements: Iterable[tuple[int, int, str]]) -> str:
    """Apply ``(start, end, placeholder)`` replacements, which must be sorted by start.

    Overlapping spans are merged and use the first span's placeholder.
    """
    parts, cursor = [], 0
    for start, end, placeholder in replacements:
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def merge_spans(confirmed: Sequence[Span], candidates: Iterable[Span]) -> list[Span]:
    """Return the confirmed spans plus candidates not contained in another span, sorted by start.

    Spans with the same start keep their input order.
    """

    def iter_uncovered_candidates() -> Iterator[Span]:
        tagged = [(span, False) for span in confirmed] + [
            (span, True) for span in candidates
        ]
        max_end = 0
        for span, is_candidate in sorted(
            tagged, key=lambda pair: (pair[0].start, -pair[0].end)
        ):
            if is_candidate and span.end > max_end:
                yield span
            max_end = max(max_end, span.end)

    return sorted(
        [*confirmed, *iter_uncovered_candidates()], key=lambda span: span.start
    )


def build_findings_array(
    n_texts: int, findings: Iterable[tuple[int, str, list[Span]]]
) -> pa.Array:
    """Build one ``FINDINGS_SCHEMA`` value per text from the scanned ``(row, text, spans)`` tuples.

    ``redacted`` is the text with each span replaced by ``[KIND]``, or null if it has no spans.
    """
    values = [([], None)] * n_texts
    for row, text, spans in findings:
        if spans:
            replacements = (
                (span.start, span.end, f"[{span.kind.upper()}]") for span in spans
            )
            values[row] = (spans, replace_spans(text, replacements))
    return pa.array(values, _FINDINGS_ARROW_TYPE)


def apply_redaction(df: DataFrame, text_col: str, findings_col: str) -> DataFrame:
    """Replace each text with its ``redacted`` version, if any, and drop the findings column."""
    text = F.coalesce(named(findings_col)["redacted"], named(text_col))
    return df.withColumn(text_col, text).drop(findings_col)
