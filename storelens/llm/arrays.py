"""NumPy and Arrow helpers for ragged arrays: sequences concatenated into one flat array."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def lengths_to_sequence_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def chunk_offsets(offsets: np.ndarray, chunk_size: int) -> np.ndarray:
    """Return offsets that split each sequence into chunks of at most ``chunk_size`` elements."""
    n_chunks = -(-np.diff(offsets) // chunk_size)
    starts = np.repeat(offsets[:-1], n_chunks) + chunk_size * ranges(
        np.zeros_like(n_chunks), n_chunks
    )
    return np.append(starts, offsets[-1])


def sum_sequences(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each sequence along the last axis. An empty sequence sums to zero."""
    totals = np.zeros((*values.shape[:-1], len(offsets) - 1), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[..., non_empty] = np.add.reduceat(
        values, offsets[non_empty], axis=-1, dtype=dtype
    )
    return totals


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2].copy(), edges[1::2].copy()


def time_major_order(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the element indices in time-major order and the offsets of each time step.

    Step ``t`` holds element ``t`` of every sequence that has one, longest sequence first.
    """
    lengths = np.diff(offsets)
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    starts = offsets[np.argsort(-lengths, kind="stable")]
    return starts[ranges(np.zeros_like(n_active), n_active)] + lengths_to_sequence_ids(
        n_active
    ), lengths_to_offsets(n_active)


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the offsets of each text."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return code_points, lengths_to_offsets([len(text) for text in texts])


def translate_bytes(texts: pa.Array, table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of all texts mapped through ``table``, and the offsets of each text.

    A space is appended to each text so that words cannot span texts. Nulls are treated as empty.
    """
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    filled = texts.cast(pa.large_binary()).fill_null(empty)
    padded = pc.binary_join_element_wise(filled, empty, space)
    offsets = lengths_to_offsets(pc.binary_length(padded).to_numpy())
    data = padded.buffers()[2][: offsets[-1]].to_pybytes()
    return np.frombuffer(data.translate(table), np.uint8), offsets


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the sequences in an Arrow binary array without copying the data."""
    buffers = [None, pa.py_buffer(offsets * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.LargeListArray.from_arrays(offsets, values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
