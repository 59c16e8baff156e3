"""SentencePiece n-best encoding and decoding of full texts.

A text's lattice splits into independent segments wherever no piece spans two adjacent characters,
so a task runs the forward pass once per distinct segment. The n best paths can deviate from the
best path only in the n - 1 segments with the lowest deviation cost, so only those are searched.
"""

from __future__ import annotations

import os
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm import arrays
from storelens.llm.batches import KeepColumns, annotate, named, as_valid_utf8
from storelens.llm.merge_order import MergeOrder
from storelens.llm.piece_lattice import (
    NO_ALTERNATIVE,
    SCORE_UNIT,
    Lattice,
    PieceVocabulary,
)

DEFAULT_MODEL = "piece_bpe_32k.model"

ENCODING_SCHEMA = (
    "struct<ids: array<int>, score: double, alternatives: array<struct<score: double,"
    " edits: array<struct<start: int, removed: int, ids: array<int>>>>>, round_trip: boolean>"
)

_EDIT_TYPE = pa.struct(
    {"start": pa.int32(), "removed": pa.int32(), "ids": pa.list_(pa.int32())}
)
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
)
_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


def load_vocabulary(model_path: str | None = None) -> PieceVocabulary:
    """Load a SentencePiece model with byte fallback, by default from ``$TOKENIZER_DIR``.

    Unigram scores are used unchanged. A BPE model only has ranks, so its best path is the encoding
    produced by its merges. Alternative paths are ranked by the frequency, estimated with Zipf's
    law, of the pieces that differ from that encoding.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    surfaces, piece_to_id, byte_to_id = [], {}, {}
    for piece_id in range(len(model)):
        piece = model.id_to_piece(piece_id).replace("\N{LOWER ONE EIGHTH BLOCK}", " ")
        if model.is_byte(piece_id):
            surfaces.append(bytes.fromhex(piece[3:5]))
            byte_to_id[surfaces[-1][0]] = piece_id
        elif model.is_control(piece_id) or model.is_unknown(piece_id):
            surfaces.append(_REPLACEMENT_BYTES * model.is_unknown(piece_id))
        else:
            surfaces.append(piece.encode())
            piece_to_id[piece] = piece_id
    if len(byte_to_id) != 256:
        raise ValueError(f"{path} has no byte fallback, so it cannot spell every text")
    scores = np.array([model.get_score(piece_id) for piece_id in range(len(model))])
    merges = None
    if np.array_equal(scores, scores.round()):
        merges = MergeOrder(piece_to_id, -scores)
        frequencies = 1 / np.arange(1, len(model) + 1)
        scores = np.log(frequencies / frequencies.sum())
    return PieceVocabulary(
        surfaces, scores, piece_to_id, [*map(byte_to_id.get, range(256))], merges
    )


def _decode_to_bytes(vocabulary: PieceVocabulary, id_lists: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    surfaces = pa.concat_arrays(
        [vocabulary.surfaces, pa.array([_REPLACEMENT_BYTES], pa.large_binary())]
    )
    piece_bytes = surfaces.take(np.minimum(ids.astype(np.uint64), len(surfaces) - 1))
    _, byte_offsets, data = piece_bytes.buffers()
    row_offsets = arrays.lengths_to_offsets(
        pc.list_value_length(id_lists).fill_null(0).to_numpy()
    )
    decoded = arrays.binary_array(
        np.frombuffer(data, "u1"), np.frombuffer(byte_offsets, "i8")[row_offsets]
    )
    unprefixed = pc.binary_replace_slice(decoded, 0, 1, b"")
    return pc.if_else(pc.starts_with(decoded, " "), unprefixed, decoded)


def _lowest_cost_indices(costs: np.ndarray, count: int) -> list[int]:
    """Return the sorted indices of the ``count`` lowest costs, breaking ties by lowest index."""
    indices = np.flatnonzero(costs < NO_ALTERNATIVE)
    if len(indices) > count:
        indices = indices[
            np.argpartition(costs[indices] << 32 | indices, count)[:count]
        ]
    return sorted(indices.tolist())


def _encode(vocabulary: PieceVocabulary, n_best: int, texts: pa.Array) -> pa.Array:
    code_points, text_offsets = arrays.to_code_points(
        [" " + text if text else "" for text in texts.to_pylist()]
    )
    split_offsets = vocabulary.cuts(code_points, text_offsets)
    segments = arrays.binary_array(code_points, split_offsets).dictionary_encode()
    segment_ids = segments.indices.to_numpy().astype(np.intp)
    row_offsets = np.searchsorted(split_offsets, text_offsets)
    dict_offsets = arrays.lengths_to_offsets(
        pc.binary_length(segments.dictionary).to_numpy() // code_points.itemsize
    )
    dict_code_points = np.frombuffer(
        segments.dictionary.buffers()[2], code_points.dtype, dict_offsets[-1]
    )
    lattice = Lattice(vocabulary, dict_code_points, dict_offsets)

    best_ids, best_offsets, deviation_costs = lattice.best_paths()
    lengths = np.diff(best_offsets)[segment_ids]
    ids = best_ids[arrays.ranges(best_offsets[segment_ids], lengths)]
    id_offsets = arrays.lengths_to_offsets(lengths)
    scores = arrays.sum_sequences(lattice.totals[segment_ids], row_offsets, np.int64)
    deviation_costs = deviation_costs[segment_ids]

    def find_alternatives(row_start: int, row_end: int, best_score: int) -> list[tuple]:
        indices = [
            row_start + i
            for i in _lowest_cost_indices(
                deviation_costs[row_start:row_end], n_best - 1
            )
        ]
        (_, best_path), *other_paths = islice(
            lattice.search(segment_ids[indices].tolist()), n_best
        )
        starts, results = id_offsets[indices].tolist(), []
        for cost, path in other_paths:
            edits = [
                (start - id_offsets.item(row_start), len(old_ids), new_ids)
                for start, old_ids, new_ids in zip(starts, best_path, path)
                if new_ids != old_ids
            ]
            results.append(((best_score - cost) * SCORE_UNIT, edits))
        return results

    id_lists = arrays.list_array(ids, id_offsets[row_offsets])
    alternatives = map(
        find_alternatives,
        row_offsets[:-1].tolist(),
        row_offsets[1:].tolist(),
        scores.tolist(),
    )
    original_bytes = texts.cast(pa.large_binary()).fill_null(b"")
    return arrays.struct_array(
        ids=id_lists,
        score=scores * SCORE_UNIT,
        alternatives=pa.array(alternatives, _ALTERNATIVES_TYPE, size=len(texts)),
        round_trip=pc.equal(_decode_to_bytes(vocabulary, id_lists), original_bytes),
    )


def encode_pieces(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    n_best: int = 4,
    *,
    text_col: str = "text",
    output_col: str = "pieces",
    keep: KeepColumns = None,
) -> DataFrame:
    """Add each full text's best segmentation (``ids`` and ``score``) and its n-best alternatives.

    ``alternatives`` holds up to ``n_best - 1`` more paths ordered by score, each stored as edits to
    the best path; expand them with :func:`apply_edits`. ``round_trip`` is true if the ids decode to
    the original text. Texts are not normalized, apart from adding SentencePiece's leading space.
    A null or empty text has no ids, score 0 and no alternatives.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    encode_batch = partial(_encode, vocabulary, n_best)
    return annotate(
        docs, [as_valid_utf8(text_col)], encode_batch, output_col, ENCODING_SCHEMA, keep
    )


def apply_edits(ids: Column, edits: Column) -> Column:
    """Apply ``edits`` to the best segmentation's ``ids`` to reconstruct an alternative."""

    def apply_edit(acc: Column, edit: Column) -> Column:
        suffix = F.slice(acc, edit["start"] + edit["removed"] + 1, F.size(acc))
        return F.concat(F.slice(acc, 1, edit["start"]), edit["ids"], suffix)

    return F.aggregate(F.reverse(edits), ids, apply_edit)


def decode_pieces(
    df: DataFrame,
    vocabulary: PieceVocabulary,
    *,
    ids_col: str = "ids",
    output_col: str = "text",
    keep: KeepColumns = None,
) -> DataFrame:
    """Add the decoded text for each list of ids. A null list gives null, an empty list ``""``.

    Control ids produce no output. Null or unknown ids and invalid UTF-8 bytes decode to the
    replacement character.
    """

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        decoded_bytes = _decode_to_bytes(vocabulary, id_lists).to_pylist()
        texts = [data.decode(errors="replace") for data in decoded_bytes]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )

    ids = named(ids_col).cast("array<bigint>")
    return annotate(df, [ids], decode_batch, output_col, "string", keep)
