"""Test n-best segmentation against brute-force enumeration, and decoding against SentencePiece."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from storelens.llm.corpus import read_corpus_table
from storelens.llm.piece_lattice import SCORE_UNIT, PieceVocabulary
from storelens.llm.pieces import (
    DEFAULT_MODEL,
    apply_edits,
    decode_pieces,
    encode_pieces,
    load_vocabulary,
)
from storelens.llm.queries import query_piece_encoding
from tests.llm.samples import EDGE_CASE_TEXTS, PROSE, collect_ordered_by_id, documents

# A toy vocabulary whose scores give many ties.
TOY_VOCABULARY = {
    " ": -1,
    "a": -2,
    "b": -2,
    "c": -3,
    "ab": -3,
    "ba": -4,
    "aa": -4,
    " a": -2.5,
    "abab": -5.25,
}


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def processor():
    path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    return sentencepiece.SentencePieceProcessor(model_file=path)


def enumerate_segmentations(text):
    if not text:
        return [()]
    heads = [piece for piece in TOY_VOCABULARY if text.startswith(piece)]
    return [
        (head, *rest)
        for head in heads
        for rest in enumerate_segmentations(text[len(head) :])
    ]


def paths(encoded):
    """Return ``(score, ids)`` for each text's best segmentation and all its alternatives."""

    def expand_alternative(alternative):
        ids = apply_edits(F.col("pieces.ids"), alternative["edits"])
        return F.struct(alternative["score"].alias("score"), ids.alias("ids"))

    best_path = F.array(F.struct("pieces.score", "pieces.ids"))
    all_paths = F.concat(
        best_path, F.transform("pieces.alternatives", expand_alternative)
    )
    return collect_ordered_by_id(
        encoded.select("doc_id", all_paths.alias("paths")), "paths"
    )


@pytest.mark.parametrize("n_best", [1, 2, 7])
def test_n_best_segmentations_match_brute_force(spark, n_best):
    pieces = list(TOY_VOCABULARY)
    rng = random.Random(12)
    toy_vocab = PieceVocabulary(
        [piece.encode() for piece in pieces] + [bytes([byte]) for byte in range(256)],
        [*TOY_VOCABULARY.values(), *[-9] * 256],
        {piece: piece_id for piece_id, piece in enumerate(pieces)},
        range(len(pieces), len(pieces) + 256),
    )
    texts = ["".join(rng.choices("aaabbc ", k=rng.randint(1, 16))) for _ in range(200)]
    for text, actual in zip(
        texts, paths(encode_pieces(documents(spark, texts), toy_vocab, n_best))
    ):
        scores = {
            path: sum(map(TOY_VOCABULARY.get, path))
            for path in enumerate_segmentations(" " + text)
        }
        segmentations = [
            tuple(pieces[piece_id] for piece_id in ids) for _, ids in actual
        ]
        assert [score for score, _ in actual] == sorted(scores.values(), reverse=True)[
            :n_best
        ]
        assert [score for score, _ in actual] == [
            scores[path] for path in segmentations
        ]
        assert len(set(segmentations)) == len(segmentations)


def test_every_segmentation_decodes_to_original_text(spark, vocabulary, processor):
    texts = [
        *EDGE_CASE_TEXTS,
        *PROSE.values(),
        "  two  spaces ",
        "a▁b",
        "<s> <0x41>",
        "ab " * 30_000,
    ]
    encoded = encode_pieces(documents(spark, texts), vocabulary)
    for text, actual in zip(texts, paths(encoded)):
        assert {processor.decode(ids) for _, ids in actual} == {text or ""}
    decoded = decode_pieces(
        encoded.select("doc_id", "pieces.ids", "pieces.round_trip"), vocabulary
    )
    assert collect_ordered_by_id(decoded.filter("round_trip"), "text") == [
        text or "" for text in texts
    ]


def test_invalid_ids_decode_to_replacement_character(spark, vocabulary, processor):
    hello_ids = processor.encode("hello")
    lead_byte_id = processor.piece_to_id("<0xE2>")
    id_lists = [None, [], [1, *hello_ids, 2], [0], [-5, None, 10**12], [lead_byte_id]]
    df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, ids array<long>"
    )
    expected = [None, "", "hello", "�", "�" * 3, "�"]
    assert collect_ordered_by_id(decode_pieces(df, vocabulary), "text") == expected


def test_best_path_matches_sentencepiece_encoding(spark, vocabulary, processor):
    rng = random.Random(16)
    pieces = [
        processor.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, 32_000)
    ]
    texts = [
        *pieces,
        *("".join(rng.choices(pieces, k=12)) for _ in range(3000)),
        *EDGE_CASE_TEXTS[1:],
    ]
    texts += ["".join(rng.choices("  a=-.\n", k=40)) for _ in range(1000)]
    texts += [
        unit * repeats
        for unit in (" ", "a", "ab", "=", "ha ")
        for repeats in range(1, 70)
    ]
    encoded = encode_pieces(documents(spark, texts), vocabulary).select(
        "doc_id", "pieces.ids"
    )
    assert collect_ordered_by_id(encoded, "ids") == processor.encode(texts)


def test_bpe_alternative_paths_match_brute_force(spark, vocabulary, processor):
    def enumerate_paths(text):
        heads = [
            (processor.piece_to_id(text[:end]), text[end:])
            for end in range(1, len(text) + 1)
        ]
        candidates = [
            [head, *rest]
            for head, tail in heads
            if head
            for rest in enumerate_paths(tail)
        ]
        return candidates if text else [[]]

    def score_path(ids):
        padded = np.array([vocabulary.boundary, *ids, vocabulary.boundary])
        return vocabulary.arc_scores(padded[:-1], padded[1:]).sum() * SCORE_UNIT

    texts = ["the other", "tokenizing", "a  über", "aaaaaaa"]
    for text, actual in zip(
        texts, paths(encode_pieces(documents(spark, texts), vocabulary, 9))
    ):
        scores = sorted(
            map(score_path, enumerate_paths("▁" + text.replace(" ", "▁"))), reverse=True
        )
        assert [(score, score_path(ids)) for score, ids in actual] == list(
            zip(scores, scores)
        )[:9]


def test_sample_corpus_matches_sentencepiece_ids_and_round_trips(
    spark, sample_dir, processor
):
    texts = collect_ordered_by_id(
        read_corpus_table(spark, sample_dir, "documents"), "text"
    )
    rows = sorted(
        query_piece_encoding(spark, sample_dir).drop("alternatives").collect()
    )
    assert [row.ids for row in rows] == processor.encode(texts)
    assert all(row.round_trip and row.n_pieces == len(row.ids) for row in rows)
