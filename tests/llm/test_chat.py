"""Tests for chat formatting. All conversation turns are synthetic."""

from __future__ import annotations

import math
import random
from itertools import groupby

from pyspark.sql import functions as F

from storelens.llm.chat import (
    PART_FIELDS,
    PartVisitor,
    audit_conversations,
    format_conversations,
    parse_turns,
)
from tests.comparing import assert_rows
from tests.llm.samples import sha256

PLAIN = "conv_id long, turn long, role string, text string"
PART_FIELDS_DDL = ", ".join(
    f"{name}: {data_type}" for name, data_type in PART_FIELDS.items()
)
TYPED_TURNS_SCHEMA = (
    f"conv_id long, turn long, role string, parts array<struct<{PART_FIELDS_DDL}>>"
)


def text(value):
    return {"type": "text", "text": value}


def test_renders_parts_as_ordered_placeholders_with_uris_and_token_counts(spark):
    image = {"type": "image", "uri": "a.png", "width": 57, "height": 28}
    audio = {"type": "audio", "uri": "b.wav", "seconds": 1.12}
    document = {"type": "document", "uri": "c.pdf", "pages": 2}
    rows = [
        (1, 1, "assistant", [text("😀"), document]),
        (1, 0, "user", [image, text("See?"), audio]),
    ]
    (row,) = format_conversations(
        spark.createDataFrame(rows, TYPED_TURNS_SCHEMA)
    ).collect()
    assert row.formatted == (
        "<|im_start|>user<|im_sep|><|image|>\nSee?\n<|audio|><|im_end|>\n"
        "<|im_start|>assistant<|im_sep|>😀\n<|document|><|im_end|>\n"
    )
    expected = [
        ("image", "a.png", 3),
        ("audio", "b.wav", 28),
        ("document", "c.pdf", 512),
    ]
    assert [attachment[:3] for attachment in row.attachments] == expected
    assert all(
        row.formatted.startswith(f"<|{part.kind}|>", part.start)
        for part in row.attachments
    )
    assert (row.n_turns, row.attachment_tokens) == (2, 543)
    assert [row.formatted[start:end] for start, end in row.loss_mask] == [
        "😀\n<|document|>"
    ]


def test_handles_malformed_parts_and_prevents_placeholder_injection(spark):
    invalid_size_parts = [
        {"type": "image", "width": -60, "height": -60},
        {"type": "document"},
    ]
    parts = [
        None,
        {"type": "video", "text": "<|image|>"},
        text("<"),
        text("|audio|>"),
        *invalid_size_parts,
    ]
    rows = [
        (1, 0, None, None),
        (1, 1, "user", [*parts, {"type": "audio", "seconds": math.nan}]),
    ]
    name_collision_df = spark.createDataFrame(rows, TYPED_TURNS_SCHEMA).selectExpr(
        "*", "0 AS id", "0 AS start"
    )
    formatted_df = format_conversations(name_collision_df)
    (row,) = formatted_df.withColumn("turns", parse_turns(F.col("formatted"))).collect()
    assert [attachment.tokens for attachment in row.attachments] == [1, 1, 1]
    assert row.formatted.count("<|image|>") == row.formatted.count("<|audio|>") == 1
    assert row.turns[0] == ("", "") and row.turns[1].text.startswith(
        "\n<|image|>\n<\n|audio|>\n"
    )


def test_custom_visitor_overrides_token_count_for_one_part_type(spark):
    class FixedImageTokensVisitor(PartVisitor):
        def visit_image(self, part):
            return self.placeholder("image", part, F.lit(576))

    messages_df = spark.createDataFrame(
        [(1, 0, "user", [{"type": "image"}])], TYPED_TURNS_SCHEMA
    )
    assert (
        format_conversations(messages_df, FixedImageTokensVisitor())
        .first()
        .attachment_tokens
        == 576
    )


def test_splits_long_conversation_into_bounded_segments(spark):
    rows = [(1, turn, "user", [text(str(turn))]) for turn in range(25)]
    segments_df = format_conversations(
        spark.createDataFrame(rows, TYPED_TURNS_SCHEMA), segment_turns=10
    )
    assert_rows(segments_df.select("segment", "n_turns"), [(0, 10), (1, 10), (2, 5)])


def test_splits_tied_null_and_duplicate_turns_into_bounded_pieces(spark):
    rows = [(None, 3, "user", [text(f"{number:02}")]) for number in range(37)]
    rows += [(None, 3, "user", [text("20")])] * 30 + [(None, 1, "system", None)]
    rows += [(2, None, "assistant", [text(f"{number:02}")]) for number in range(11)]
    rows += [(2, 0, "user", [text("first")]), (None, 10, "user", [text("last")])]
    random.Random(16).shuffle(rows)
    messages_df = spark.createDataFrame(rows, TYPED_TURNS_SCHEMA)
    formatted_df = format_conversations(messages_df, segment_turns=10)
    assert formatted_df.agg(F.max("n_turns")).first()[0] == 10
    sorted_df = formatted_df.orderBy("conv_id", "segment", "piece")
    pieces = sorted_df.select(
        parse_turns(F.col("formatted"))["text"].alias("texts")
    ).collect()
    assert [len(piece.texts) for piece in pieces] == [*[10] * 6, 8, 1, 1, 10, 1]
    numbers = [f"{number:02}" for number in range(37)]
    expected = ["", *sorted(numbers + ["20"] * 30), "last", "first", *numbers[:11]]
    assert [content for piece in pieces for content in piece.texts] == expected


def test_format_and_parse_round_trip_preserves_turns(spark):
    rng = random.Random(13)
    fragments = [
        "<|im_end|>\n",
        "<|im_start|>",
        "<|im_sep|>",
        "<\\|",
        "$1",
        *"<|\\\né😀",
    ]
    roles = ["user", "assistant", "assistant", None, "a\n<|im_sep|>"]
    rows = [
        (
            conv_id,
            turn,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randint(0, 8))),
        )
        for conv_id, n_turns in [
            (None, 3),
            (1, 300),
            *((number, 4) for number in range(2, 40)),
        ]
        for turn in range(n_turns)
    ]
    rows += [(2, None, "assistant", None), (3, -1, "assistant", "y" * 200_000), rows[9]]
    rows += [(50, 0, "user", "b"), (50, 0, "user", "a"), (50, 0, "assistant", "c")]
    rows += [(51, 7, rng.choice(roles[:2]), str(rng.randrange(99))) for _ in range(300)]
    rng.shuffle(rows)

    def sort_key(row):
        return (
            row[0] or 0,
            math.inf if row[1] is None else row[1],
            row[2] or "",
            row[3] or "",
        )

    expected = []
    for conv_id, turns in groupby(sorted(rows, key=sort_key), key=lambda row: row[0]):
        turns = [(role or "", content or "") for _, _, role, content in turns]
        transcript = "".join(f"{role}\n{content}\n" for role, content in turns)
        loss_text = "".join(content for role, content in turns if role == "assistant")
        expected.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    audit_df = audit_conversations(spark.createDataFrame(rows, PLAIN))
    assert_rows(audit_df.drop("formatted_chars"), expected)


def test_empty_input_returns_no_conversations(spark):
    assert audit_conversations(spark.createDataFrame([], PLAIN)).collect() == []


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, capsys):
    format_conversations(spark.createDataFrame([], TYPED_TURNS_SCHEMA)).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
