"""Format chat transcripts with typed content parts for training, without Python UDFs.

A turn is rendered as ``<|im_start|>role<|im_sep|>content<|im_end|>`` and a newline. Its content is
its parts in order, one per line: text verbatim, and a placeholder for each attachment. In text and
roles, ``<|`` is escaped with a backslash, so input cannot inject a turn or a placeholder.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.batches import named
from storelens.operators.ranking import partition_by_range, with_running_totals
from storelens.operators.skew import lookup_join
from storelens.workspace import materialize, materialize_with_metrics, release

TURN_START = "<|im_start|>"
ROLE_END = "<|im_sep|>"
TURN_END = "<|im_end|>\n"
PART_SEPARATOR = "\n"
SEGMENT_TURNS = 128

_PIECE_KEY = ("id", "segment", "piece")

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}


def content_part(kind: str, **fields: Column) -> Column:
    """Build a ``text``, ``image``, ``audio`` or ``document`` part from any of ``PART_FIELDS``."""
    values = {"type": F.lit(kind), **fields}
    return F.struct(
        *[
            values.get(name, F.lit(None)).cast(PART_FIELDS[name]).alias(name)
            for name in PART_FIELDS
        ]
    )


def with_text_as_parts(messages_df: DataFrame) -> DataFrame:
    """Add a ``parts`` array that holds each message's ``text`` as a single text part."""
    return messages_df.withColumn(
        "parts", F.array(content_part("text", text=F.col("text")))
    )


def escape(text: Column) -> Column:
    """Insert a backslash wherever ``<`` and ``|`` are separated by zero or more backslashes."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*+\|)", "<$1")


@dataclass(frozen=True)
class PartVisitor:
    """Flattens each type of part to its ``text``, attachment ``kind``, ``uri`` and ``tokens``.

    ``tokens`` is the number of tokens a model's encoder expands the placeholder to. It is 1 (just
    the placeholder) if the size is unknown or not positive. Override a ``visit_`` method to
    customise the count.
    """

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type. Null parts and unknown types are treated as text."""
        return (
            F.when(part["type"] == "image", self.visit_image(part))
            .when(part["type"] == "audio", self.visit_audio(part))
            .when(part["type"] == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    def visit_text(self, part: Column) -> Column:
        """Flatten a text part to its escaped text."""
        return _make_flat_part(escape(part["text"]), F.lit(None), F.lit(None), F.lit(0))

    def visit_image(self, part: Column) -> Column:
        """Flatten an image part, counting one token per square patch."""
        patches_x, patches_y = (
            F.ceil(F.greatest(part[dimension], F.lit(0)) / self.patch_pixels)
            for dimension in ("width", "height")
        )
        return self.placeholder("image", part, patches_x * patches_y)

    def visit_audio(self, part: Column) -> Column:
        """Flatten an audio part, counting a fixed number of tokens per second."""
        seconds = part["seconds"].try_cast("decimal(12,3)")
        rate = F.lit(self.tokens_per_second).cast("decimal(9,3)")
        return self.placeholder("audio", part, F.ceil(seconds * rate))

    def visit_document(self, part: Column) -> Column:
        """Flatten a document part, counting a fixed number of tokens per page."""
        return self.placeholder(
            "document", part, part["pages"].cast("long") * self.tokens_per_page
        )

    @staticmethod
    def placeholder(kind: str, part: Column, n_tokens: Column) -> Column:
        """Build the flattened part for an attachment that expands to ``n_tokens`` (at least 1)."""
        return _make_flat_part(
            F.lit(f"<|{kind}|>"),
            F.lit(kind),
            part["uri"],
            F.greatest(n_tokens, F.lit(1)),
        )


def _make_flat_part(
    text: Column, kind: Column, uri: Column, n_tokens: Column
) -> Column:
    return F.struct(
        text.alias("text"),
        kind.cast("string").alias("kind"),
        uri.cast("string").alias("uri"),
        n_tokens.cast("bigint").alias("tokens"),
    )


def _extract_attachments(flat_parts: Column, content_start: Column) -> Column:
    """Return a turn's attachments, each with the ``start`` offset of its placeholder."""

    def append_next_start(starts: Column, part: Column) -> Column:
        next_start = (
            F.element_at(starts, -1) + F.length(part["text"]) + len(PART_SEPARATOR)
        )
        return F.array_append(starts, next_start)

    def with_start_offset(part: Column, start: Column) -> Column:
        fields = [part[name].alias(name) for name in ("kind", "uri", "tokens")]
        return F.struct(*fields, start.alias("start"))

    starts = F.aggregate(flat_parts, F.array(content_start), append_next_start)
    return F.filter(
        F.zip_with(flat_parts, starts, with_start_offset),
        lambda part: part["kind"].isNotNull(),
    )


def _assign_pieces_in_order(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Add a ``piece`` index that increments every ``max_turns`` turns in a ``group`` of any size.

    Duplicate turns are shuffled as one row with a count and expanded after repartitioning by piece.
    """
    counts_df = turns_df.groupBy(turns_df.columns).agg(F.count("*").alias("copies"))
    keyed_df = counts_df.withColumn(
        "order", F.struct("group", "turn", "role", "flat", "trained")
    )
    partitioned_df = partition_by_range(
        keyed_df.select("group", "order", "copies"), "order"
    )
    ranked_df = with_running_totals(
        partitioned_df, ["group"], ["copies"], block=F.col("range_no"), order="order"
    )
    start = F.col("copies_before")
    piece = F.col("piece")
    end = start + F.col("copies")
    pieces = F.sequence(F.floor(start / max_turns), F.floor((end - 1) / max_turns))
    positions = F.sequence(
        F.greatest(start, piece * max_turns), F.least(end, (piece + 1) * max_turns) - 1
    )
    repartitioned_df = ranked_df.withColumn("piece", F.explode(pieces)).repartition(
        "group", "piece"
    )
    return repartitioned_df.withColumn("place", F.explode(positions)).select(
        "order.*", "piece"
    )


def _split_oversized_segments(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Add ``piece``, which is 0 unless tied turn numbers make a segment exceed ``max_turns``."""
    keyed_df = turns_df.withColumn("group", F.struct("id", "segment")).drop(
        "id", "segment"
    )
    oversized_df = keyed_df.groupBy("group").count().filter(F.col("count") > max_turns)
    oversized_keys_df, (n_oversized,) = materialize_with_metrics(
        oversized_df.select("group"), F.count("*")
    )
    if not n_oversized:
        release(oversized_keys_df)
        return turns_df.withColumn("piece", F.lit(0).cast("bigint"))
    unsplit_df = lookup_join(
        keyed_df, oversized_keys_df, ["group"], "left_anti"
    ).withColumn("piece", F.lit(0))
    split_df = _assign_pieces_in_order(
        lookup_join(keyed_df, oversized_keys_df, ["group"], "left_semi"), max_turns
    )
    return unsplit_df.unionByName(split_df).select("*", "group.*").drop("group")


def _written(turns_df: DataFrame) -> DataFrame:
    """Render each piece's turns as one row of text, with loss mask and attachment offsets."""
    content = F.array_join(F.col("flat")["text"], PART_SEPARATOR)
    header = F.concat(F.lit(TURN_START), "role", F.lit(ROLE_END))
    turn_length = F.length(header) + F.length(content) + len(TURN_END)
    preceding_window = (
        Window.partitionBy(*_PIECE_KEY)
        .orderBy(F.asc_nulls_last("turn"), "role", "flat")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = turns_df.withColumn(
        "start", F.coalesce(F.sum(turn_length).over(preceding_window), F.lit(0))
    )
    content_start = F.col("start") + F.length(header)
    span = F.struct(
        content_start.alias("start"), (content_start + F.length(content)).alias("end")
    )
    turn = F.struct(
        "start",
        F.concat(header, content, F.lit(TURN_END)).alias("text"),
        F.when(F.col("trained"), span).alias("loss"),
        _extract_attachments(F.col("flat"), content_start).alias("attachments"),
    )
    pieces_df = offsets_df.groupBy(*_PIECE_KEY).agg(
        F.sort_array(F.collect_list(turn)).alias("all")
    )
    attachments = F.flatten(F.col("all")["attachments"])
    n_tokens = F.aggregate(
        attachments["tokens"], F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return pieces_df.select(
        *_PIECE_KEY,
        F.size("all").cast("bigint").alias("n_turns"),
        F.array_join(F.col("all")["text"], "").alias("formatted"),
        F.array_compact(F.col("all")["loss"]).alias("loss_mask"),
        attachments.alias("attachments"),
        n_tokens.alias("attachment_tokens"),
    )


def format_conversations(
    messages_df: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    *,
    trained_roles: Sequence[str] = ("assistant",),
    segment_turns: int = SEGMENT_TURNS,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    parts_col: str = "parts",
) -> DataFrame:
    """Format messages, whose content is an array of :func:`content_part`, as training examples.

    Each row holds one ``segment`` of ``segment_turns`` consecutive turn numbers, so very long
    conversations are distributed across tasks. If tied or null turn numbers give a segment more
    turns than that, it is split into rows numbered by ``piece``. Concatenating the rows in order
    gives the full transcript. Each row also has ``n_turns``, the ``formatted`` text, the
    ``loss_mask`` over the content of trained roles, the ``attachments`` in order, and
    ``attachment_tokens``. Offsets are zero-based code point indices into ``formatted``, with
    exclusive ends.

    Every message, including duplicates, is one turn and is never split or truncated. Null turn
    numbers sort last, and ties are broken by role and content. A null role, text or list of parts
    is treated as empty. Messages with a null id form one conversation. Other columns are ignored,
    and empty input produces empty output.
    """
    turns_df = messages_df.select(
        named(id_col).alias("id"),
        segment_index(named(turn_col), segment_turns).alias("segment"),
        named(turn_col).alias("turn"),
        escape(named(role_col)).alias("role"),
        named(role_col).isin(list(trained_roles)).alias("trained"),
        F.coalesce(F.transform(named(parts_col), visitor.visit), F.array()).alias(
            "flat"
        ),
    )
    return _written(
        _split_oversized_segments(turns_df, segment_turns)
    ).withColumnRenamed("id", id_col)


def segment_index(turn: Column, segment_turns: int = SEGMENT_TURNS) -> Column:
    """Return the segment index for a turn number. Nulls map to the last possible segment."""
    return F.coalesce(F.floor(turn / segment_turns), F.lit(2**63 - 1))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted transcript into the ``role`` and unescaped ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        header = F.substring_index(turn, ROLE_END, 1)
        return F.struct(
            unescape(F.substr(header, F.lit(len(TURN_START) + 1))).alias("role"),
            unescape(F.substring_index(turn, ROLE_END, -1)).alias("text"),
        )

    turns = F.filter(F.split(formatted, re.escape(TURN_END)), lambda turn: turn != "")
    return F.transform(turns, parse_turn)


def extract_loss_text(formatted: Column, loss_mask: Column) -> Column:
    """Concatenate the unescaped text of all loss mask spans, without a separator."""

    def extract_span(span: Column) -> Column:
        return unescape(
            F.substr(formatted, span["start"] + 1, span["end"] - span["start"])
        )

    return F.array_join(F.transform(loss_mask, extract_span), "")


def _parse_segments(segments_df: DataFrame) -> DataFrame:
    def to_lines(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    parsed_df = segments_df.withColumn("turns", parse_turns(F.col("formatted")))
    return parsed_df.select(
        "conv_id",
        F.struct("segment", "piece").alias("place"),
        F.size("turns").cast("bigint").alias("n_turns"),
        F.array_join(F.transform("turns", to_lines), "").alias("lines"),
        extract_loss_text(F.col("formatted"), F.col("loss_mask")).alias("loss"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def audit_conversations(messages_df: DataFrame) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``, and checksum the output.

    Each conversation gets ``n_turns``, ``turns_sha256`` of its newline-terminated roles and texts,
    ``loss_chars`` and ``loss_sha256`` of the text covered by the loss mask, and
    ``formatted_chars``. All are computed from the output for reconciliation against the source.

    Partial SHA-256 digests cannot be merged, so the few conversations that span several rows are
    formatted and parsed in parallel, but each must then fit into one row.
    """
    parts_df = with_text_as_parts(messages_df).select(
        "conv_id", "turn", "role", "parts"
    )
    segment = segment_index(F.col("turn"))
    is_split = (F.min(segment) < F.max(segment)) | (F.count("*") > SEGMENT_TURNS)
    split_flags_df = messages_df.groupBy(F.col("conv_id").alias("long_id")).agg(
        is_split.alias("is_split")
    )
    long_ids_df = materialize(split_flags_df.filter("is_split").select("long_id"))
    join_condition = F.col("conv_id").eqNullSafe(F.col("long_id"))
    short_df, long_df = (
        _parse_segments(
            format_conversations(parts_df.join(long_ids_df, join_condition, how))
        )
        for how in ("left_anti", "left_semi")
    )

    def concat_in_order(name: str) -> Column:
        sorted_pieces = F.sort_array(F.collect_list(F.struct("place", name)))
        return F.array_join(sorted_pieces[name], "").alias(name)

    merged_df = long_df.groupBy("conv_id").agg(
        *[F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")],
        *map(concat_in_order, ("lines", "loss")),
    )
    return (
        short_df.drop("place")
        .unionByName(merged_df)
        .select(
            "conv_id",
            "n_turns",
            F.sha2("lines", 256).alias("turns_sha256"),
            F.length("loss").cast("bigint").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
