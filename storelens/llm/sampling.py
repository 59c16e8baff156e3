"""Bounded, deterministic stratified sampling of labelled texts for training classifiers."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.workspace import materialize_with_metrics, release

# Limit label cardinality, since the model grows with each label and is sent to every task.
MAX_LABELS = 256

_DRAW_RANGE = 1 << 52


@dataclass(frozen=True)
class Sample:
    """A stratified sample whose ``rows`` hold ``text``, ``label`` and the sampling hash ``draw``.

    ``label`` is an index into ``labels``, the sorted label values. ``totals`` holds each label's
    row count before sampling, and ``n_bytes`` is the approximate size of the sampled texts.
    """

    rows: DataFrame
    labels: list
    totals: list[int]
    n_bytes: int


def _lookup_by_label(values: list[int]) -> Column:
    return F.get(F.lit(values).cast("array<bigint>"), F.col("label"))


def _sample_distinct_per_label(
    hashed_df: DataFrame, totals: list[int], per_label: int
) -> tuple[DataFrame, int]:
    """Materialize about ``per_label`` distinct texts per label; return them and their byte size.

    Each label's hash threshold is first estimated from its row count. If duplicates or nulls leave
    too few texts, it is raised until the sample reaches half the target or includes every text.
    """
    thresholds = [_DRAW_RANGE * min(per_label, total) // total for total in totals]
    count_exprs = [F.count_if(F.col("label") == index) for index in range(len(totals))]
    while True:
        sampled_df = hashed_df.filter(
            F.col("draw") < _lookup_by_label(thresholds)
        ).distinct()
        materialized_df, (n_bytes, *sizes) = materialize_with_metrics(
            sampled_df, F.sum(F.octet_length("text")), *count_exprs
        )
        next_thresholds = [
            (
                min(_DRAW_RANGE, threshold * max(2, per_label // (size + 1)))
                if 2 * size < per_label
                else threshold
            )
            for threshold, size in zip(thresholds, sizes)
        ]
        if next_thresholds == thresholds:
            return materialized_df, n_bytes or 0
        release(materialized_df)
        thresholds = next_thresholds


@contextmanager
def labelled_sample(
    rows: DataFrame, text: Column, label: Column, per_label: int
) -> Iterator[Sample]:
    """Sample up to ``per_label`` distinct full texts per label, materialized until context exit.

    Sampling is based on the text hash, so it is independent of ids and partitioning, and duplicate
    texts count once. Rows with a null text or label are excluded.
    """
    labelled_df = rows.select(text.alias("text"), label.alias("value")).filter(
        "value IS NOT NULL"
    )
    label_counts = (
        labelled_df.groupBy("value").count().orderBy("value").take(MAX_LABELS + 1)
    )
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"expected at most {MAX_LABELS} different labels")
    labels = [value for value, _ in label_counts]
    totals = [total for _, total in label_counts]
    label_index = (
        F.array_position(F.lit(labels), F.col("value")) - 1 if labels else F.lit(0)
    )
    hashed_df = labelled_df.filter("text IS NOT NULL").select(
        "text",
        label_index.cast("int").alias("label"),
        F.pmod(F.xxhash64("text"), _DRAW_RANGE).alias("draw"),
    )
    materialized_df, n_bytes = _sample_distinct_per_label(hashed_df, totals, per_label)
    try:
        sampled_df = materialized_df
        if max(totals, default=0) > per_label:
            cutoff_expr = F.get(F.sort_array(F.collect_list("draw")), per_label).alias(
                "draw"
            )
            cutoffs = dict(
                materialized_df.groupBy("label").agg(cutoff_expr).dropna().collect()
            )
            thresholds = [
                cutoffs.get(index, _DRAW_RANGE) for index in range(len(labels))
            ]
            sampled_df = materialized_df.filter(
                F.col("draw") < _lookup_by_label(thresholds)
            )
        yield Sample(sampled_df, labels, totals, n_bytes)
    finally:
        release(materialized_df)


@contextmanager
def joined_sample(
    docs: DataFrame,
    labels: DataFrame,
    key: Column,
    text: Column,
    label: Column,
    per_label: int,
) -> Iterator[Sample]:
    """Sample like :func:`labelled_sample`, with labels from a separate table joined on ``key``.

    The join keys are sampled first. With at most ``per_label`` per label, they can be broadcast
    to avoid shuffling the corpus.
    """
    key = key.cast("string")
    with labelled_sample(labels, key, label, per_label) as key_sample:
        keys_df = F.broadcast(
            key_sample.rows.select(F.col("text").alias("key"), "label")
        )
        texts_df = (
            docs.select(key.alias("key"), text.alias("text"))
            .join(keys_df, "key")
            .drop("key")
        )
        materialized_df, (n_bytes,) = materialize_with_metrics(
            texts_df.dropna()
            .distinct()
            .withColumn("draw", F.pmod(F.xxhash64("text"), _DRAW_RANGE)),
            F.sum(F.octet_length("text")),
        )
    try:
        yield replace(key_sample, rows=materialized_df, n_bytes=n_bytes or 0)
    finally:
        release(materialized_df)
