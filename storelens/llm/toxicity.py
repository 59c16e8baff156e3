"""Toxicity scoring based on the likelihood ratio of a toxic and a non-toxic language model.

Both are interpolated Kneser-Ney bigram models (Chen and Goodman, 1998). If trained independently,
they would differ on every rare n-gram by chance, and that noise would outweigh the few abusive
words in a long text. Counts are therefore pooled: an n-gram keeps its class-specific count only to
the extent that there is evidence the classes differ, and both models back off to one pooled
distribution.

Each word yields a stem token, followed by a full-word token if the word is longer than its stem.
This lets a stem learnt from some forms of an insult generalise to forms unseen in training. Tokens
are called "units" in the model tables.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm import arrays
from storelens.llm.batches import (
    KeepColumns,
    annotate,
    map_slices,
    named,
    as_valid_utf8,
)
from storelens.llm.sampling import Sample, joined_sample
from storelens.llm.words import TokenizedBatch, hash_to_buckets
from storelens.workspace import materialize_with_metrics, release

STEM_LENGTH = 4
DISCOUNT = 0.75

# The log-likelihood ratio at which an n-gram's class-specific and pooled counts get equal weight.
_EVIDENCE_THRESHOLD = 7.0
# The relative variance of an n-gram's frequency explained by topic and language mix alone.
_DISPERSION = 0.3
# Deduplication context size. A bigram repeated after the same tokens is treated as copied text
# and counted only once.
_PASSAGE_UNITS = 5
# Added to each text's length so that short texts cannot get an extreme ratio by chance.
_LENGTH_PRIOR = 32
_UNIT_BITS = 31


def _bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return bit-packed bigrams and per-text offsets. A text's first token has context 0."""
    words = TokenizedBatch(texts)
    stem_ends = np.minimum(words.ends, words.starts + STEM_LENGTH)
    long_word_idx = np.flatnonzero(stem_ends < words.ends)
    word_offsets = arrays.lengths_to_offsets(1 + (stem_ends < words.ends))
    tokens = np.empty(word_offsets[-1], np.int64)
    tokens[word_offsets[:-1]] = hash_to_buckets(
        words.hash_of(words.starts, stem_ends), _UNIT_BITS
    )
    word_hashes = words.hash_of(words.starts[long_word_idx], words.ends[long_word_idx])
    tokens[word_offsets[long_word_idx] + 1] = hash_to_buckets(word_hashes, _UNIT_BITS)
    text_offsets = word_offsets[words.bounds]
    prev_tokens = np.concatenate([[0], tokens])
    prev_tokens[text_offsets] = 0
    return prev_tokens[:-1] << _UNIT_BITS | tokens, text_offsets


def _last_unit(bigrams: np.ndarray | Column) -> np.ndarray | Column:
    return bigrams % (1 << _UNIT_BITS)


def _extract_bigram_occurrences(
    texts: pa.Array, labels: pa.Array
) -> dict[str, np.ndarray]:
    bigrams, text_offsets = _bigrams(texts)
    text_ids = arrays.lengths_to_sequence_ids(np.diff(text_offsets))
    prefix_sums = np.concatenate([[0], np.cumsum(bigrams)])
    starts = np.maximum(
        np.arange(len(bigrams)) - _PASSAGE_UNITS, text_offsets[text_ids]
    )
    passages = hash_to_buckets(
        (prefix_sums[:-1] - prefix_sums[starts]).view(np.uint64), _UNIT_BITS
    )
    return {
        "bigram": bigrams,
        "passage": passages,
        "label": labels.to_numpy()[text_ids],
    }


def _class_specificity_weights(
    counts: np.ndarray, class_priors: np.ndarray
) -> np.ndarray:
    """Weight each n-gram from 0 to 1 by the evidence that its counts deviate from the priors."""
    expected = counts.sum(0) * class_priors
    evidence = (counts * np.log(np.maximum(counts, 1) / expected)).sum(0)
    evidence /= 1 + _DISPERSION * counts.sum(0) * class_priors.prod(0)
    return 1 / (1 + np.exp(_EVIDENCE_THRESHOLD - evidence))


def _blend(
    class_counts: np.ndarray, pooled_counts: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    return weights * class_counts + (1 - weights) * pooled_counts


def _bigram_counts(
    raw_counts: np.ndarray, context_counts: np.ndarray, token_weights: np.ndarray
) -> np.ndarray:
    """Return per-class bigram counts, rescaled to the context's total count across classes.

    A bigram keeps its class-specific count if it or its last token discriminates between the
    classes. A class that never saw the context falls back to the pooled count.
    """
    pooled_counts = raw_counts.sum(0)
    context_totals = context_counts.sum(0)
    class_counts = (raw_counts * context_totals + pooled_counts) / (context_counts + 1)
    weights = _class_specificity_weights(
        raw_counts, (context_counts + 0.5) / (context_totals + 1)
    )
    return _blend(class_counts, pooled_counts, np.maximum(weights, token_weights))


def _apply_discount(counts: np.ndarray) -> np.ndarray:
    return np.maximum(counts - DISCOUNT, 0)


def _interpolate_probabilities(
    counts: np.ndarray, n_pruned: float, lower_order: np.ndarray | float
) -> np.ndarray:
    """Return discounted probabilities for each token, plus one out-of-vocabulary entry.

    The remaining probability mass is distributed according to ``lower_order``.
    """
    total = counts.sum(-1, keepdims=True) + n_pruned
    probs = _apply_discount(np.append(counts, np.zeros_like(total), axis=-1)) / total
    return probs + (1 - probs.sum(-1, keepdims=True)) * lower_order


def _columns_to_numpy(table: pa.Table, *names: str) -> np.ndarray:
    return np.array([table[name].to_numpy() for name in names], np.float64)


class KneserNeyPair:
    """The two language models. In per-class arrays, row 0 is non-toxic and row 1 is toxic.

    ``totals`` holds the occurrence count per class, and ``n_types`` is the number of distinct
    bigrams before pruning.
    """

    def __init__(
        self, tokens: pa.Table, bigrams: pa.Table, totals: list[int], n_types: int
    ) -> None:
        class_priors = np.divide(totals, sum(totals))[:, None]
        self._units = pd.Index(tokens["unit"].to_numpy())
        token_weights = _class_specificity_weights(
            _columns_to_numpy(tokens, "ordinary", "toxic"), class_priors
        )

        # The lower-order model uses continuation counts: the number of distinct preceding tokens.
        (continuations,) = _columns_to_numpy(tokens, "follows")
        n_pruned = n_types - continuations.sum()
        pooled_probs = _interpolate_probabilities(continuations, n_pruned, 1 / n_types)
        class_continuations = (
            _columns_to_numpy(tokens, "follows_ordinary", "follows_toxic")
            / class_priors
        )
        lower_order = _interpolate_probabilities(
            _blend(class_continuations, continuations, token_weights),
            n_pruned,
            pooled_probs,
        )

        context_idx = self._units.get_indexer(
            bigrams["bigram"].to_numpy() >> _UNIT_BITS
        )
        bigrams, context_idx = (
            bigrams.filter(context_idx >= 0),
            context_idx[context_idx >= 0],
        )
        self._bigrams = pd.Index(bigrams["bigram"].to_numpy())
        token_idx = self._units.get_indexer(_last_unit(self._bigrams.to_numpy()))
        raw_counts = _columns_to_numpy(bigrams, "ordinary", "toxic")
        context_counts = _columns_to_numpy(tokens, "leads_ordinary", "leads_toxic")
        counts = _bigram_counts(
            raw_counts,
            context_counts[:, context_idx],
            np.append(token_weights, 0)[token_idx],
        )

        def sum_by_context(values: np.ndarray) -> np.ndarray:
            return np.array(
                [np.bincount(context_idx, row, len(self._units) + 1) for row in values]
            )

        # A context's pruned and discounted probability mass both go to the lower-order model.
        context_totals = (
            np.append(context_counts.sum(0), 0)
            + sum_by_context(counts - raw_counts.sum(0))
            + 1
        )
        backoff = 1 - sum_by_context(_apply_discount(counts)) / context_totals
        probs = (
            _apply_discount(counts) / context_totals[:, context_idx]
            + backoff[:, context_idx] * lower_order[:, token_idx]
        )
        self._bigram_ratios = np.append(np.log(probs[1] / probs[0]), 0)
        self._backoff_ratios = np.log(backoff[1] / backoff[0])
        self._unit_ratios = np.log(lower_order[1] / lower_order[0])

    def log_ratios(self, texts: pa.Array) -> np.ndarray:
        """Return each text's toxic minus non-toxic log-likelihood, normalised per token."""
        bigrams, text_offsets = _bigrams(texts)
        bigram_idx = self._bigrams.get_indexer(bigrams)
        ratios = self._bigram_ratios[bigram_idx]
        oov_idx = np.flatnonzero(bigram_idx < 0)
        context_idx = self._units.get_indexer(bigrams[oov_idx] >> _UNIT_BITS)
        token_idx = self._units.get_indexer(_last_unit(bigrams[oov_idx]))
        ratios[oov_idx] = (
            self._backoff_ratios[context_idx] + self._unit_ratios[token_idx]
        )
        return arrays.sum_sequences(ratios, text_offsets) / (
            np.diff(text_offsets) + _LENGTH_PRIOR
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


@dataclass(frozen=True)
class ToxicityModel:
    """The language models (None unless both classes had words) and Platt scaling parameters."""

    models: KneserNeyPair | None
    slope: float
    intercept: float

    def score(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``log_ratio`` and calibrated ``score``."""
        ratios = self.models.log_ratios(texts) if self.models else np.zeros(len(texts))
        scores = _sigmoid(self.slope * ratios + self.intercept)
        return arrays.struct_array(log_ratio=ratios, score=scores)


def _fit_language_models(texts: DataFrame, max_ngrams: int) -> KneserNeyPair | None:
    occurrences = map_slices(
        texts, _extract_bigram_occurrences, "bigram bigint, passage bigint, label int"
    )
    classes = {"ordinary": F.col("label") == 0, "toxic": F.col("label") == 1}
    count_aggs = [
        F.count_if(condition).alias(name) for name, condition in classes.items()
    ]
    bigrams, (n_types, *totals) = materialize_with_metrics(
        occurrences.distinct().groupBy("bigram").agg(*count_aggs),
        F.count("*"),
        *map(F.sum, classes),
    )
    token_counts = bigrams.groupBy(_last_unit(F.col("bigram")).alias("unit")).agg(
        *[F.sum(name).alias(name) for name in classes],
        *[F.count_if(F.col(name) > 0).alias(f"follows_{name}") for name in classes],
        F.count("*").alias("follows"),
    )
    context_counts = bigrams.groupBy(
        F.shiftright("bigram", _UNIT_BITS).alias("unit")
    ).agg(*[F.sum(name).alias(f"leads_{name}") for name in classes])
    tokens = token_counts.join(context_counts, "unit", "left").fillna(0)

    def collect_most_frequent(df: DataFrame) -> pa.Table:
        total = F.col("ordinary") + F.col("toxic")
        ranked = df.where(total > 1).orderBy(total.desc(), df.columns[0])
        return ranked.limit(max_ngrams).toArrow()

    tables = (
        (collect_most_frequent(tokens), collect_most_frequent(bigrams))
        if all(totals)
        else None
    )
    release(bigrams)
    return KneserNeyPair(*tables, totals, n_types) if tables else None


def _fit_platt_scaling(sample: Sample, models: KneserNeyPair) -> tuple[float, float]:
    """Fit Platt scaling, reweighting each class to its proportion before sampling."""

    def compute_log_ratios(
        texts: pa.Array, labels: pa.Array
    ) -> dict[str, np.ndarray | pa.Array]:
        return {"ratio": models.log_ratios(texts), "label": labels}

    scored = map_slices(
        sample.rows.select("text", "label"),
        compute_log_ratios,
        "ratio double, label int",
    )
    table = scored.toArrow().sort_by([("ratio", "ascending"), ("label", "ascending")])
    ratio = table["ratio"].to_numpy()
    label = table["label"].to_numpy()
    class_sizes = np.bincount(label)
    weights = (np.divide(sample.totals, sum(sample.totals)) / class_sizes)[label]
    targets = np.array([1 / (class_sizes[0] + 2), 1 - 1 / (class_sizes[1] + 2)])[label]
    features, coefs = np.column_stack([ratio, np.ones(len(ratio))]), np.zeros(2)

    def log_loss(candidate: np.ndarray) -> float:
        return weights @ (
            np.logaddexp(0, features @ candidate) - targets * (features @ candidate)
        )

    for _ in range(50):
        probs = _sigmoid(features @ coefs)
        hessian = features.T * (weights * probs * (1 - probs)) @ features
        step = np.linalg.pinv(hessian) @ features.T @ (weights * (targets - probs))
        coefs = min((coefs + step / 2**halvings for halvings in range(4)), key=log_loss)
    return float(coefs[0]), float(coefs[1])


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample_size: int = 5000,
    max_ngrams: int = 300_000,
) -> ToxicityModel:
    """Train on at most ``sample_size`` documents per class, labelled 0 or 1 in ``labels``.

    The model keeps up to ``max_ngrams`` of the most frequent tokens, and as many bigrams; the rest
    are scored by backoff. Rows with a null ID, null text or any other label are skipped. Unless
    both classes have words, all texts get the same score: the smoothed fraction of toxic labels.
    """
    label = named(label_col).try_cast("int")
    valid_label = F.when(label.isin(0, 1), label)
    join_key = named(id_col)
    text = as_valid_utf8(text_col)
    with joined_sample(
        docs, labels, join_key, text, valid_label, sample_size
    ) as sample:
        totals = dict(zip(sample.labels, sample.totals))
        if models := _fit_language_models(
            sample.rows.select("text", "label"), max_ngrams
        ):
            return ToxicityModel(models, *_fit_platt_scaling(sample, models))
    return ToxicityModel(
        None, 0.0, math.log((totals.get(1, 0) + 0.5) / (totals.get(0, 0) + 1))
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text_col: str = "text",
    output_col: str = "toxicity",
    keep: KeepColumns = None,
) -> DataFrame:
    """Add each full text's per-token ``log_ratio`` and its toxicity ``score`` from 0 to 1.

    A text that is null or has no letters gets a log ratio of 0 and the corresponding score.
    """
    output_schema = "struct<log_ratio: double, score: double>"
    return annotate(
        docs, [as_valid_utf8(text_col)], model.score, output_col, output_schema, keep
    )
