"""Word-level language identification with a linear-chain conditional random field (CRF).

Each word's features are its affixes, its character n-grams and its entry in a lexicon built from
the training texts. Transition weights disambiguate words from context, and forward-backward
computes per-word language probabilities. Each text is assigned the dominant language of its words.

Training needs only one label per text: runs of words from different texts are concatenated into
code-switched sequences. A CRF is fitted to each shard of the sample, and the weights are averaged.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm import arrays
from storelens.llm.batches import (
    KeepColumns,
    annotate,
    map_slices,
    named,
    as_valid_utf8,
    unique_column_name,
)
from storelens.llm.crf import (
    forward_backward,
    label_probabilities,
    scores_to_potentials,
)
from storelens.llm.sampling import Sample, labelled_sample
from storelens.llm.words import TokenizedBatch, hash_to_buckets

UNDETERMINED = "und"

LANGUAGE = (
    "struct<lang: string, score: double, n_words: bigint,"
    " segments: array<struct<start: bigint, end: bigint, lang: string>>>"
)

AFFIX_LENGTHS = (1, 2, 4)
NGRAM_LENGTHS = (2, 3)

_FEATURE_BITS = 17
_SHARD_BYTES = 2 << 20
_RUN_WORDS = 24
_TRAINING_CHAIN_WORDS = 32
_BATCH_WORDS = 2048
_MIN_STEPS, _LEARNING_RATE = 60, 0.1


@dataclass(frozen=True)
class Lexicon:
    """Maps hashes of frequent words to entries encoding the dominant language and its share."""

    words: pd.Index
    entries: np.ndarray

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the entry for each word hash, or 0 for out-of-vocabulary words."""
        return np.append(self.entries, 0)[self.words.get_indexer(hashes.view(np.int64))]


class _Features:
    """Hashed features for each distinct word in a batch, with a position-to-word index."""

    def __init__(self, words: TokenizedBatch, lexicon: Lexicon) -> None:
        self.word_at, hashes = pd.factorize(words.hashes())
        word_positions = np.empty(len(hashes), np.int64)
        word_positions[self.word_at] = np.arange(len(words))
        starts = words.starts[word_positions]
        ends = words.ends[word_positions]
        word_features = [lexicon.look_up(hashes).astype(np.uint64)]
        for length in AFFIX_LENGTHS:
            word_features.append(
                words.hash_of(starts, np.minimum(starts + length, ends))
            )
            word_features.append(words.hash_of(np.maximum(ends - length, starts), ends))
        char_positions = arrays.ranges(starts, ends - starts)
        word_ends = np.repeat(ends, ends - starts)
        ngrams = [
            words.hash_of(char_positions, np.minimum(char_positions + n, word_ends))
            for n in NGRAM_LENGTHS
        ]
        buckets = [
            hash_to_buckets(feature, _FEATURE_BITS, salt)
            for salt, feature in enumerate(word_features + ngrams)
        ]
        self.per_word = np.array(buckets[: len(word_features)])
        self.per_letter = np.array(buckets[len(word_features) :])
        self.letter_bounds = arrays.lengths_to_offsets(ends - starts)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Score each label for each distinct word. ``weights`` has one row per feature bucket."""
        char_scores = sum(weights.take(buckets, axis=0) for buckets in self.per_letter)
        word_scores = sum(weights.take(buckets, axis=0) for buckets in self.per_word)
        return (
            word_scores + np.add.reduceat(char_scores, self.letter_bounds[:-1])
        ).T.copy()

    def of_words(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the given words' feature buckets and, for each, its word's index in ``word_ids``."""
        lengths = self.letter_bounds[word_ids + 1] - self.letter_bounds[word_ids]
        char_positions = arrays.ranges(self.letter_bounds[word_ids], lengths)
        word_indices = [np.arange(len(word_ids))] * len(self.per_word)
        word_indices += [arrays.lengths_to_sequence_ids(lengths)] * len(self.per_letter)
        buckets = [*self.per_word[:, word_ids], *self.per_letter[:, char_positions]]
        return np.concatenate(buckets), np.concatenate(word_indices)


def _build_language_segments(
    words: TokenizedBatch, labels: np.ndarray, language_names: pa.Array
) -> pa.Array:
    """Group consecutive words with the same label into segments within each text."""
    run_bounds = np.union1d(np.flatnonzero(np.diff(labels)) + 1, words.bounds)
    segment_offsets = np.searchsorted(run_bounds, words.bounds)
    text_starts = np.repeat(words.text_starts[:-1], np.diff(segment_offsets))
    segments = arrays.struct_array(
        start=words.starts[run_bounds[:-1]] - text_starts,
        end=words.ends[run_bounds[1:] - 1] - text_starts,
        lang=language_names.take(labels[run_bounds[:-1]]),
    )
    return arrays.list_array(segments, segment_offsets)


@dataclass(frozen=True)
class LanguageModel:
    """A trained CRF for language identification. Weights use 0.5 MB per language."""

    languages: list[str]
    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    def word_probabilities(self, words: TokenizedBatch) -> np.ndarray:
        """Return each word's marginal probabilities given its full text, one row per language."""
        if not self.languages:
            return np.zeros((1, len(words)))
        features = _Features(words, self.lexicon)
        potentials = scores_to_potentials(features.scores(self.weights))
        return label_probabilities(
            potentials, features.word_at, words.bounds, self.transitions
        )

    def identify(self, texts: pa.Array) -> pa.Array:
        """Return a ``LANGUAGE`` struct for each text."""
        words = TokenizedBatch(texts)
        language_names = pa.array([*self.languages, UNDETERMINED])
        probabilities = self.word_probabilities(words)
        n_words = np.diff(words.bounds)
        language_shares = arrays.sum_sequences(
            probabilities, words.bounds
        ) / np.maximum(n_words, 1)
        return arrays.struct_array(
            lang=language_names.take(
                np.where(n_words > 0, language_shares.argmax(0), len(self.languages))
            ),
            score=language_shares.max(0).round(5),
            n_words=n_words,
            segments=_build_language_segments(
                words, probabilities.argmax(0), language_names
            ),
        )


def _count_document_frequencies(
    texts: pa.Array, labels: pa.Array
) -> dict[str, np.ndarray]:
    """Compute the document frequency of each (word, label) pair in this batch."""
    words = TokenizedBatch(texts)
    text_ids = arrays.lengths_to_sequence_ids(np.diff(words.bounds))
    occurrences = pa.table(
        {
            "word": words.hashes().view(np.int64),
            "label": labels.take(text_ids),
            "text": text_ids,
        }
    )
    counts = occurrences.group_by(["word", "label"], use_threads=False).aggregate(
        [("text", "count_distinct")]
    )
    return dict(
        zip(
            ["word", "label", "texts"], (column.to_numpy() for column in counts.columns)
        )
    )


def _build_lexicon(sample: Sample, max_size: int) -> Lexicon:
    """Build a lexicon of the most frequent words that appear in at least three texts."""
    labelled_df = sample.rows.select("text", "label")
    frequencies_df = map_slices(
        labelled_df, _count_document_frequencies, "word bigint, label int, texts bigint"
    )
    dominant_label = F.max_by(
        "label", F.col("texts") * len(sample.labels) - F.col("label")
    )
    share_bin = F.floor(3.99 * F.max("texts") / F.sum("texts"))
    table = (
        frequencies_df.groupBy("word", "label")
        .agg(F.sum("texts").alias("texts"))
        .groupBy("word")
        .agg(
            F.sum("texts").alias("total"),
            (1 + 4 * dominant_label + share_bin).alias("entry"),
        )
        .where("total >= 3")
        .orderBy(F.desc("total"), "word")
        .limit(max_size)
        .toArrow()
    )
    return Lexicon(
        pd.Index(table["word"].to_numpy()), table["entry"].to_numpy().astype(np.int16)
    )


def _shuffle_word_runs(offsets: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return all word positions, shuffled in short runs of consecutive words."""
    run_bounds = np.union1d(
        np.flatnonzero(rng.random(offsets[-1]) < 1 / _RUN_WORDS), offsets
    )
    order = rng.permutation(len(run_bounds) - 1)
    return arrays.ranges(run_bounds[order], np.diff(run_bounds)[order])


class _AdaGrad:
    """A parameter array updated by AdaGrad, with per-parameter adaptive learning rates."""

    def __init__(self, *shape: int) -> None:
        self.values = np.zeros(shape, np.float32)
        self._squares = np.ones(shape, np.float32)

    def ascend(
        self, rows: np.ndarray | slice, gradient: np.ndarray, learning_rate: float
    ) -> None:
        """Apply one gradient ascent step to the given rows."""
        self._squares[rows] += gradient**2
        self.values[rows] += learning_rate * gradient / np.sqrt(self._squares[rows])


def _fit_shard(lexicon: Lexicon, n_labels: int, shard: pa.Table) -> pa.Table:
    """Maximise the conditional likelihood and return each label's weights followed by its transitions."""
    shard = shard.sort_by([("draw", "ascending"), ("label", "ascending")])
    words = TokenizedBatch(shard["text"].combine_chunks())
    rng = np.random.default_rng(0)
    features = _Features(words, lexicon)
    labels = np.repeat(shard["label"].to_numpy(), np.diff(words.bounds))
    weights = _AdaGrad(1 << _FEATURE_BITS, n_labels)
    transitions = _AdaGrad(n_labels, n_labels)
    n_batches = math.ceil(len(words) / _BATCH_WORDS)
    for _ in range(math.ceil(_MIN_STEPS / n_batches) if n_batches else 0):
        for batch in np.array_split(_shuffle_word_runs(words.bounds, rng), n_batches):
            buckets, word_indices = features.of_words(features.word_at[batch])
            scores = [
                np.bincount(word_indices, row)
                for row in weights.values.take(buckets, axis=0).T
            ]
            chain_offsets = arrays.chunk_offsets(
                np.array([0, len(batch)]), _TRAINING_CHAIN_WORDS
            )
            expected, expected_pairs = forward_backward(
                scores_to_potentials(np.array(scores)),
                np.arange(len(batch)),
                chain_offsets,
                transitions.values,
            )
            observed = np.eye(n_labels)[labels[batch]].T
            non_start_positions = np.setdiff1d(
                np.arange(len(batch)), chain_offsets, assume_unique=True
            )
            observed_pairs = (
                observed[:, non_start_positions - 1]
                @ observed[:, non_start_positions].T
            )
            transitions.ascend(
                slice(None), observed_pairs - expected_pairs, 4 * _LEARNING_RATE
            )
            bucket_indices, unique_buckets = pd.factorize(buckets)
            gradient = [
                np.bincount(bucket_indices, error[word_indices])
                for error in observed - expected
            ]
            weights.ascend(unique_buckets, np.array(gradient).T, _LEARNING_RATE)
    parameters = np.hstack([weights.values.T, transitions.values])
    return pa.table(
        {"label": np.arange(n_labels), "fitted": [row.tobytes() for row in parameters]}
    )


def _fit_crf(sample: Sample, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """Fit a CRF to each shard of the sample and return the averaged weights and transitions."""
    n_labels = len(sample.labels)
    n_shards = sample.n_bytes // _SHARD_BYTES + 1
    schema = "label bigint, fitted binary"

    def deserialize_parameters(table: pa.Table) -> np.ndarray:
        values = np.frombuffer(b"".join(table["fitted"].to_pylist()), np.float32)
        return values.reshape(-1, (1 << _FEATURE_BITS) + n_labels)

    def fit(shard: pa.Table) -> pa.Table:
        return _fit_shard(lexicon, n_labels, shard)

    def average_parameters(shard_params: pa.Table) -> pa.Table:
        mean = (
            deserialize_parameters(shard_params)
            .mean(0, dtype=np.float64)
            .astype(np.float32)
        )
        return pa.table(
            {"label": shard_params["label"][:1], "fitted": [mean.tobytes()]}
        )

    shard_params_df = sample.rows.groupBy(F.pmod("draw", F.lit(n_shards))).applyInArrow(
        fit, schema
    )
    mean_params = (
        shard_params_df.groupBy("label")
        .applyInArrow(average_parameters, schema)
        .toArrow()
        .sort_by("label")
    )
    weights, transitions = np.hsplit(
        deserialize_parameters(mean_params), [1 << _FEATURE_BITS]
    )
    return weights.T.copy(), transitions.copy()


def fit_language_model(
    labelled_df: DataFrame,
    *,
    text_col: str = "text",
    label_col: str = "lang",
    sample_size: int = 1000,
    lexicon_size: int = 200_000,
) -> LanguageModel:
    """Train on at most ``sample_size`` distinct, untruncated texts per language.

    Rows with a null text or language are ignored. The lexicon has at most ``lexicon_size`` words.
    """
    with labelled_sample(
        labelled_df, as_valid_utf8(text_col), as_valid_utf8(label_col), sample_size
    ) as sample:
        lexicon = _build_lexicon(sample, lexicon_size)
        return LanguageModel(sample.labels, lexicon, *_fit_crf(sample, lexicon))


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text_col: str = "text",
    output_col: str = "language",
    keep: KeepColumns = None,
) -> DataFrame:
    """Add a struct column with ``lang``, ``score``, ``n_words`` and ``segments`` for each full text.

    The score is the expected fraction of words in the predicted language; ties go to the first
    language by name. Segments are runs of words in the same language, with code point offsets.
    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    has no languages.
    """
    return annotate(
        docs, [as_valid_utf8(text_col)], model.identify, output_col, LANGUAGE, keep
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    *,
    min_score: float = 0.4,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows whose predicted language is in ``languages`` and scores at least ``min_score``.

    Rows are returned unchanged. ``languages`` defaults to all of the model's languages. Texts with
    no letters are always dropped. If the model has no languages, all other texts are kept.
    """
    language_col = unique_column_name(docs, "language")
    prediction = named(language_col)
    condition = prediction["n_words"] > 0
    if model.languages:
        allowed_languages = model.languages if languages is None else languages
        condition &= prediction["lang"].isin(allowed_languages) & (
            prediction["score"] >= min_score
        )
    identified_df = identify_language(
        docs, model, text_col=text_col, output_col=language_col
    )
    return identified_df.where(condition).drop(language_col)
