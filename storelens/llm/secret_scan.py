"""Secret detection using regex rules and a token randomness model.

Rules match secrets with a known format. For the rest, two character-level Markov models are trained
on labelled tokens, one on random strings and one on benign words and identifiers. A long token is
flagged as a secret if it is much more likely under the random model than under the benign one.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import arrays
from storelens.llm.batches import (
    KeepColumns,
    annotate,
    map_slices,
    as_valid_utf8,
    unique_column_name,
)
from storelens.llm.sampling import labelled_sample
from storelens.llm.spans import (
    FINDINGS_SCHEMA,
    Span,
    apply_redaction,
    build_findings_array,
    find_matching_rows,
    to_code_point_offsets,
    merge_spans,
)

# Maps each secret kind to (pattern, minimum length of capture group 1).
RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}

_ANY_RULE_PATTERN = "|".join(pattern for pattern, _ in RULES.values())

# Tokens are runs of these characters. Symbol 0 marks any other character and the start of a token.
_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_BYTE_TO_SYMBOL = bytes(_ALPHABET.find(chr(byte)) + 1 for byte in range(256))
_NUM_SYMBOLS = len(_ALPHABET) + 1

# Approximate number of observations a context needs to outweigh the lower-order estimate.
_PRIOR_STRENGTH = 64
# Uniform smoothing weight in each model, which limits the influence of a single rare character.
_NOISE = 0.05


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random vs. benign) of each symbol given the previous two."""

    log_ratios: np.ndarray

    def mean_ratios(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return each token's mean log-likelihood ratio per character."""
        ratios = self.log_ratios[_encode_trigrams(symbols, starts, ends)]
        return arrays.sum_sequences(
            ratios, arrays.lengths_to_offsets(ends - starts)
        ) / (ends - starts)


def _encode_trigrams(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Encode each character and the previous two in its token as an integer trigram id."""
    positions = arrays.ranges(starts, ends - starts)
    prev1 = symbols[positions - 1].astype(np.int64)
    prev2 = np.where(prev1 > 0, symbols[positions - 2], 0).astype(np.int64)
    return (prev2 * _NUM_SYMBOLS + prev1) * _NUM_SYMBOLS + symbols[positions]


def _count_trigrams(tokens: pa.Array, is_random: pa.Array) -> dict[str, np.ndarray]:
    symbols, offsets = arrays.translate_bytes(tokens, _BYTE_TO_SYMBOL)
    labels = np.repeat(is_random.to_numpy().astype(np.int64), np.diff(offsets))[
        symbols > 0
    ]
    counts = np.bincount(
        labels * _NUM_SYMBOLS**3
        + _encode_trigrams(symbols, *arrays.find_true_runs(symbols > 0))
    )
    nonzero_indices = np.flatnonzero(counts)
    return {"cell": nonzero_indices, "n": counts[nonzero_indices]}


def _interpolate_probabilities(trigram_counts: np.ndarray) -> np.ndarray:
    """Return conditional trigram probabilities, interpolated with lower-order estimates."""
    uniform = estimate = np.full(_NUM_SYMBOLS, 1 / _NUM_SYMBOLS)
    for counts in (trigram_counts.sum((0, 1)), trigram_counts.sum(0), trigram_counts):
        context_counts = counts.sum(-1, keepdims=True)
        estimate = (counts + _PRIOR_STRENGTH * estimate) / (
            context_counts + _PRIOR_STRENGTH
        )
    return (1 - _NOISE) * estimate + _NOISE * uniform


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov models on the ``token`` and boolean ``is_random`` columns of all rows.

    Rows containing nulls are dropped. If either class has no samples, the model detects nothing.
    The model size depends only on the alphabet and is about one megabyte.
    """
    labelled_df = samples.select(
        as_valid_utf8("token"), F.col("is_random").cast("int")
    ).toDF("t", "label")
    partial_counts = map_slices(
        labelled_df.dropna(), _count_trigrams, "cell bigint, n bigint"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(2 * _NUM_SYMBOLS**3)
    counts[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    benign_counts, random_counts = counts.reshape(
        2, _NUM_SYMBOLS, _NUM_SYMBOLS, _NUM_SYMBOLS
    )
    log_ratios = np.log(
        _interpolate_probabilities(random_counts)
        / _interpolate_probabilities(benign_counts)
    )
    return RandomnessModel(
        (log_ratios * (benign_counts.any() and random_counts.any()))
        .astype(np.float32)
        .ravel()
    )


def _pick_option(selector: Column, *options: Column) -> Column:
    return F.get(F.array(*options), F.pmod(selector, len(options)).cast("int"))


def random_tokens(spark: SparkSession, count: int = 30_000) -> DataFrame:
    """Generate a ``token`` column of deterministic pseudo-random strings in common key formats."""
    digest = F.sha2(F.col("id").cast("string"), 256)
    base64 = F.base64(F.unhex(digest))
    base62 = F.translate(base64, "+/", "")
    url_safe = F.translate(base64, "+/", "-_")
    encodings = [
        digest,
        F.upper(digest),
        base64,
        url_safe,
        base62,
        F.upper(base62),
        F.lower(base62),
    ]
    return spark.range(count).select(
        _pick_option(F.col("id"), *encodings).alias("token")
    )


def extract_benign_tokens(texts: DataFrame) -> DataFrame:
    """Extract word-like tokens and phrases formatted as identifiers from ``text`` into ``token``.

    Tokens in any other format are excluded because they might be secrets.
    """
    token_char = "[A-Za-z0-9+/_-]"
    word = "[A-Za-z][a-z]{1,20}"
    identifier_part = "([A-Za-z][a-z]*+([A-Z][a-z]{2,}+)*+[0-9]{0,4}|[A-Z]++|[0-9]++)"

    def extract_matches(pattern: str) -> DataFrame:
        bounded_pattern = F.lit(f"(?<!{token_char}){pattern}(?!{token_char})")
        return texts.select(
            F.explode(F.regexp_extract_all("text", bounded_pattern, 0)).alias("token")
        )

    tokens = extract_matches(token_char + "{2,64}+").distinct()
    styles = [F.translate("token", " ", separator) for separator in "_-/"]
    pascal_case = F.translate(F.initcap("token"), " ", "")
    suffix = F.pmod(F.hash("token"), 1000)
    styles += [
        F.upper(styles[0]),
        pascal_case,
        F.concat(pascal_case, suffix.cast("string")),
    ]
    identifiers = extract_matches(f"{word} {word} {word}").select(
        _pick_option(F.xxhash64("token"), *styles)
    )
    return tokens.filter(
        F.col("token").rlike(f"^{identifier_part}([_/-]{identifier_part}){{0,7}}$")
    ).union(identifiers)


def fit_randomness_model(
    docs: DataFrame, *, text_col: str = "text", sample_size: int = 1000
) -> RandomnessModel:
    """Train the model without manual labels, using at most ``sample_size`` corpus texts."""
    with labelled_sample(
        docs, as_valid_utf8(text_col), F.lit(0), sample_size
    ) as sample:
        benign_df = extract_benign_tokens(sample.rows).withColumn(
            "is_random", F.lit(False)
        )
        random_df = random_tokens(docs.sparkSession).withColumn(
            "is_random", F.lit(True)
        )
        return train_randomness_model(benign_df.unionByName(random_df))


def _find_rule_based_spans(text: str) -> list[Span]:
    return [
        Span(kind, *match.span(), 1.0)
        for kind, (pattern, min_length) in RULES.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    *,
    min_length: int = 16,
    min_ratio: float = 0.5,
    text_col: str = "text",
    output_col: str = "secrets",
    keep: KeepColumns = None,
) -> DataFrame:
    """Scan each full text for secrets and add the detected ``spans`` and the ``redacted`` text.

    Every ``RULES`` match is reported with its rule's kind. Other tokens are reported as ``random``
    if they reach ``min_length`` characters and a per-character log-likelihood ratio of
    ``min_ratio``. Spans are sorted by start offset, then by rule order. A null, empty or
    secret-free text has no spans and a null ``redacted``.
    """

    def iter_findings(texts: pa.Array) -> Iterator[tuple[int, str, list[Span]]]:
        symbols, text_offsets = arrays.translate_bytes(texts, _BYTE_TO_SYMBOL)
        starts, ends = arrays.find_true_runs(symbols > 0)
        candidate_indices = np.flatnonzero(ends - starts >= min_length)
        ratios = model.mean_ratios(
            symbols, starts[candidate_indices], ends[candidate_indices]
        )
        flagged_indices, ratios = (
            candidate_indices[ratios >= min_ratio],
            ratios[ratios >= min_ratio],
        )
        token_spans = np.column_stack([starts[flagged_indices], ends[flagged_indices]])
        row_offsets = np.searchsorted(token_spans[:, 0], text_offsets)
        candidate_rows = {
            *find_matching_rows(texts, _ANY_RULE_PATTERN),
            *np.flatnonzero(np.diff(row_offsets)).tolist(),
        }
        for row in candidate_rows:
            text, row_slice = texts[row].as_py(), slice(
                row_offsets[row], row_offsets[row + 1]
            )
            char_offsets = to_code_point_offsets(
                text, token_spans[row_slice] - text_offsets[row]
            ).tolist()
            random_spans = (
                Span("random", start, end, 1 / (1 + math.exp(-ratio)))
                for (start, end), ratio in zip(char_offsets, ratios[row_slice])
            )
            yield row, text, merge_spans(_find_rule_based_spans(text), random_spans)

    def scan_batch(texts: pa.Array) -> pa.Array:
        return build_findings_array(len(texts), iter_findings(texts))

    return annotate(
        docs, [as_valid_utf8(text_col)], scan_batch, output_col, FINDINGS_SCHEMA, keep
    )


def redact_secrets(
    docs: DataFrame, model: RandomnessModel, *, text_col: str = "text"
) -> DataFrame:
    """Replace secrets with placeholders such as ``[HEX]``, keeping all rows and columns."""
    findings_col = unique_column_name(docs, "secrets")
    findings_df = find_secrets(docs, model, text_col=text_col, output_col=findings_col)
    return apply_redaction(findings_df, text_col, findings_col)
