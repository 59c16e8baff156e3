"""Jobs that read Parquet tables, apply a corpus operator and write the result to Parquet.

``docs`` is a table with ``doc_id`` and ``text`` columns. Cleaning jobs preserve all of its columns,
so they can be chained. Every job fails fast if there is a conflict at its output path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.llm.chat import format_conversations, with_text_as_parts
from storelens.llm.decontamination import LeakLimits, decontaminate
from storelens.llm.embedding_dedup import embedding_groups
from storelens.llm.html_text import extract_main_text
from storelens.llm.language_id import filter_by_language, fit_language_model
from storelens.llm.pieces import encode_pieces, load_vocabulary
from storelens.llm.pii import redact_personal_data
from storelens.llm.secret_scan import fit_randomness_model, redact_secrets
from storelens.llm.simhash import SimHashConfig, drop_near_duplicates
from storelens.llm.toxicity import fit_toxicity_model, score_toxicity
from storelens.sinks.output import validate_output_path, write_table


def _read_inputs(
    spark: SparkSession, output: str, replace: bool, *paths: str
) -> list[DataFrame]:
    validate_output_path(spark, output, *paths, replace=replace)
    return [spark.read.parquet(path) for path in paths]


def _columns_except(rows: DataFrame, excluded_col: str) -> list[str]:
    return [column for column in rows.columns if column != excluded_col]


def run_main_text(
    spark: SparkSession, pages: str, output: str, *, replace: bool = False
) -> DataFrame:
    """Replace each page's ``html`` with its main ``text``, one line per block."""
    (pages_df,) = _read_inputs(spark, output, replace, pages)
    extracted_df = extract_main_text(
        pages_df, separator="\n", keep=_columns_except(pages_df, "html")
    )
    return write_table(extracted_df, output, replace)


def run_language_filter(
    spark: SparkSession,
    docs: str,
    labelled: str,
    output: str,
    *,
    languages: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Keep documents that have a clear dominant language.

    The model is trained on the ``text`` and ``lang`` columns of the ``labelled`` table. Pass a
    comma-separated list as ``languages`` to keep only those languages.
    """
    docs_df, labelled_df = _read_inputs(spark, output, replace, docs, labelled)
    model = fit_language_model(labelled_df)
    requested_languages = languages.split(",") if languages else None
    if unknown := sorted(set(requested_languages or []) - set(model.languages)):
        raise ValueError(f"{labelled} has no text in {', '.join(unknown)}")
    return write_table(
        filter_by_language(docs_df, model, requested_languages), output, replace
    )


def run_near_dedup(
    spark: SparkSession,
    docs: str,
    output: str,
    *,
    rules: SimHashConfig = SimHashConfig(),
    replace: bool = False,
) -> DataFrame:
    """Deduplicate documents, keeping one per group of exact or near duplicates."""
    (docs_df,) = _read_inputs(spark, output, replace, docs)
    return write_table(drop_near_duplicates(docs_df, rules), output, replace)


def run_embedding_groups(
    spark: SparkSession,
    vectors: str,
    output: str,
    *,
    threshold: float = 0.9,
    replace: bool = False,
) -> DataFrame:
    """Group (``vec_id``, ``embedding``) rows whose cosine similarity is at least ``threshold``."""
    (vectors_df,) = _read_inputs(spark, output, replace, vectors)
    return write_table(embedding_groups(vectors_df, threshold), output, replace)


def run_decontamination(
    spark: SparkSession,
    docs: str,
    benchmark: str,
    output: str,
    *,
    limits: LeakLimits = LeakLimits(),
    replace: bool = False,
) -> DataFrame:
    """Remove benchmark passages from documents and drop documents that are mostly contaminated."""
    docs_df, benchmark_df = _read_inputs(spark, output, replace, docs, benchmark)
    return write_table(decontaminate(docs_df, benchmark_df, limits), output, replace)


def run_redaction(
    spark: SparkSession,
    docs: str,
    output: str,
    *,
    secrets: bool = True,
    replace: bool = False,
) -> DataFrame:
    """Replace PII and, optionally, secrets with placeholders."""
    (docs_df,) = _read_inputs(spark, output, replace, docs)
    if secrets:
        docs_df = redact_secrets(docs_df, fit_randomness_model(docs_df))
    return write_table(redact_personal_data(docs_df), output, replace)


def run_toxicity_scores(
    spark: SparkSession, docs: str, labels: str, output: str, *, replace: bool = False
) -> DataFrame:
    """Train on the ``labels`` table (``doc_id``, ``toxic``) and score every document's toxicity."""
    docs_df, labels_df = _read_inputs(spark, output, replace, docs, labels)
    scored_df = score_toxicity(
        docs_df, fit_toxicity_model(docs_df, labels_df), keep=["doc_id"]
    )
    return write_table(scored_df.select("doc_id", "toxicity.*"), output, replace)


def run_chat_formatting(
    spark: SparkSession, messages: str, output: str, *, replace: bool = False
) -> DataFrame:
    """Format messages (``conv_id``, ``turn``, ``role``, and ``parts`` or ``text``) for training."""
    (messages_df,) = _read_inputs(spark, output, replace, messages)
    normalized_df = (
        messages_df
        if "parts" in messages_df.columns
        else with_text_as_parts(messages_df)
    )
    return write_table(format_conversations(normalized_df), output, replace)


def run_piece_encoding(
    spark: SparkSession,
    docs: str,
    output: str,
    *,
    tokenizer: str | None = None,
    n_best: int = 4,
    replace: bool = False,
) -> DataFrame:
    """Tokenize documents using a SentencePiece model file, replacing ``text`` with ``pieces``."""
    (docs_df,) = _read_inputs(spark, output, replace, docs)
    encoded_df = encode_pieces(
        docs_df,
        load_vocabulary(tokenizer),
        n_best,
        keep=_columns_except(docs_df, "text"),
    )
    return write_table(encoded_df, output, replace)
