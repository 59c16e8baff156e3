"""Report queries that run each corpus operator on a full table and return one row per input row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import pii, secret_scan
from storelens.llm.corpus import (
    is_language_holdout,
    is_toxicity_holdout,
    read_corpus_table,
)
from storelens.llm.decontamination import find_benchmark_overlap
from storelens.llm.embedding_dedup import embedding_groups
from storelens.llm.html_text import extract_main_text
from storelens.llm.language_id import fit_language_model, identify_language
from storelens.llm.pieces import encode_pieces, load_vocabulary
from storelens.llm.simhash import assign_simhash_groups
from storelens.llm.toxicity import fit_toxicity_model, score_toxicity


def _format_spans(spans: Column) -> Column:
    def format_span(span: Column) -> Column:
        return F.concat_ws(":", span["kind"], span["start"], span["end"])

    return F.array_join(F.transform(spans, format_span), ",")


def _summarize_spans(spans: Column, kinds: Sequence[str]) -> list[Column]:
    """Return per-kind counts and a digest of the spans in ``kinds``, plus a list of all spans."""

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*selected_kinds))

    return [
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ],
        F.sha2(_format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        _format_spans(spans).alias("spans"),
    ]


def query_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and which items match."""
    docs = read_corpus_table(spark, data_dir, "documents")
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_benchmark_overlap(docs, benchmark, keep=["doc_id"]).select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
        (F.col("overlap.n_hit") > 0).alias("contaminated"),
    )


def query_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials and random-looking tokens in each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    findings_df = secret_scan.find_secrets(
        docs, secret_scan.fit_randomness_model(docs), keep=["doc_id"]
    )
    return findings_df.select(
        "doc_id", *_summarize_spans(F.col("secrets.spans"), list(secret_scan.RULES))
    )


def query_embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's near-duplicate count, its group and whether it is the representative."""
    return embedding_groups(read_corpus_table(spark, data_dir, "embeddings"))


def query_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~is_toxicity_holdout()
    )
    return score_toxicity(
        docs, fit_toxicity_model(docs, train_labels), keep=["doc_id"]
    ).select(
        "doc_id",
        is_toxicity_holdout().alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
        "toxicity.log_ratio",
    )


def query_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and near-duplicate group."""
    return assign_simhash_groups(read_corpus_table(spark, data_dir, "documents"))


def query_piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's four best segmentations and whether its encoding round-trips."""
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded_df = encode_pieces(docs, load_vocabulary(), keep=["doc_id"])
    n_pieces = F.size("pieces.ids").cast("bigint")
    return encoded_df.select("doc_id", n_pieces.alias("n_pieces"), "pieces.*")


def query_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the email and IP addresses, card and phone numbers, and other PII in each document."""
    findings_df = pii.find_personal_data(
        read_corpus_table(spark, data_dir, "documents"), keep=["doc_id"]
    )
    kinds = [recognizer.kind for recognizer in pii.RECOGNIZERS if recognizer.always]
    return findings_df.select(
        "doc_id", *_summarize_spans(F.col("personal_data.spans"), kinds)
    )


def query_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing navigation, ads and markup."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted_df = extract_main_text(pages, keep=["page_id", "url"])
    return extracted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def query_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout rows."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~is_language_holdout()))
    return identify_language(docs, model, keep=["doc_id"]).select(
        "doc_id",
        is_language_holdout().alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
        F.size("language.segments").cast("bigint").alias("n_segments"),
    )
