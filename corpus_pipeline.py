"""Five-stage pipeline from raw documents to token ids, with each stage materialized as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.corpus import is_language_holdout, read_corpus_table
from storelens.llm.decontamination import decontaminate
from storelens.llm.language_id import filter_by_language, fit_language_model
from storelens.llm.pieces import encode_pieces, load_vocabulary
from storelens.llm.pii import redact_personal_data
from storelens.llm.simhash import drop_near_duplicates
from storelens.workspace import materialize, release


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters or has no identifiable language."""
    return filter_by_language(
        docs, fit_language_model(docs.filter(~is_language_holdout()))
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in the ``benchmark`` table and drop mostly contaminated documents."""
    return _recompute_n_chars(
        decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. No documents are dropped."""
    return _recompute_n_chars(redact_personal_data(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and next-best segmentations, verified by decoding them."""
    encoded_df = encode_pieces(
        docs, load_vocabulary(), keep=["doc_id", "lang", "source"]
    )
    n_pieces = F.size("pieces.ids").cast("bigint")
    return encoded_df.select(
        "doc_id", "lang", "source", n_pieces.alias("n_pieces"), "pieces.*"
    )


STAGES = [
    ("language_id", keep_identified),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("pii_redaction", mask_personal_data),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input yields no rows.

    Each stage writes to the shared checkpoint directory, so losing an executor only reruns tasks of
    the current stage. A stage's output is released once the next stage has been written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpoints = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        release(*checkpoints)
        checkpoints = [docs]
    return docs
