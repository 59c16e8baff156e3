"""End-to-end corpus pipeline tests. The email address and benchmark question are synthetic."""

from __future__ import annotations

import random

import corpus_pipeline
from storelens.llm.pieces import decode_pieces, load_vocabulary
from storelens.workspace import materialize
from tests.llm.samples import PROSE, collect_ordered_by_id, prose, write_tables

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_QUESTION = "which of the animals in the woods is not a friend of the fox"


def create_corpus(spark, data_dir, texts):
    rows = [
        (doc_id, text, lang, None, len(text or ""))
        for doc_id, (text, lang) in enumerate(texts)
    ]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(2)
    benchmark = spark.sql("SELECT 1 AS item_id, ? AS text", [BENCHMARK_QUESTION])
    return docs, write_tables(data_dir, documents=docs, benchmark=benchmark)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(14)
    clean = [(prose(lang, 80, rng), lang) for lang in PROSE for _ in range(6)]
    long_text, question_prefix, email_prefix = (
        prose("en", size, rng) for size in (20_000, 40, 40)
    )
    rejected = [(None, "en"), ("", None), ("12 34", "de")]
    duplicates = [clean[0], (long_text + " more", "en")]
    to_redact = [
        (f"{question_prefix} {BENCHMARK_QUESTION}", "en"),
        (f"{email_prefix} jo@example.org", None),
    ]
    texts = [
        *clean,
        (long_text, "en"),
        *to_redact,
        (BENCHMARK_QUESTION, "en"),
        *duplicates,
        *rejected,
    ]
    docs, data_dir = create_corpus(spark, tmp_path, texts)

    docs = docs.union(docs.filter("doc_id = 3")).selectExpr(
        "*", "1 AS key", "2 AS pieces"
    )
    row_counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, data_dir))
        assert (
            docs.dtypes == input_dtypes
            and docs.filter("n_chars != length(text)").isEmpty()
        )
        row_counts.append(docs.count())
    assert row_counts == [25, 22, 21, 21]
    expected = [
        *(text for text, _ in clean),
        long_text,
        f"{question_prefix} …",
        f"{email_prefix} [EMAIL]",
    ]
    assert collect_ordered_by_id(docs, "text") == expected
    decoded = decode_pieces(corpus_pipeline.run(spark, data_dir), load_vocabulary())
    assert collect_ordered_by_id(decoded, "text") == expected


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, create_corpus(spark, tmp_path, [])[1]).collect()
        == []
    )
