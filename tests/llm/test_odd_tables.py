"""Contract tests for row-wise operators: nulls, duplicates, empty input and passthrough columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from storelens.llm.decontamination import decontaminate, find_benchmark_overlap
from storelens.llm.html_text import extract_main_text
from storelens.llm.language_id import (
    filter_by_language,
    fit_language_model,
    identify_language,
)
from storelens.llm.pieces import encode_pieces, load_vocabulary
from storelens.llm.pii import find_personal_data, redact_personal_data
from storelens.llm.secret_scan import find_secrets, fit_randomness_model, redact_secrets
from storelens.llm.simhash import with_fingerprint
from storelens.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.samples import EDGE_CASE_TEXTS, PROSE, collect_ordered_by_id, documents

ANNOTATORS = [
    find_benchmark_overlap,
    find_secrets,
    score_toxicity,
    with_fingerprint,
    encode_pieces,
    find_personal_data,
    extract_main_text,
    identify_language,
]
CLEANERS = [decontaminate, redact_secrets, redact_personal_data, filter_by_language]
CONFLICTING_COLUMNS = [
    "_0",
    "result",
    "a.b",
    "found",
    "overlap",
    "secrets",
    "personal_data",
    "LANGUAGE",
]


@pytest.fixture(scope="module")
def arguments(spark):
    """Map operators to the extra arguments they take after the documents DataFrame."""
    rows = [
        (doc_id, text, lang, doc_id % 2)
        for doc_id, (lang, text) in enumerate(PROSE.items())
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, toxic int"
    )
    benchmark = spark.sql("SELECT 1 AS item_id, 'no such words' AS text")
    randomness_model = fit_randomness_model(docs)
    language_model = fit_language_model(docs)
    return {
        **dict.fromkeys([find_benchmark_overlap, decontaminate], [benchmark]),
        **dict.fromkeys([find_secrets, redact_secrets], [randomness_model]),
        **dict.fromkeys([identify_language, filter_by_language], [language_model]),
        score_toxicity: [fit_toxicity_model(docs, docs)],
        encode_pieces: [load_vocabulary()],
    }


def add_conflicting_columns(docs):
    return docs.select(
        "*",
        F.col("text").alias("html"),
        *(F.lit(1).alias(n) for n in CONFLICTING_COLUMNS),
    )


@pytest.mark.parametrize("operator", ANNOTATORS)
def test_annotator_adds_one_column_regardless_of_batch_size(
    spark, arguments, settings, operator
):
    texts = [*EDGE_CASE_TEXTS, (PROSE["fr"] + "\n") * 8000, "after the long one"]
    invalid_utf8_df = spark.sql("SELECT 99L, CAST(X'61FF62' AS STRING)")
    docs = add_conflicting_columns(documents(spark, texts).union(invalid_utf8_df))

    def annotate(df):
        input_df = df.withColumn("OUT", F.lit(0))
        return operator(input_df, *arguments.get(operator, []), output_col="out")

    batched_rows = sorted(annotate(docs).collect())
    assert [row[:-1] for row in batched_rows] == sorted(docs.collect())
    assert (
        batched_rows[0].out == batched_rows[1].out
        and batched_rows[7].out == batched_rows[8].out
    )
    assert annotate(docs.limit(0)).collect() == []

    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    assert collect_ordered_by_id(annotate(docs.filter("doc_id < 6")), "out") == [
        row.out for row in batched_rows[:6]
    ]


@pytest.mark.parametrize("operator", CLEANERS)
def test_cleaner_preserves_clean_rows_and_conflicting_columns(
    spark, arguments, operator
):
    docs = add_conflicting_columns(documents(spark, list(PROSE.values())))
    duplicated_df = docs.union(docs)
    cleaned_df = operator(duplicated_df, *arguments.get(operator, []))
    assert cleaned_df.columns == docs.columns and sorted(
        cleaned_df.collect()
    ) == sorted(duplicated_df.collect())
