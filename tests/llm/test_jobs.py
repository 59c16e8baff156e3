"""CLI tests for the corpus jobs. All email addresses, keys and conversation turns are synthetic."""

from __future__ import annotations

import random

import pytest

from storelens.llm.__main__ import main
from storelens.llm.pieces import decode_pieces, load_vocabulary
from tests.comparing import assert_rows
from tests.llm.samples import collect_ordered_by_id, prose

BENCHMARK_QUESTION = "which of the animals in the woods is not a friend of the fox"


@pytest.fixture
def table(spark, tmp_path):
    def write_table(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
            str(tmp_path / name)
        )
        return str(tmp_path / name)

    return write_table


def test_pipeline_converts_html_pages_to_token_ids(spark, table, out):
    rng = random.Random(16)
    english_a, english_b, german = (prose(lang, 80, rng) for lang in ("en", "en", "de"))
    texts = [
        english_a,
        english_a,
        german,
        f"{english_b}<p>{BENCHMARK_QUESTION}<p>jo@example.org token=abc123xyz",
    ]
    pages = [
        (n, f"<nav>Home</nav><article><p>{text}</article>")
        for n, text in enumerate(texts)
    ]
    docs_path = table("pages", pages, "doc_id long, html string")
    labelled_path = table(
        "labelled", [(english_a, "en"), (german, "de")], "text string, lang string"
    )
    benchmark_path = table(
        "benchmark", [(1, BENCHMARK_QUESTION)], "item_id long, text string"
    )
    for command, *extra_args in [
        ["main-text"],
        ["language-filter", labelled_path, "--languages=en"],
        ["near-dedup", "--max-distance=3"],
        ["decontamination", benchmark_path],
        ["redaction"],
        ["piece-encoding", "--n-best=2"],
    ]:
        assert main([command, docs_path, *extra_args, str(out / command)]) == 0
        docs_path = str(out / command)
    token_ids_df = spark.read.parquet(docs_path).select("doc_id", "pieces.ids")
    decoded = collect_ordered_by_id(
        decode_pieces(token_ids_df, load_vocabulary()), "text"
    )
    assert decoded == [english_a, f"{english_b}\n…\n[EMAIL] [ASSIGN]"]


def test_formats_plain_messages_and_fails_if_output_exists(spark, table, out):
    schema = "conv_id long, turn long, role string, text string"
    command = [
        "chat-formatting",
        table("messages", [(1, 0, "user", "Hi")], schema),
        str(out),
    ]
    assert [main(command), main(command)] == [0, 1]
    formatted_df = spark.read.parquet(str(out)).select("formatted")
    assert_rows(formatted_df, [("<|im_start|>user<|im_sep|>Hi<|im_end|>\n",)])


def test_cosine_threshold_is_configurable(spark, table, out):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 1.0])]
    vectors_path = table("vectors", rows, "vec_id long, embedding array<double>")
    assert main(["embedding-groups", vectors_path, str(out), "--threshold=0.7"]) == 0
    assert_rows(spark.read.parquet(str(out)), [(1, 1, 1, True), (2, 1, 1, False)])


def test_toxicity_job_scores_unlabelled_documents(spark, table, out):
    rows = [(1, "you idiot"), (2, "thank you"), (3, None)]
    docs_path = table("docs", rows, "doc_id long, text string")
    labels_path = table("labels", [(1, 1), (2, 0)], "doc_id long, toxic int")
    assert main(["toxicity-scores", docs_path, labels_path, str(out)]) == 0
    scores = collect_ordered_by_id(spark.read.parquet(str(out)), "score")
    assert len(scores) == 3 and all(0 <= score <= 1 for score in scores)
