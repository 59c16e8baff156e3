"""Tests for benchmark decontamination, checked against a brute-force sliding-window search."""

from __future__ import annotations

import random
import re

import pytest

from storelens.llm import expected_sql
from storelens.llm.corpus import read_corpus_table
from storelens.llm.decontamination import (
    LeakLimits,
    decontaminate,
    find_benchmark_overlap,
)
from storelens.llm.queries import query_benchmark_overlap
from storelens.llm.suffix_automaton import BenchmarkItem, SuffixAutomaton
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    collect_ordered_by_id,
    documents,
)

# A synthetic 12-word benchmark question.
BENCHMARK_QUESTION = "Which planet of the solar system has the most moons, and why?"


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(1)


def tokenize_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def brute_force_overlap(text, items, limits):
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item_text)) for item_id, item_text in items
    ):
        size = limits.window(len(item_words))
        windows = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        }
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in windows:
                matched_positions.update(range(start, start + size))
                matched_ids.add("" if item_id is None else str(item_id))
    return len(words), len(matched_positions), sorted(matched_ids)


@pytest.mark.parametrize("seed", range(40))
def test_automaton_finds_all_windows_and_longest_match(seed):
    rng = random.Random(seed)
    sequences = [bytes(rng.choices(range(3), k=rng.randint(1, 14))) for _ in range(6)]
    items = [
        BenchmarkItem(str(n), list(words), min(len(words), 4))
        for n, words in enumerate(sequences)
    ]
    automaton = SuffixAutomaton(items)
    text = bytes(rng.choices(range(4), k=200))
    matches = set()
    for end, match_length, state, window in automaton.scan(list(text)):
        matches.update((end, item_id) for item_id in automaton.owners(state, window))
        lengths = range(1, end + 1)
        assert match_length == max(
            n for n in lengths if any(text[end - n : end] in s for s in sequences)
        )
    assert matches == {
        (end, item.item_id)
        for item in items
        for end in range(item.window, len(text) + 1)
        if text[end - item.window : end] in bytes(item.words)
    }


@pytest.mark.parametrize(
    "limits",
    [
        LeakLimits(),
        LeakLimits(min_words=8, min_coverage=0.6),
        LeakLimits(block_bytes=100, blocks_per_pass=2),
    ],
    ids=["default", "coverage", "several_passes"],
)
def test_overlap_matches_brute_force(spark, limits):
    rng = random.Random(1)

    def generate_text(n_words):
        return "".join(rng.choice(["a ", "B, ", "É\n", "b-"]) for _ in range(n_words))

    items = [(item_id, generate_text(rng.randint(6, 30))) for item_id in range(12)]
    items += [
        (3, generate_text(9)),
        (20, None),
        (21, "?!"),
        (22, "SAME"),
        (None, "漢字"),
        items[0],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng.randint(1, 90)) for _ in range(60)),
        generate_text(5000),
    ]
    overlap_df = find_benchmark_overlap(
        documents(spark, texts), benchmark(spark, items), limits
    )
    assert [
        (row.n_words, row.n_hit, row["items"])
        for row in collect_ordered_by_id(overlap_df, "overlap")
    ] == [brute_force_overlap(text, items, limits) for text in texts]


def test_window_does_not_cross_document_boundaries(spark):
    split_question_df = documents(
        spark, [BENCHMARK_QUESTION[:26], BENCHMARK_QUESTION[26:]]
    ).coalesce(1)
    overlap_df = find_benchmark_overlap(
        split_question_df, benchmark(spark, [(1, BENCHMARK_QUESTION)])
    )
    assert [row.n_hit for row in collect_ordered_by_id(overlap_df, "overlap")] == [0, 0]


def test_removes_leaked_spans_and_drops_mostly_contaminated_documents(spark):
    clean_text = "Ça c'est mon texte à moi, rien qu'à moi, et il est long."
    nine_words = " ".join(BENCHMARK_QUESTION.split()[:9])
    texts = [
        f"{clean_text} {BENCHMARK_QUESTION.upper()} {clean_text}",
        f"Quiz: {BENCHMARK_QUESTION}",
        nine_words,
        None,
    ]
    cleaned_df = decontaminate(
        documents(spark, texts), benchmark(spark, [(1, BENCHMARK_QUESTION)])
    )
    assert sorted(cleaned_df.collect()) == [
        (0, f"{clean_text} …? {clean_text}"),
        (2, nine_words),
        (3, None),
    ]


def test_empty_benchmark_yields_no_overlap(spark):
    overlap_df = find_benchmark_overlap(
        documents(spark, [BENCHMARK_QUESTION]), benchmark(spark, [])
    )
    assert collect_ordered_by_id(overlap_df, "overlap") == [(12, 0, 0, [], [], None)]


def test_overlap_query_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    tables = {
        name: read_corpus_table(spark, data_dir, name)
        for name in ("documents", "benchmark")
    }
    result_df = query_benchmark_overlap(spark, data_dir)
    assert_matches_corpus_sql(result_df, expected_sql.BENCHMARK_OVERLAP, **tables)
    assert not result_df.filter("contaminated").isEmpty()
