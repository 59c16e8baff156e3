"""Tests for the toxicity and language classifiers, using holdout metrics and brute-force checks."""

from __future__ import annotations

import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from storelens.llm.corpus import (
    is_language_holdout,
    is_toxicity_holdout,
    read_corpus_table,
)
from storelens.llm.crf import (
    forward_backward,
    label_probabilities,
    scores_to_potentials,
)
from storelens.llm.language_id import (
    filter_by_language,
    fit_language_model,
    identify_language,
)
from storelens.llm.queries import query_language, query_toxicity
from storelens.llm.sampling import labelled_sample
from storelens.llm.toxicity import fit_toxicity_model, score_toxicity
from storelens.llm.words import TokenizedBatch
from tests.comparing import assert_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    PROSE,
    collect_ordered_by_id,
    documents,
    prose,
    write_tables,
)


def labels(spark, values):
    return spark.createDataFrame(
        list(enumerate(values)), "doc_id long, toxic int"
    ).coalesce(1)


def insert_insults(text, insults, rng):
    words = text.split()
    for _ in range(max(2, len(words) // 40)):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


def test_word_hash_is_independent_of_position_and_case():
    first = TokenizedBatch(pa.array(["Été, 12 été", None, "́ x́y"]))
    second = TokenizedBatch(pa.array(["a longer text with ÉTÉ"]))
    assert first.bounds.tolist() == [0, 2, 2, 3]
    assert (
        first.hashes()[0]
        == first.hashes()[1]
        == second.hashes()[-1]
        != first.hashes()[2]
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(3000).selectExpr("string(id) AS text", "least(id % 40, 7) AS kind")
    samples = []
    for source_df in (df, df.repartition(3)):
        with labelled_sample(source_df, F.col("text"), F.col("kind"), 50) as sample:
            samples.append(sorted(sample.rows.collect()))
    counts = np.bincount([row.label for row in samples[0]])
    assert (
        samples[0] == samples[1]
        and len(counts) == 8
        and 30 <= counts.min() <= counts.max() == 50
    )


def test_duplicate_and_null_texts_do_not_cause_label_undersampling(spark):
    case_sql = "CASE id % 3 WHEN 0 THEN string(id % 5) WHEN 1 THEN if(id < 60, string(id), NULL)"
    df = spark.range(90_000).selectExpr(
        f"{case_sql} ELSE string(id % 1000) END AS text", "id % 3 k"
    )
    with labelled_sample(df, F.col("text"), F.col("k"), 50) as sample:
        counts = np.bincount([row.label for row in sample.rows.collect()], minlength=3)
    assert counts[:2].tolist() == [5, 20] and 25 <= counts[2] <= 50
    assert sample.totals == [30_000] * 3


def test_detects_sparse_unseen_insult_variants_in_long_text(spark):
    # The insults are made-up words.
    rng = random.Random(8)
    seen = ["blorkish", "blorked", "zounder"]
    unseen = ["BLORKING"]
    clean_texts = [prose("en", rng.randint(20, 400), rng) for _ in range(200)]
    toxic_texts = [insert_insults(text, seen, rng) for text in clean_texts[150:]]
    train_df = documents(
        spark, [*clean_texts[:150], *toxic_texts, None, "blorked", "blorked"]
    )
    model = fit_toxicity_model(
        train_df, labels(spark, [0] * 150 + [1] * 51 + [None, 7])
    )
    holdout_texts = [prose("en", n_words, rng) for n_words in (10, 100, 50_000)]
    texts = [
        *(insert_insults(text, unseen, rng) for text in holdout_texts),
        *holdout_texts,
        *EDGE_CASE_TEXTS,
    ]
    predictions = collect_ordered_by_id(
        score_toxicity(documents(spark, texts), model), "toxicity"
    )
    assert all(0.5 < row.score <= 1 for row in predictions[:3])
    assert all(0 <= row.score < 0.5 for row in predictions[3:])
    assert predictions[6].log_ratio == predictions[7].log_ratio == 0


@pytest.mark.parametrize(
    ("values", "score"),
    [([], 1 / 3), ([0, 0], 1 / 7), ([1, 1], 5 / 7), ([0, 1], 1 / 2)],
)
def test_toxicity_score_falls_back_to_class_prior_without_evidence(
    spark, values, score
):
    docs_df = documents(spark, ["one", "two", None])
    scored_df = score_toxicity(
        docs_df, fit_toxicity_model(docs_df, labels(spark, values))
    )
    assert [
        row.score for row in collect_ordered_by_id(scored_df, "toxicity")
    ] == pytest.approx([score] * 3)


def test_toxicity_meets_holdout_recall_and_precision_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = read_corpus_table(spark, data_dir, "labels")
    holdout = (
        query_toxicity(spark, data_dir)
        .join(labels_df, "doc_id")
        .filter("held_out")
        .collect()
    )
    true_positives = sum(row.predicted and row.toxic for row in holdout)
    assert true_positives >= 0.85 * sum(row.toxic for row in holdout)
    assert true_positives >= 0.9 * sum(row.predicted for row in holdout)


@pytest.mark.parametrize(
    ("query", "folds", "fold"), [(query_toxicity, 5, 0), (query_language, 4, 2)]
)
def test_holdout_labels_do_not_leak_into_training(
    spark, data_root, tmp_path, query, folds, fold
):
    data_dir = str(data_root / "sf0.001")
    lang = F.when(is_language_holdout(), "xx").otherwise(F.col("lang"))
    toxic = F.when(is_toxicity_holdout(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    corrupted_dir = write_tables(
        tmp_path,
        documents=read_corpus_table(spark, data_dir, "documents").withColumn(
            "lang", lang
        ),
        labels=read_corpus_table(spark, data_dir, "labels").withColumn("toxic", toxic),
    )
    rows = query(spark, data_dir).collect()
    assert_rows(query(spark, corrupted_dir), rows)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % folds == fold) for row in rows
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(9)
    scores = 2 * rng.normal(size=(3, 5))
    transitions = rng.normal(size=(3, 3))
    words = rng.integers(0, 5, 11)
    bounds = np.array([0, 4, 4, 5, 11])
    expected = np.zeros((3, 11))
    expected_pairs = np.zeros((3, 3))
    for start, end in zip(bounds, bounds[1:]):
        paths = np.array(list(itertools.product(range(3), repeat=end - start)), int)
        emission_scores = scores[paths, words[start:end]].sum(1)
        weights = np.exp(
            emission_scores + transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        for path, weight in zip(paths, weights / weights.sum()):
            expected[path, np.arange(start, end)] += weight
            np.add.at(expected_pairs, (path[:-1], path[1:]), weight)
    marginals, pairs = forward_backward(
        scores_to_potentials(scores), words, bounds, transitions
    )
    np.testing.assert_allclose(marginals, expected, atol=1e-5)
    np.testing.assert_allclose(pairs, expected_pairs, atol=1e-5)


@pytest.mark.parametrize("stride", [1, 7, 128])
@pytest.mark.parametrize(("evidence", "stickiness"), [(0.02, 8), (3, 2), (40, 40)])
def test_chunked_inference_matches_full_forward_backward(stride, evidence, stickiness):
    rng = np.random.default_rng(17)
    potentials = scores_to_potentials(evidence * rng.normal(size=(3, 50)))
    transitions = stickiness * np.eye(3) + rng.normal(size=(3, 3))
    sequences = rng.integers(0, 50, 900), np.array([0, 0, 1, 129, 129, 385, 900])
    np.testing.assert_allclose(
        label_probabilities(potentials, *sequences, transitions, stride),
        forward_backward(potentials, *sequences, transitions)[0],
        atol=1e-4,
    )


@pytest.fixture(scope="module")
def languages(spark):
    rng = random.Random(10)
    rows = [(prose(lang, 60, rng), lang) for lang in PROSE for _ in range(20)]
    rows += [(None, "en"), ("", "de"), ("unlabelled", None), rows[0]]
    return fit_language_model(spark.createDataFrame(rows, "text string, lang string"))


def test_segments_code_switched_text_at_language_boundaries(spark, languages):
    german = "Die anderen Hunde warten über dem Wald"
    french = "les chiens attendent dans la maison"
    text = f"{german}; {french}: {PROSE['en']}."
    (prediction,) = collect_ordered_by_id(
        identify_language(documents(spark, [text]), languages), "language"
    )
    segments = [
        (segment.lang, text[segment.start : segment.end])
        for segment in prediction.segments
    ]
    assert segments == [("de", german), ("fr", french), ("en", PROSE["en"])]
    assert prediction.lang == "en" and prediction.score == pytest.approx(
        1 - 13 / prediction.n_words, abs=0.03
    )


def test_labels_unknown_words_from_context_at_any_position(languages):
    german = PROSE["de"].split() * 20
    texts = [" ".join([*german[-length:], "ꙮ"]) for length in range(40, 300)]
    batch = TokenizedBatch(pa.array(texts))
    last_word_probs = languages.word_probabilities(batch)[:, batch.bounds[1:] - 1]
    assert (
        np.ptp(last_word_probs, axis=1).max() < 1e-4 and last_word_probs[0].min() > 0.6
    )


def test_scores_full_text_and_only_texts_without_letters_are_undetermined(
    spark, languages
):
    rng = random.Random(11)
    texts = [
        f"{prose('en', 20_000, rng)} {prose('fr', 30_000, rng)}",
        "12 ́",
        *EDGE_CASE_TEXTS,
    ]
    predictions = collect_ordered_by_id(
        identify_language(documents(spark, texts), languages), "language"
    )
    assert predictions[0].lang == "fr" and predictions[0].score == pytest.approx(
        0.6, abs=0.01
    )
    assert [(row.lang, row.score) for row in predictions[1:7]] == [("und", 0)] * 6
    assert all(row.lang in PROSE and 0 < row.score <= 1 for row in predictions[7:])


def test_filter_rejects_low_confidence_and_disallowed_languages(spark, languages):
    docs_df = documents(
        spark, [PROSE["en"], PROSE["de"], " ".join(PROSE.values()), "123", None]
    )
    assert collect_ordered_by_id(filter_by_language(docs_df, languages), "doc_id") == [
        0,
        1,
    ]
    assert collect_ordered_by_id(
        filter_by_language(docs_df, languages, ["de"]), "doc_id"
    ) == [1]


def test_model_without_labels_predicts_undetermined_and_keeps_prose(spark):
    docs_df = documents(spark, ["some words", "123"]).withColumn("lang", F.lit(None))
    model = fit_language_model(docs_df)
    predictions = collect_ordered_by_id(identify_language(docs_df, model), "language")
    assert [(row.lang, row.score) for row in predictions] == [("und", 0)] * 2
    assert collect_ordered_by_id(filter_by_language(docs_df, model), "doc_id") == [0]


def test_language_id_meets_holdout_accuracy_threshold(spark, sample_dir):
    labels_df = read_corpus_table(spark, sample_dir, "documents").select(
        "doc_id", "lang"
    )
    holdout = (
        query_language(spark, sample_dir)
        .join(labels_df, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert sum(row.lang == row.lang_pred for row in holdout) >= 0.98 * len(holdout) > 0
