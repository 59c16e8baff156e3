"""Tests that text analyses stay within a limit on shuffle bytes per counted word."""

from __future__ import annotations

import random
import string
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from storelens.models.topics import extract_review_topics
from storelens.plans.wording import find_similar_apps_by_reviews
from tests.building import create_df, listing, review


@pytest.fixture
def shuffled_bytes(spark, monkeypatch, settings):
    """Disable auto-broadcast joins and return a function that reports the test's shuffle bytes."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir.getPath()) for local_dir in disk_manager.localDirs()]
    file_sizes = {}
    original_write = DataFrameWriter.parquet

    def measure_shuffle_bytes():
        for path in (
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                file_sizes[path] = path.stat().st_size
        return sum(file_sizes.values())

    # Spark cleans up shuffle files asynchronously, so record their sizes after each write.
    def write_and_measure(writer, path):
        original_write(writer, path)
        measure_shuffle_bytes()

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_measure)
    baseline_bytes = measure_shuffle_bytes()
    return lambda: measure_shuffle_bytes() - baseline_bytes


@pytest.fixture(scope="module")
def reviews():
    """Generate synthetic reviews that mix a shared vocabulary with words from each app's topic."""
    rng, rows = random.Random(5), []
    vocabulary = ["".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(190)]
    for app_index in range(400):
        topic_words = vocabulary[150 + app_index % 10 :: 10]
        for review_index in range(50):
            text = " ".join(
                rng.sample(vocabulary[:150], 8) + rng.sample(topic_words, 2)
            )
            rows.append(
                review(
                    f"Pocket Planner {app_index}", f"{(review_index % 3 - 1) / 2}", text
                )
            )
    return rows


def count_distinct_words(reviews, *group_keys):
    """Count the distinct words in each group of reviews and return the sum across groups."""
    pairs = (
        (row, word) for row in reviews for word in row["translated_review"].split()
    )
    return len({(word, *map(row.get, group_keys)) for row, word in pairs})


def test_similarity_search_avoids_shuffling_a_row_per_app_pair_and_word(
    spark, reviews, shuffled_bytes
):
    actual = find_similar_apps_by_reviews(
        create_df(spark, "app_reviews", reviews)
    ).collect()
    assert len(actual) == 5 * 400 and all(
        row.app[-1] == row.similar_app[-1] for row in actual
    )
    assert 0 < shuffled_bytes() / count_distinct_words(reviews, "app") < 250


def test_topic_extraction_shuffles_words_grouped_by_document(
    spark, reviews, shuffled_bytes
):
    listings = [
        listing(app, f"THEME_{app[-1]}") for app in {row["app"] for row in reviews}
    ]
    tables = create_df(spark, "apps", listings), create_df(
        spark, "app_reviews", reviews
    )
    actual = extract_review_topics(*tables, topics=10).collect()
    assert (
        len({row.topic for row in actual})
        == len({row.category for row in actual})
        == 10
    )
    assert [row.mentions for row in actual] == [2 * 50 * 40] * 10
    assert (
        0
        < shuffled_bytes() / count_distinct_words(reviews, "app", "sentiment_polarity")
        < 85
    )
