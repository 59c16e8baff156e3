"""Test that models beat their baselines on held-out rows, avoid leakage and can be reloaded."""

from __future__ import annotations

import itertools
import random
import string
from collections import Counter
from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from storelens import sql_fragments as sql
from storelens.models import (
    app_category,
    late_forecast,
    review_text,
    segments,
    star_rating,
    topics,
)
from storelens.models.evaluation import read_score
from storelens.plans.manipulation import compute_suspicious_review_scores
from storelens.sources.tables import get_table_path
from tests.building import (
    PADDING,
    create_df,
    listing,
    make_feed_review,
    review,
    utc,
    write_parquet_rows,
)
from tests.comparing import QUERIES, assert_rows, expected_sql, fetch_sql_rows

REVIEWS_WITH_TEXT_SQL = f"""
    SELECT {sql.trim("translated_review")} AS text, sentiment, polarity::DOUBLE
    FROM {sql.scored()} WHERE text NOT IN ('', 'nan')"""


def held_out(text):
    return len((text or "").strip(PADDING)) % 5 == 0


def has_held_out_text(row):
    return held_out(row["translated_review"])


def rmse(actual, predicted):
    return float(np.sqrt(np.mean(np.subtract(actual, predicted) ** 2)))


def compute_accuracy_and_baseline(pairs):
    majority_count = max(Counter(actual for actual, _ in pairs).values())
    correct_count = sum(actual == predicted for actual, predicted in pairs)
    return correct_count / len(pairs), majority_count / len(pairs)


def assert_score_recorded(spark, model_dir, row_count, score, baseline):
    assert read_score(spark, str(model_dir)).first()[1:] == pytest.approx(
        (row_count, score, baseline)
    )


@pytest.fixture
def tampered(sample_dir, tmp_path):
    """Return a function that copies a sample table, overriding values in matching rows."""

    def write_modified_copy(table_name, predicate, **overrides):
        rows = pq.read_table(get_table_path(sample_dir, table_name)).to_pylist()
        modified_rows = [row | overrides if predicate(row) else row for row in rows]
        return write_parquet_rows(
            tmp_path / "tampered.parquet", table_name, modified_rows
        )

    return write_modified_copy


def test_sentiment_classifier(spark, sample_dir, tampered, out):
    job = review_text.run_sentiment_classifier
    model_dir = str(out / "real")
    rows = job(spark, get_table_path(sample_dir, "app_reviews"), model_dir).collect()
    text_reviews = fetch_sql_rows(REVIEWS_WITH_TEXT_SQL, sample_dir)
    texts = {text for text, _, _ in text_reviews}
    assert sorted(row[:2] for row in rows) == [
        (text, held_out(text)) for text in sorted(texts)
    ]
    predictions = {row.review_text: row.predicted for row in rows}
    test_pairs = [
        (label, predictions[text])
        for text, label, _ in text_reviews
        if held_out(text) and label in review_text.LABELS
    ]
    score, baseline = compute_accuracy_and_baseline(test_pairs)
    assert score >= baseline + 0.25
    assert_score_recorded(spark, model_dir, len(test_pairs), score, baseline)

    unseen_df = create_df(
        spark, "said string", [("Really good!",), ("It is not good",)]
    )
    labels = review_text.predict_labels(model_dir, unseen_df, "said").collect()
    assert [row.predicted for row in labels] == ["Positive", "Negative"]

    modified_path = tampered("app_reviews", has_held_out_text, sentiment="Neutral")
    assert_rows(job(spark, modified_path, str(out / "other")), rows)


def test_polarity_regression(spark, sample_dir, tampered, out):
    job = review_text.run_polarity_regression
    model_dir = str(out / "real")
    rows = job(spark, get_table_path(sample_dir, "app_reviews"), model_dir).collect()
    text_reviews = fetch_sql_rows(REVIEWS_WITH_TEXT_SQL, sample_dir)
    unscored_counts = Counter(
        text for text, _, polarity in text_reviews if polarity is None
    )
    expected = {
        (text, held_out(text), unscored_counts[text]) for text, _, _ in text_reviews
    }
    assert sorted(row[:3] for row in rows) == sorted(expected)
    predictions = {row.review_text: row.predicted_polarity for row in rows}
    assert all(-1 <= polarity <= 1 for polarity in predictions.values())
    scored = [
        (text, polarity) for text, _, polarity in text_reviews if polarity is not None
    ]
    test_pairs = [
        (polarity, predictions[text]) for text, polarity in scored if held_out(text)
    ]
    actual, predicted = zip(*test_pairs)
    baseline = rmse(
        actual, np.mean([polarity for text, polarity in scored if not held_out(text)])
    )
    assert rmse(actual, predicted) <= 0.6 * baseline
    assert_score_recorded(
        spark, model_dir, len(actual), rmse(actual, predicted), baseline
    )

    unseen_df = create_df(
        spark, "said string", [("The app is excellent",), ("The app is awful",)]
    )
    positive, negative = review_text.predict_polarities(
        model_dir, unseen_df, "said"
    ).collect()
    assert positive.predicted_polarity > 0.5 and negative.predicted_polarity < -0.5

    modified_path = tampered("app_reviews", has_held_out_text, sentiment_polarity="1")
    rerun_df = job(spark, modified_path, str(out / "other")).select(
        "review_text", "predicted_polarity"
    )
    assert_rows(rerun_df, predictions.items())


def test_category_classifier(spark, sample_dir, tampered, out):
    job = app_category.run_category_classifier
    model_dir = str(out / "real")
    reviews_path = get_table_path(sample_dir, "app_reviews")
    result_df = job(spark, get_table_path(sample_dir, "apps"), reviews_path, model_dir)
    reference_sql = f"""
        SELECT app, category, length(app) % 5 = 0
        FROM (SELECT app FROM {sql.listings()} UNION SELECT app FROM {sql.scored()})
        LEFT JOIN {sql.categories()} USING (app) WHERE app <> ''"""
    assert_rows(result_df.drop("predicted"), fetch_sql_rows(reference_sql, sample_dir))
    rows = result_df.collect()
    assert {row.predicted for row in rows} <= {
        r.category for r in rows if not r.held_out
    } - {None}
    test_pairs = [
        (row.category, row.predicted) for row in rows if row.held_out and row.category
    ]
    score, baseline = compute_accuracy_and_baseline(test_pairs)
    assert score >= baseline + 0.5
    assert_score_recorded(spark, model_dir, len(test_pairs), score, baseline)

    unseen_df = create_df(spark, "app string", [("Zzz",)])
    reviews_df = create_df(
        spark, "app_reviews", [review("Zzz", "nan", "Lullaby and crayon are good")]
    )
    model = app_category.CategoryModel.load(spark, model_dir)
    predictions_df = model.predict(
        unseen_df, app_category.count_app_terms(unseen_df, reviews_df)
    )
    assert_rows(predictions_df, [("Zzz", "KIDS_AND_PARENTS")])

    modified_path = tampered("apps", lambda row: held_out(row["app"]), category="OTHER")
    rerun_df = job(spark, modified_path, reviews_path, str(out / "other"))
    assert_rows(
        rerun_df.select("app", "predicted"), [(row.app, row.predicted) for row in rows]
    )


def test_rating_imputation(spark, sample_dir, tampered, out):
    job = star_rating.run_rating_imputation
    model_dir = str(out / "real")
    reviews_path = get_table_path(sample_dir, "app_reviews")
    result_df = job(spark, get_table_path(sample_dir, "apps"), reviews_path, model_dir)
    reference_sql = f"""SELECT app, max({sql.stars()}), length(app) % 5 = 0
        FROM {sql.listings()} GROUP BY app"""
    assert_rows(
        result_df.drop("predicted_rating"), fetch_sql_rows(reference_sql, sample_dir)
    )
    rows = result_df.collect()
    assert all(1 <= row.predicted_rating <= 5 for row in rows)
    rated = [row for row in rows if row.rating]
    actual, predicted = zip(
        *[(row.rating, row.predicted_rating) for row in rated if row.held_out]
    )
    baseline = rmse(actual, np.mean([row.rating for row in rated if not row.held_out]))
    assert rmse(actual, predicted) <= 0.8 * baseline
    assert_score_recorded(
        spark, model_dir, len(actual), rmse(actual, predicted), baseline
    )

    input_dfs = create_df(spark, "apps", [{"app": "New"}]), create_df(
        spark, "app_reviews", []
    )
    features_df = star_rating.build_app_features(*input_dfs)
    prediction = star_rating.predict_ratings(
        star_rating.load_model(model_dir), features_df
    ).first()
    assert 3 < prediction.predicted_rating < 5

    modified_path = tampered("apps", lambda row: held_out(row["app"]), rating="1.0")
    rerun_df = job(spark, modified_path, reviews_path, str(out / "other")).select(
        "app", "predicted_rating"
    )
    assert_rows(rerun_df, [(row.app, row.predicted_rating) for row in rows])


def test_late_forecast(spark, sample_dir, tampered, out):
    job = late_forecast.run_late_forecast
    model_dir = str(out / "real")
    result_df = job(spark, get_table_path(sample_dir, "flights"), model_dir)
    valid_flights_sql = """FROM flights WHERE airport || airline IS NOT NULL AND month BETWEEN 1 AND 12
        AND n_flights > 0 AND n_late BETWEEN 0 AND n_flights"""
    late_pct_sql = "100 * sum(n_late) / sum(n_flights)"
    ((latest_year,),) = fetch_sql_rows(
        f"SELECT max(year) {valid_flights_sql}", sample_dir
    )
    monthly_sql = f"SELECT airport, airline, month, sum(n_flights), {late_pct_sql} {valid_flights_sql}"
    expected = fetch_sql_rows(
        f"{monthly_sql} AND year = {latest_year} GROUP BY ALL", sample_dir
    )
    assert_rows(result_df.drop("predicted_pct"), expected)
    ((overall_pct,),) = fetch_sql_rows(
        f"SELECT {late_pct_sql} {valid_flights_sql} AND year < {latest_year}",
        sample_dir,
    )
    weights, actual, predicted = np.array([row[3:] for row in result_df.collect()]).T
    score = np.average(abs(predicted - actual), weights=weights)
    baseline = np.average(abs(overall_pct - actual), weights=weights)
    assert score <= 0.65 * baseline
    assert_score_recorded(spark, model_dir, len(expected), score, baseline)

    unseen_df = create_df(
        spark, "airport string, airline string, month bigint", [("NEW", "NEW", 13)]
    )
    forecast = late_forecast.LateModel.load(spark, model_dir).predict(unseen_df).first()
    assert forecast.predicted_pct == pytest.approx(overall_pct)

    modified_path = tampered(
        "flights",
        lambda row: row["year"] == latest_year and row["n_late"] == 1,
        n_late=0,
    )
    rerun_df = job(spark, modified_path, str(out / "other"))
    assert_rows(rerun_df.drop("late_pct"), result_df.drop("late_pct").collect())


def test_segment_clustering_converges(spark, sample_dir):
    result_df = segments.query_app_segments(spark, sample_dir)
    reference_sql = f"""SELECT app, count(*), count(*) FILTER (polarity < 0), {sql.AVG_POLARITY}
        FROM {sql.valid_reviews()} GROUP BY app"""
    assert_rows(result_df.drop("segment"), fetch_sql_rows(reference_sql, sample_dir))
    count, negative, polarity, segment = np.array(
        [row[1:] for row in result_df.collect()], float
    ).T
    points = np.column_stack([polarity, negative / count, np.log(count)])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segment) == set(range(8))
    centroids = np.array([points[segment == i].mean(axis=0) for i in range(8)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == segment) >= 0.99
    assert distances.min(axis=1).sum() <= 0.2 * (points**2).sum()


def test_identical_apps_share_one_segment(spark):
    reviews_df = create_df(spark, "app_reviews", [review(app, "0.5") for app in "ABC"])
    assert (
        len({row.segment for row in segments.segment_apps(reviews_df).collect()}) == 1
    )


def test_recovers_synthetic_topics_per_category(spark):
    topic_specs = {
        "FOOD": (["oven", "soup", "spice", "pantry"], "0.8"),
        "TRIPS": (["ferry", "hostel", "passport", "luggage"], "-0.6"),
    }
    rng = random.Random(6)
    listings = []
    reviews = [review(None, None, None)]
    for category, (terms, polarity) in topic_specs.items():
        for app in (f"{category} {i}" for i in range(12)):
            listings.append(listing(app, category))
            texts = (f"The app and its {rng.choice(terms)}" for _ in range(40))
            reviews += [review(app, polarity, text) for text in texts]
    input_dfs = create_df(spark, "apps", listings), create_df(
        spark, "app_reviews", reviews
    )
    topic_rows = topics.extract_review_topics(*input_dfs, topics=2).collect()
    assert sorted(row.category for row in topic_rows) == sorted(topic_specs)
    for row in topic_rows:
        terms, polarity = topic_specs[row.category]
        assert set(row.top_terms.split(", ")) == set(terms)
        assert (row.mentions, row.share, float(row.avg_polarity)) == (
            480,
            1.0,
            float(polarity),
        )


def assert_one_theme_per_category(
    spark, terms_by_category, apps_per_category, extra_reviews=()
):
    """Assert that each category gets a distinct topic, given one three-term review per app."""
    rng = random.Random(7)
    listings = []
    reviews = list(extra_reviews)
    for category, terms in terms_by_category.items():
        for app in (f"{category} {i}" for i in range(apps_per_category)):
            listings.append(listing(app, category))
            reviews.append(review(app, "0.5", " ".join(rng.sample(terms, 3))))
    input_dfs = create_df(spark, "apps", listings), create_df(
        spark, "app_reviews", reviews
    )
    topic_rows = topics.extract_review_topics(
        *input_dfs, topics=20 if extra_reviews else 2
    ).collect()
    assert sorted(row.category for row in topic_rows) == sorted(terms_by_category)
    assert len({row.topic for row in topic_rows}) == len(terms_by_category)
    for row in topic_rows:
        assert set(terms_by_category[row.category]) <= set(row.top_terms.split(", "))
        assert row.mentions == 3 * apps_per_category


def test_recovers_topics_with_one_review_per_app(spark):
    terms_by_category = {
        "FOOD": ["oven", "soup", "spice", "pantry"],
        "TRIPS": ["ferry", "hostel", "visa"],
    }
    assert_one_theme_per_category(spark, terms_by_category, 200)


def test_recovers_topic_of_rare_terms_in_large_vocabulary(spark):
    letter_sequences = itertools.islice(
        itertools.product(string.ascii_lowercase, repeat=5), 21_000
    )
    noise_text = " ".join(map("".join, letter_sequences))
    noise_reviews = [review(f"Wordy {i}", "0.5", noise_text) for i in range(6)]
    assert_one_theme_per_category(
        spark, {"TRIPS": ["ferry", "hostel", "visa"]}, 5, noise_reviews
    )


def test_topics_separate_most_categories_in_sample_data(spark, sample_dir):
    topic_rows = topics.query_review_topics(spark, sample_dir).collect()
    top_row_by_topic = {}
    for row in sorted(topic_rows, key=lambda row: row.mentions):
        top_row_by_topic[row.topic] = row
    top_category_mentions = sum(row.mentions for row in top_row_by_topic.values())
    assert top_category_mentions >= 0.8 * sum(row.mentions for row in topic_rows)
    assert len({row.category for row in top_row_by_topic.values()}) > 20


def test_detects_each_manipulation_type_without_flagging_large_legitimate_apps(spark):
    rng = random.Random(9)
    start = utc("2025-01-01")
    feed = []

    def add_review(app, day=None, polarity=None, text=None, generic_share=0.1):
        random_text = " ".join(
            rng.choices(string.ascii_lowercase, k=rng.randint(2, 12))
        )
        defaults = (random_text, rng.uniform(-0.5, 0.9))
        defaults = ("Good app", 0.7) if rng.random() < generic_share else defaults
        timestamp = start + timedelta(days=day or rng.uniform(0, 90))
        text = text or defaults[0]
        polarity = polarity or defaults[1]
        feed.append(
            make_feed_review(len(feed), app, timestamp, f"{polarity:.2f}", text=text)
        )

    legitimate_apps = [f"Honest {i}" for i in range(10)]
    for app in [
        *legitimate_apps,
        "Midnight",
        "Squalls",
        "Same words",
        "Same score",
    ] * 150:
        add_review(app)
    for _ in range(20_000):
        add_review("Large", generic_share=0.25)
    for i in range(1, 601):
        add_review("Steady bot", i * 0.15, 1, "Best app ever five stars")
        add_review("Clockwork", i * 0.15)
    for _ in range(200):
        add_review("Same words", text="Must have app")
        add_review("Same score", polarity=1)
    for i in range(40):
        add_review("Midnight", 30 + rng.uniform(-0.04, 0.04))
        add_review("Squalls", 5.3 + 10 * (i % 8) + rng.uniform(0, 0.04))
    input_dfs = create_df(spark, "apps", []), create_df(spark, "review_feed", feed)
    rows_by_app = {
        row.app: row for row in compute_suspicious_review_scores(*input_dfs).collect()
    }
    assert max(rows_by_app.pop(app).score for app in [*legitimate_apps, "Large"]) < 0.3
    assert {app for app, row in rows_by_app.items() if row.score < 0.6} == set()
    bot = rows_by_app["Steady bot"]
    assert (
        min(bot.wording_evidence, bot.uniformity_evidence, bot.regularity_evidence)
        > 100
    )


def test_manipulated_apps_score_higher_than_legitimate_apps(spark):
    rng, start, feed = random.Random(8), utc("2025-01-01"), []

    def add_review(app, day, polarity, text=None):
        text = text or " ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9))
        timestamp = start + timedelta(days=day)
        feed.append(
            make_feed_review(len(feed), app, timestamp, f"{polarity:.2f}", text=text)
        )

    legitimate_apps = [f"Honest {i}" for i in range(10)]
    for app in [*legitimate_apps, "Stormed", "Scripted"]:
        for _ in range(80):
            add_review(app, rng.uniform(0, 60), rng.uniform(-0.5, 0.7))
    for _ in range(40):
        add_review("Stormed", 30.5, 1)
        add_review(
            "Scripted",
            rng.uniform(0, 60),
            0.1,
            "this is the one app you will ever need",
        )
    feed += [*feed[:80] * 3, make_feed_review(-1, "Undated", None, "nan")]
    input_dfs = create_df(spark, "apps", [listing("Stormed")]), create_df(
        spark, "review_feed", feed
    )
    rows_by_app = {
        row.app: row for row in compute_suspicious_review_scores(*input_dfs).collect()
    }
    assert all(
        0 <= rows_by_app[app].score < 0.4 for app in [*legitimate_apps, "Undated"]
    )
    burst = rows_by_app["Stormed"]
    scripted = rows_by_app["Scripted"]
    assert (
        burst.score > 0.8 and burst.polarity_evidence > 10 and burst.peak_decides_report
    )
    assert scripted.score > 0.7 and scripted.repeated_reviews == 39


@pytest.mark.parametrize("name", [name for name in QUERIES if not expected_sql(name)])
def test_empty_input_returns_empty_result(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
