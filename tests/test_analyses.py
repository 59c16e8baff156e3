"""Test analytical queries against hand-calculated results."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.building import (
    listing,
    make_feed_review,
    review,
    update,
    utc,
    write_data_dir,
)
from tests.comparing import QUERIES, assert_rows

JANUARY, FEBRUARY, MARCH = (utc(f"2025-0{month}-10") for month in (1, 2, 3))


@pytest.fixture
def query(spark, tmp_path):
    """Return a function that runs a named query over the given tables."""
    return lambda name, **tables: QUERIES[name](spark, write_data_dir(tmp_path, tables))


def paid(app, price, **fields):
    return listing(app, type="Paid", price=f"${price}", **fields)


def make_annual_flight_row(airline, year, n_flights, n_late):
    return ("OSLO", airline, year, 1, "A", n_flights, 0.0, n_late)


def test_price_changes_compare_first_update_to_loaded_listing(query):
    apps = [paid("A", 1), paid("B", 2, reviews="5"), paid("B", 3, reviews="70")]
    apps += [paid("B", "?", reviews="900"), paid("Same", 4), paid("Back", 5)]
    new_prices = [("A", 9), ("B", 2), ("Same", 4), ("Back", 6), ("New", 7)]
    updates = [
        update(n, app, FEBRUARY, type="Paid", price=f"${n}") for app, n in new_prices
    ]
    updates += [update(0, "Back", JANUARY, delisted=True), update(1, "A", MARCH)]
    assert_rows(
        query("price_changes", apps=apps, app_updates=updates),
        [
            ("A", FEBRUARY, Decimal(1), Decimal(9)),
            ("A", MARCH, Decimal(9), Decimal(0)),
            ("B", FEBRUARY, Decimal(3), Decimal(2)),
        ],
    )


def test_reviews_before_first_update_are_attributed_to_loaded_version(query):
    feed = [
        make_feed_review(1, "A", JANUARY, "0.9"),
        make_feed_review(2, "A", MARCH, "-0.9"),
        make_feed_review(3, "A", None),
    ]
    updates = [update(1, "A", FEBRUARY, current_ver="2.0")]
    assert_rows(
        query(
            "version_reception",
            apps=[listing("A")] * 2,
            review_feed=feed,
            app_updates=updates,
        ),
        [
            ("A", "1.0", JANUARY, 1, 0, Decimal("0.9")),
            ("A", "2.0", MARCH, 1, 1, Decimal("-0.9")),
        ],
    )


def test_cube_subtotals_average_over_source_rows(query):
    apps = [
        paid("A", 1),
        paid("B", 2),
        paid("C", 7, content_rating="Teen"),
        listing("D", "ALL"),
    ]
    assert_rows(
        query("pricing_cube", apps=[*apps, paid("E", "?", category="GONE")]),
        [
            ("both", "TOOLS", "Everyone", 0, 2, Decimal("1.5")),
            ("both", "TOOLS", "Teen", 0, 1, Decimal(7)),
            ("both", "ALL", "Everyone", 1, 0, Decimal(0)),
            ("category", "TOOLS", "ALL", 0, 3, Decimal("3.33")),
            ("category", "ALL", "ALL", 1, 0, Decimal(0)),
            ("content_rating", "ALL", "Everyone", 1, 2, Decimal("1.5")),
            ("content_rating", "ALL", "Teen", 0, 1, Decimal(7)),
            ("total", "ALL", "ALL", 1, 3, Decimal("3.33")),
        ],
    )


def test_listing_is_counted_once_per_genre(query):
    apps = [paid("A", 1, genres="Art; Art;Music"), paid("B", 1.01, genres=";Art")]
    apps += [
        listing("C", genres="Music"),
        listing("D", genres=" ; "),
        listing("E", genres=None),
    ]
    expected = [("Art", 0, 2, Decimal("1.01")), ("Music", 1, 1, Decimal(1))]
    assert_rows(query("genre_pricing", apps=apps), expected)


def test_quartile_positions_round_up(query):
    prices = {
        "ONE": [0],
        "FOUR": [1, 2, 3, 4],
        "FIVE": [1, 2, 3, 4, 5],
        "TIED": [1, 1, 1, 9],
    }
    apps = [
        paid("A", price, category=name) for name in prices for price in prices[name]
    ]
    quartiles = {
        "ONE": [0, 0, 0, 0, 0],
        "FOUR": [1, 1, 2, 3, 4],
        "FIVE": [1, 2, 3, 4, 5],
        "TIED": [1, 1, 1, 1, 9],
    }
    expected = [
        (name, len(prices[name]), *map(Decimal, quartiles[name])) for name in prices
    ]
    assert_rows(query("paid_price_quartiles", apps=apps), expected)


def test_outliers_are_strictly_above_upper_iqr_fence(query):
    apps = [paid(f"At {price}", price) for price in [1] * 4 + [2] * 5 + [5, 5.01, 5.01]]
    expected = [("TOOLS", "At 5.01", Decimal("5.01"), 2, Decimal(5), Decimal("1.9"))]
    assert_rows(query("paid_price_outliers", apps=apps), expected)


def test_column_profile_distinguishes_long_values_and_counts_code_points(query):
    texts = [
        None,
        "nan",
        "NaN",
        "NAN",
        "",
        "a\t",
        "😀" * 40,
        "😀" * 40,
        "😀" * 39 + " ",
    ]
    profile = query(
        "column_profile", app_reviews=[review("A", None, text) for text in texts]
    )
    assert_rows(
        profile.filter(
            "column_name IN ('translated_review', 'sentiment_polarity', 'size')"
        ),
        [
            ("app_reviews", "translated_review", 9, 1, 2, 2, 7, 40),
            ("app_reviews", "sentiment_polarity", 9, 9, 0, 0, 0, None),
            ("apps", "size", 0, 0, 0, 0, 0, None),
        ],
    )


def test_trailing_year_window_uses_calendar_months(query):
    monthly_stats = [
        (2020, 1, 1, 10.0),
        (2020, 12, 3, 2.0),
        (2021, 1, 1, 6.0),
        (2023, 1, 2, 1.0),
    ]
    flights = [
        ("OSLO", "X", year, month, "A", n, delay, 0)
        for year, month, n, delay in monthly_stats
    ]
    assert_rows(
        query("airport_delay_trend", flights=flights).drop("airport", "direction"),
        [
            (2020, 1, 1, 10.0, 10.0, None),
            (2020, 12, 3, 2.0, 4.0, None),
            (2021, 1, 1, 6.0, 3.0, 10.0),
            (2023, 1, 2, 1.0, 1.0, None),
        ],
    )


def test_tied_airlines_share_rank_and_prior_share_is_null_after_missing_year(query):
    annual_stats = [("A", 2020, 2, 1), ("B", 2020, 10, 5), ("C", 2020, 4, 1)]
    annual_stats += [("A", 2021, 1, 1), ("C", 2022, 5, 0)]
    assert_rows(
        query(
            "airline_late_ranking",
            flights=[make_annual_flight_row(*row) for row in annual_stats],
        ),
        [
            ("A", 2020, 2, 50.0, 1, None),
            ("B", 2020, 10, 50.0, 1, None),
            ("C", 2020, 4, 25.0, 3, None),
            ("A", 2021, 1, 100.0, 1, 50.0),
            ("C", 2022, 5, 0.0, 1, None),
        ],
    )


def test_below_threshold_or_missing_year_ends_late_streak(query):
    annual_stats = [
        (2018, 2, 1),
        (2019, 6, 5),
        (2020, 100, 49),
        (2021, 1, 1),
        (2023, 2, 1),
    ]
    assert_rows(
        query(
            "airline_late_streaks",
            flights=[make_annual_flight_row("A", *row) for row in annual_stats],
        ),
        [
            ("A", 2018, 2019, 2, 75.0),
            ("A", 2021, 2021, 1, 100.0),
            ("A", 2023, 2023, 1, 50.0),
        ],
    )


def test_sweep_thresholds_are_inclusive(query):
    reviews = [review("At", "0.3")] * 50 + [review("Few", "0.3")] * 49
    reviews += [review("Cool", "0.299")] * 60
    apps = [listing(app) for app in ("At", "At", "Few", "Cool")]
    sweep = query("sentiment_threshold_sweep", apps=apps, app_reviews=reviews).collect()
    counts = {(row.min_reviews, str(row.min_polarity)): row[3:] for row in sweep}
    assert len(counts) == 30
    assert (counts[50, "0.3"], counts[25, "0.3"], counts[50, "0.2"]) == (
        (1, 50),
        (2, 99),
        (2, 110),
    )
    assert counts[100, "0.0"] == counts[10, "0.4"] == (0, 0)


def test_fuzzy_matched_reviews_count_toward_min_reviews(query):
    counts = {"Notes": 45, "notes": 3, "Nots": 2, "Nts": 9, "Votes": 9}
    reviews = [
        review(app, "0.4") for app, count in counts.items() for _ in range(count)
    ]
    apps = [listing("Notes"), listing("Votes")]
    result = query("app_sentiment_with_matched_names", apps=apps, app_reviews=reviews)
    assert_rows(result, [("Notes", "TOOLS", 50, Decimal("0.4"), 5)])


def test_terms_are_lowercased_independently_of_following_text(query):
    result = query(
        "review_term_polarity", app_reviews=[review("A", "1", "ΟΔΟΣ.Α ΟΔΟΣ")] * 50
    )
    assert_rows(result.select("term", "n_reviews"), [("οδος", 50), ("α", 50)])
