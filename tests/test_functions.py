"""Test column expressions against pure Python reference results."""

from __future__ import annotations

import itertools
import math
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from storelens.functions import csv_fields, listing_fields, numbers, text, times
from tests.building import create_df, utc


def apply_column_function(spark, function, values, data_type="string"):
    """Apply a column function and return a mapping of each input value to its result."""
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(zip(values, (row[0] for row in df.select(function("value")).collect())))


def reference_split_csv(line):
    """Split a CSV line into values, or return None if its quoting is malformed."""
    values, pos = [], 0
    while pos <= len(line):
        if line.startswith('"', pos):
            end = pos + 1
            while line.startswith('""', end) or line[end : end + 1] not in ('"', ""):
                end += 2 if line[end] == '"' else 1
            if end == len(line) or line[end + 1 : end + 2] not in (",", ""):
                return None
            values.append(line[pos + 1 : end].replace('""', '"'))
            pos = end + 2
        else:
            values.append(line[pos:].partition(",")[0])
            pos += len(values[-1]) + 1
    return values


def split_by_spark(column):
    fields = csv_fields.split_fields(column)
    return F.when(
        ~csv_fields.has_malformed_quotes(fields),
        F.transform(fields, csv_fields.unquoted),
    )


def test_csv_split_matches_reference_for_all_short_lines(spark):
    lines = [
        "".join(line)
        for n in range(8)
        for line in itertools.product('",\\🌟', repeat=n)
    ]
    assert apply_column_function(spark, split_by_spark, lines) == {
        line: reference_split_csv(line) for line in lines
    }


def test_csv_split_handles_lines_with_many_quotes(spark):
    valid = 'a,"' + '""x' * 100_000 + '",b'
    malformed = "a," + '"' * 100_000 + "x"
    expected = {valid: ["a", '"x' * 100_000, "b"], malformed: None}
    assert apply_column_function(spark, split_by_spark, [valid, malformed]) == expected


def test_quoting_round_trips(spark):
    values = ["plain", "", "a,b", '"', 'say "hi", ok', "back\\"]
    parsed = apply_column_function(
        spark, lambda value: split_by_spark(csv_fields.quoted(value)), values
    )
    assert parsed == {value: [value] for value in values}


PARSING_CASES = {
    text.clean_key: {"\x00\t a b\r\n": "a b", "\u00a0a": "\u00a0a", " ": "", None: ""},
    text.review_text: {
        " ok ": "ok",
        " nan ": None,
        "NaN": "NaN",
        "\t": None,
        None: None,
    },
    text.review_terms: {
        "It's 2good, GOOD": ["it", "s", "good"],
        "ÉCRAN İyi 画面": ["écran", "iyi", "画面"],
        "nan": [],
        None: [],
    },
    numbers.parse_price: {
        "$4.99": Decimal("4.99"),
        " $ 4.995$\t": Decimal("5.00"),
        "-0.005": Decimal("-0.01"),
        "$9999999999999999.994": Decimal("9999999999999999.99"),
        "$9999999999999999.995": None,
        "$1,099.00": None,
        "$": None,
    },
    numbers.parse_polarity: {
        "5e-1": Decimal("0.5"),
        "+.5": Decimal("0.5"),
        "5e-21": Decimal("1e-20"),
        "1e-999999999": Decimal(0),
        "0e99": Decimal(0),
        **dict.fromkeys(
            ["1e8", "1e999999999999", "nan", "NaN", "Infinity", "٣", "1d", ".", "1 2"]
        ),
    },
    listing_fields.parse_stars: {
        " 1 ": 1.0,
        "5e0": 5.0,
        "5.01": None,
        "NaN": None,
        "4f": None,
    },
    listing_fields.parse_installs: {
        "10,000+": 10_000,
        "9" * 19: None,
        "-1": None,
        "1\n": None,
    },
    listing_fields.parse_size: {
        "8.7M": 8_700_000,
        "0.0005k": 1,
        "1K": None,
        "1e3k": None,
    },
    listing_fields.parse_date: {
        " March 09, 2024": date(2024, 3, 9),
        "October 10, 1582": date(1582, 10, 10),
        **dict.fromkeys(
            ["February 29, 2023", "Mar 9, 2024", "MARCH 9, 2024", "May 1, 0000"]
        ),
    },
    listing_fields.parse_genres: {"b; a ;;b": ["b", "a"], None: []},
}


@pytest.mark.parametrize(
    "function", PARSING_CASES, ids=lambda function: function.__name__
)
def test_parsers_return_expected_values(spark, function):
    assert (
        apply_column_function(spark, function, list(PARSING_CASES[function]))
        == PARSING_CASES[function]
    )


@pytest.mark.parametrize("places", [2, 20])
def test_rounded_mean_is_exact_near_rounding_midpoints(spark, places):
    rng = random.Random(1)
    step = Fraction(1, 10**places)
    cases = []
    for count in (2, 6, 20_002, 10**7, 10**12 + 2, 10**15):
        for offset in (-step, 0, step) * 10:
            midpoint = Fraction(2 * rng.randint(-300, 300) + 1, 200)
            cases.append((midpoint * count + offset, count))
    rows = [(f"{total / step}e-{places}", count) for total, count in cases]
    mean = numbers.rounded_mean(F.col("total").cast(f"decimal(38,{places})"), "count")
    means = create_df(spark, "total string, count bigint", rows).select(mean).collect()
    for (total, count), (actual,) in zip(cases, means):
        hundredths = math.floor(abs(total) * 100 / count + Fraction(1, 2))
        assert actual * 100 == (hundredths if total > 0 else -hundredths)


def test_mean_just_below_threshold_is_rejected(spark):
    def meets_threshold(total_col):
        min_total = numbers.total_for_mean(Decimal("0.3"), F.lit(50).cast("bigint"))
        return F.col(total_col).cast(numbers.POLARITY_SUM_TYPE) >= min_total

    expected = {"15": True, "14.99999999999999999999": False}
    assert apply_column_function(spark, meets_threshold, list(expected)) == expected


def test_dates_are_utc_in_any_session_time_zone(spark):
    timestamp_strings = [
        "2025-01-31 23:59:59.999999",
        "2025-02-01",
        "1969-12-31 23:59:59",
        "1969-12-31",
    ]
    timestamps = list(map(utc, timestamp_strings))
    dates = apply_column_function(spark, times.utc_date, timestamps, "timestamp")
    assert dates == {timestamp: timestamp.date() for timestamp in timestamps}
