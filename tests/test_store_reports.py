"""End-to-end tests for the pricing and sentiment reports, using synthetic CSV exports."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

from storelens.jobs import store_reports
from storelens.operators.sentiment import SentimentRules
from storelens.sources.schemas import LISTING_HEADER, REVIEW_HEADER
from tests.building import (
    csv_line,
    listing,
    read_report_files,
    read_report_lines,
    review,
    write_lines,
)
from tests.comparing import assert_rows

LISTINGS = [
    listing("Sketch", "ART"),
    listing("Sketch", "ART"),
    listing("Brush", "ART", type="Paid", price="$0.99"),
    listing("Easel", "ART", type="Paid", price="$1.98"),
    listing("Snap, Crop", "PHOTO"),
    listing('The "Best" Lens', "PHOTO", type="Paid", price="$2.99"),
    listing("Mystery", "GAME", type="NaN", content_rating="Everyone 10+"),
    listing("Duel", "GAME", content_rating="Teen"),
    listing("Twin", "GAME"),
    listing("Twin", "FAMILY"),
    listing("Hero™", "FAMILY"),
    listing("Drift"),
    listing("Label"),
    listing("Quiet", type="Paid", price="$5.00"),
]
REVIEWS = [
    review(app, polarity, 'Nice, "really" nice', sentiment=label)
    for app, n_reviews, label, polarity in [
        ("Sketch", 50, "Positive", "0.5"),
        ("Brush", 49, "Positive", "0.9"),
        ("Brush", 10, "nan", "nan"),
        ("Easel", 50, "Positive", "0.295"),
        ("Snap, Crop", 30, "Positive", "1.0"),
        ("Snap, Crop", 20, "Negative", "-0.5"),
        ('The "Best" Lens', 50, "Positive", "0.625"),
        ("Mystery", 60, "Positive", "0.8"),
        ("Duel", 60, "Positive", "0.8"),
        ("Twin", 49, "Positive", "0.5"),
        (" Twin", 1, "Positive", "0.5"),
        ("Hero™", 50, "Positive", "0.3"),
        ("Drift", 150, "Positive", "0.3"),
        ("Label", 49, "Positive", "0.5"),
        ("Label", 1, "nan", "0.5"),
        ("Orphan", 60, "Positive", "0.9"),
    ]
    for _ in range(n_reviews)
]
EXPECTED_PRICING_LINES = [
    "ART\t2, 2, 1.49",
    "FAMILY\t2, 0, 0.00",
    "GAME\t3, 0, 0.00",
    "PHOTO\t1, 1, 2.99",
    "TOOLS\t2, 1, 5.00",
]
EXPECTED_WELL_LIKED_LINES = [
    '"Snap, Crop"\tPHOTO, 50, 0.40',
    '"The ""Best"" Lens"\tPHOTO, 50, 0.63',
    "Drift\tTOOLS, 150, 0.30",
    "Hero™\tFAMILY, 50, 0.30",
    "Label\tTOOLS, 50, 0.50",
    "Sketch\tART, 50, 0.50",
    "Twin\tFAMILY, 50, 0.50",
]


def exclude_app_lines(lines, prefix):
    return [line for line in lines if not line.startswith(prefix)]


@pytest.fixture
def exports(tmp_path):
    write_lines(
        tmp_path / "exports/apps.csv", [LISTING_HEADER, *map(csv_line, LISTINGS)]
    )
    write_lines(
        tmp_path / "exports/reviews.csv", [REVIEW_HEADER, *map(csv_line, REVIEWS)]
    )
    return str(tmp_path / "exports")


def test_category_pricing(spark, exports, out):
    result_df = store_reports.run_category_pricing(
        spark, f"{exports}/apps.csv", str(out)
    )
    assert (
        read_report_lines(out)
        == EXPECTED_PRICING_LINES
        == sorted(row.line for row in result_df.collect())
    )
    assert (out / "_SUCCESS").exists()


def test_app_sentiment(spark, exports, out):
    store_reports.run_app_sentiment(spark, exports, str(out))
    assert read_report_lines(out) == EXPECTED_WELL_LIKED_LINES


def test_strict_pricing_drops_unknown_types_and_overwrites_output(spark, exports, out):
    write_lines(out / "part-stale", ["stale"])
    store_reports.run_category_pricing_strict(spark, exports, str(out))
    assert read_report_lines(out) == sorted(
        [*exclude_app_lines(EXPECTED_PRICING_LINES, "GAME"), "GAME\t2, 0, 0.00"]
    )


def test_rounded_sentiment_filters_by_label_and_rounded_mean(spark, exports, out):
    write_lines(out / "part-stale", ["stale"])
    store_reports.run_app_sentiment_rounded(spark, exports, str(out))
    assert read_report_lines(out) == sorted(
        [*exclude_app_lines(EXPECTED_WELL_LIKED_LINES, "Label"), "Easel\tART, 50, 0.30"]
    )


def test_verbatim_pricing_writes_nan_for_categories_without_paid_apps(
    spark, exports, out
):
    store_reports.run_category_pricing_verbatim(spark, exports, str(out))
    assert read_report_lines(out) == [
        line.replace("0, 0.00", "0, NaN") for line in EXPECTED_PRICING_LINES
    ]


def test_verbatim_sentiment_does_not_trim_app_names(spark, exports, out):
    store_reports.run_app_sentiment_verbatim(spark, exports, exports, str(out))
    assert read_report_lines(out) == exclude_app_lines(
        EXPECTED_WELL_LIKED_LINES, "Twin"
    )


def test_content_rating_and_thresholds_are_configurable(spark, exports, out):
    rules = SentimentRules(
        content_rating="Teen", min_reviews=60, min_polarity=Decimal("0.8")
    )
    store_reports.run_app_sentiment(spark, exports, str(out), rules=rules)
    assert read_report_lines(out) == ["Duel\tGAME, 60, 0.80"]


def test_reports_are_independent_of_file_layout_and_partitioning(
    spark, tmp_path, out, settings
):
    lines = [
        *map(csv_line, LISTINGS + REVIEWS),
        LISTING_HEADER,
        REVIEW_HEADER,
        "",
        'cut,"short',
    ]
    random.Random(3).shuffle(lines)
    files = [
        write_lines(tmp_path / f"in{n % 2}/{n}.csv", lines[n::7]) for n in range(7)
    ]
    settings({"spark.sql.adaptive.enabled": "false"})
    store_reports.run_store_reports(spark, files, str(out))
    assert sorted(read_report_lines(out / "category")) == EXPECTED_PRICING_LINES
    assert sorted(read_report_lines(out / "sentiment")) == EXPECTED_WELL_LIKED_LINES
    parts = read_report_files(out / "sentiment")
    assert len(parts) > 1 and all(part == sorted(part) for part in parts)


@pytest.mark.parametrize(
    "job", [store_reports.run_category_pricing, store_reports.run_app_sentiment]
)
def test_existing_output_raises_and_is_preserved(spark, exports, out, job):
    write_lines(out / "part-old", ["old"])
    with pytest.raises(FileExistsError):
        job(spark, exports, str(out))
    assert [path.name for path in out.iterdir()] == ["part-old"]


def test_overwrite_rejects_path_containing_input(spark, exports, tmp_path):
    with pytest.raises(ValueError, match="holds the input"):
        store_reports.run_category_pricing_strict(spark, exports, str(tmp_path))


def test_restart_skips_complete_reports_and_rebuilds_incomplete_ones(
    spark, exports, out
):
    write_lines(out / "category/part-0", ["KEPT\t1, 0, 0.00"])
    write_lines(out / "category/_SUCCESS", [])
    write_lines(out / "sentiment/part-0", ["Unfinished\tART, 50, 0.50"])
    result_df = store_reports.run_store_reports(spark, exports, str(out))
    assert read_report_lines(out / "sentiment") == EXPECTED_WELL_LIKED_LINES
    assert_rows(
        result_df.filter("report = 'category'"), [("category", "KEPT", "1, 0, 0.00")]
    )


@pytest.mark.parametrize("single_file", [False, True])
def test_sorted_report_is_globally_ordered(spark, tmp_path, out, settings, single_file):
    names = [
        f"{prefix}{n}" for prefix in ("a", "B", "z,", "ｚ", "🌟") for n in range(40)
    ]
    records = [
        record for name in names for record in (listing(name), review(name, "-0.004"))
    ]
    path = write_lines(tmp_path / "mixed.csv", map(csv_line, records))
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    result_df = store_reports.run_sorted_app_report(
        spark, path, path, str(out), single_file=single_file
    )
    keys = sorted(
        (f'"{name}"' if "," in name else name for name in names), key=str.encode
    )
    assert read_report_lines(out) == [f"{key}\tTOOLS, 1, 0.00" for key in keys]
    assert (len(read_report_files(out)) == 1) == single_file
    assert_rows(
        result_df.select("line_no", "line"), enumerate(read_report_lines(out), 1)
    )
