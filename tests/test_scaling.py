"""Tests that physical plans scale to large and skewed inputs."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from storelens.incremental.history import ListingHistory
from storelens.jobs.ingest import run_ingest_mixed, split_lines
from storelens.operators import pricing, sentiment
from storelens.operators.skew import lookup_join, with_group_totals
from storelens.plans import flights
from storelens.sources import records
from storelens.sources.tables import read_table, read_tables
from storelens.streaming import alerts
from tests.building import (
    csv_line,
    create_df,
    listing,
    make_feed_review,
    review,
    update,
    utc,
    write_lines,
    write_parquet_rows,
)
from tests.comparing import QUERIES, assert_rows

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys, settings):
    """Disable auto-broadcast joins and return a function that gets a DataFrame's physical plan."""
    settings({**NO_BROADCAST, "spark.sql.maxMetadataStringLength": "1000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


@pytest.fixture
def writes(monkeypatch, settings):
    """Capture the path, physical plan and content of every Parquet table the test writes."""
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    recorded_writes = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, path):
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        original_write(writer, path)
        content = str(pq.read_table(path.removeprefix("file:")).to_pylist())
        recorded_writes.append(SimpleNamespace(path=path, plan=plan, content=content))

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return recorded_writes


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one hot key."""
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000)
    return spark.range(60_000, numPartitions=8).withColumn("key", key)


def test_raw_line_reports_scan_once_and_use_hash_aggregation(
    spark, sample_dir, plan_of
):
    lines_df = read_table(spark, sample_dir, "store_lines")
    for report_df, expected_shuffles in (
        (pricing.category_pricing(records.parse_listings(lines_df)), 1),
        (
            sentiment.build_well_liked_report(
                sentiment.aggregate_mixed_records(records.parse_mixed_records(lines_df))
            ),
            2,
        ),
    ):
        plan = plan_of(report_df)
        assert plan.count("FileScan") == plan.count("regexp_extract_all") == 1
        assert plan.count("Exchange") == expected_shuffles and "Python" not in plan
        first_stage = plan.rpartition("Exchange")[2]
        assert (
            re.search("HashAggregate.*partial_sum", first_stage)
            and "Sort" not in first_stage
        )


def test_polarity_sketches_are_partially_aggregated_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(QUERIES["approx_polarity_quantiles"](spark, sample_dir))
    assert re.search(r"keys=\[app#\d+\].*partial_kll_sketch_agg_double", plan)


def test_column_profile_hashes_long_values_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["column_profile"](spark, sample_dir))
    assert "sha2(" in plan and not re.search(r"Exchange .*value#", plan)


def test_mixed_ingest_writes_review_text_only_to_reviews_table(
    spark, tmp_path, out, writes
):
    lines = [
        csv_line(review("A", "1", "telltale")),
        csv_line(listing("A")),
        "cut,short",
    ]
    run_ingest_mixed(spark, write_lines(tmp_path / "mixed.csv", lines), str(out))
    paths_with_review = [write.path for write in writes if "telltale" in write.content]
    assert paths_with_review == [str(out / "app_reviews.parquet")]


def test_split_lines_keeps_either_raw_line_or_parsed_fields(spark):
    lines_df = create_df(
        spark,
        "store_lines",
        [("a", 1, csv_line(review("A", "1"))), ("a", 2, "cut,off")],
    )
    null_flags_df = split_lines(lines_df).selectExpr(
        "kind", "line IS NULL", "fields IS NULL"
    )
    assert_rows(null_flags_df, [("review", True, False), ("malformed", False, True)])


@pytest.mark.parametrize(
    ("job", "bounded"),
    [
        (alerts.run_negative_alerts, "window_start"),
        (alerts.run_review_bursts, "last_posted_at"),
    ],
)
def test_feed_batch_pushes_time_filter_down_to_stored_tables(
    spark, tmp_path, out, writes, job, bounded
):
    for month in (1, 2):
        negative_reviews = [
            make_feed_review(100 * month + n, "A", utc(f"2025-0{month}-01"), "-1")
            for n in range(10)
        ]
        write_parquet_rows(
            tmp_path / f"feed/{month}.parquet", "review_feed", negative_reviews
        )
        job(spark, str(tmp_path / "feed"), str(out))
    scans = [
        line
        for line in writes[-1].plan.splitlines()
        if f"{out}/" in line and "Scan" in line
    ]
    assert scans and all(
        f"GreaterThanOrEqual({bounded},2025-01-31" in scan for scan in scans
    )


def test_history_merge_pushes_time_filter_down_to_visits_and_versions(
    spark, out, writes
):
    history = ListingHistory(spark, str(out))
    for month in (1, 2):
        history.merge(
            create_df(
                spark, "app_updates", [update(month, "A", utc(f"2025-0{month}-01"))]
            )
        )
    scans = re.findall("FileScan.*(?:/visits/|/versions/).*", writes[-1].plan)
    filter_pattern = r"GreaterThanOrEqual\((crawled_at|valid_to),2025-02-01"
    assert scans and all(re.search(filter_pattern, scan) for scan in scans)


def test_sentiment_join_avoids_extra_shuffle_and_prunes_review_text(
    spark, sample_dir, plan_of
):
    tables = read_tables(spark, sample_dir, "apps", "app_reviews")
    plan = plan_of(sentiment.well_liked_apps(*tables))
    assert plan.count("Exchange") == 2
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "app:string,category:string,content_rating:string",
        "app:string,sentiment_polarity:string",
    ]
    assert "EqualNullSafe(content_rating,Everyone)" in plan


def test_flight_validity_filters_are_pushed_down(spark, sample_dir, plan_of):
    plan = plan_of(
        flights.compute_airport_delay(read_table(spark, sample_dir, "flights"))
    )
    assert "GreaterThan(n_flights,0)" in plan and "In(direction, [A,D])" in plan
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize(
    "name", ["top_apps_per_category", "category_revenue_leaders", "app_complaint_terms"]
)
def test_top_n_queries_apply_group_limit_before_shuffle(
    spark, awkward_dir, plan_of, name
):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(QUERIES[name](spark, awkward_dir))
    )


@pytest.mark.parametrize(
    "name",
    [
        "paid_price_quartiles",
        "airline_vs_airport_delay",
        "reviews_with_listing_as_of",
        "sorted_app_report",
    ],
)
def test_windows_run_within_buckets_or_over_bucket_aggregates(
    spark, awkward_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, awkward_dir))
    windows = re.findall(r"windowspecdefinition\((.*?)specified", plan)
    assert windows and all(
        re.search(r"(_block|_day|range_no)#", window) for window in windows
    )


def test_lookup_join_between_aggregations_uses_aqe_skew_join(skewed, plan_of, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    joined_df = lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
    totals_df = joined_df.groupBy("key").agg(F.sum(F.col("id") / F.col("count")))
    totals_df.collect()
    assert "skew=true" in plan_of(totals_df)


def test_group_totals_spread_hot_key_across_partitions_without_aqe(skewed, settings):
    settings({**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"})
    totals_df = with_group_totals(
        skewed, ["key"], [F.count("*").alias("size")], spread_by="id"
    )
    hot_key_df = totals_df.withColumn("task", F.spark_partition_id()).filter(
        "key = -1 AND size = 20000"
    )
    rows_per_partition = [
        row["count"] for row in hot_key_df.groupBy("task").count().collect()
    ]
    assert sum(rows_per_partition) == 20_000 and max(rows_per_partition) < 7_000
