"""Test CLI argument parsing and exit codes."""

from __future__ import annotations

import pytest

from storelens import cli
from storelens.registry import all_jobs
from tests.building import csv_line, listing, read_report_lines, review, write_lines


@pytest.fixture
def exports(spark, tmp_path):
    records = [listing("A", type="NaN"), review("A", "0.1"), review("A", "0.2")]
    return write_lines(tmp_path / "mixed.csv", map(csv_line, records))


def test_job_exit_code_reports_success_or_failure(exports, out, caplog):
    assert cli.main(["category-pricing", exports, str(out)]) == 0
    assert cli.main(["category-pricing", exports, str(out)]) == 1
    assert "already exists" in caplog.text and read_report_lines(out) == [
        "TOOLS\t1, 0, 0.00"
    ]
    assert (
        cli.main(["category-pricing-strict", "-data", exports, "-output", str(out)])
        == 0
    )
    assert read_report_lines(out) == []


def test_missing_input_fails_without_writing_output(exports, out):
    assert cli.main(["app-sentiment", exports + ".gone", str(out)]) == 1
    assert not out.exists()


def test_thresholds_are_configurable_via_options(exports, out, capsys):
    thresholds = ["--min-reviews", "2", "--min-polarity", "0.15"]
    assert (
        cli.main(["app-sentiment", exports, str(out), *thresholds, "--show", "1"]) == 0
    )
    assert "0.15" in capsys.readouterr().out
    assert read_report_lines(out) == ["A\tTOOLS, 2, 0.15"]


def test_ingested_exports_can_be_queried(spark, exports, out, capsys):
    tables_dir = str(out / "tables")
    result_dir = str(out / "result")
    assert cli.main(["ingest-mixed", exports, tables_dir]) == 0
    assert cli.main(["query", "app_sentiment_verdicts", tables_dir]) == 0
    assert "too_few_reviews" in capsys.readouterr().out
    assert (
        cli.main(["query", "count_valid_reviews", tables_dir, "--output", result_dir])
        == 0
    )
    assert spark.read.parquet(result_dir).collect() == [("A", 2)]


def test_overwrite_mode_reports_have_default_paths():
    options = cli.build_parser().parse_args(["app-sentiment-rounded"])
    assert (options.exports, options.output) == ("exports", "output/sentiment")


@pytest.mark.parametrize("command", ["query", *all_jobs()])
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command.replace("_", "-"), "--help"])
    assert "usage: storelens" in capsys.readouterr().out


def test_invalid_option_value_exits_with_usage_error():
    with pytest.raises(SystemExit, match="2"):
        cli.main(["app-sentiment", "in", "out", "--min-polarity", "warm"])
