"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from storelens.session import build_session
from tests.awkward import EdgeCaseDataset
from tests.building import write_data_dir


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a Spark session with a large UTC offset to expose any dependence on local time."""
    os.environ["TZ"] = "UTC"
    time.tzset()
    spark_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        # Tests run many short queries, so compilation takes longer than execution.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("storelens-tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the samples", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    """Return the path of a sample dataset large enough for model evaluation."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward() -> dict[str, list[dict]]:
    """Return the rows of the edge-case dataset, keyed by table name."""
    return EdgeCaseDataset().tables


@pytest.fixture(scope="session")
def awkward_dir(awkward: dict, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the edge-case dataset to a temporary directory and return its path."""
    return write_data_dir(tmp_path_factory.mktemp("awkward"), awkward)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory in which every table is empty."""
    return write_data_dir(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def out(tmp_path: Path) -> Path:
    """Return the path of an output directory that does not exist yet."""
    return tmp_path / "out"


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark config values until the test ends."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def stopping(monkeypatch: pytest.MonkeyPatch) -> Callable:
    """Return a context manager that injects and expects a failure before a table's batch write."""
    original_write = DataFrameWriter.parquet

    @contextmanager
    def inject_write_failure(table: str, batch_id: int | None = None) -> Iterator[None]:
        path_fragment = f"/{table}/batch-" + (
            "" if batch_id is None else f"{batch_id:010d}"
        )

        def write_or_fail(writer: DataFrameWriter, path: str) -> None:
            if path_fragment in path:
                raise InterruptedError("stopped by the test")
            original_write(writer, path)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(DataFrameWriter, "parquet", write_or_fail)
            yield

    return inject_write_failure
