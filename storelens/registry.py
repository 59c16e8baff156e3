"""Registry of the library's jobs and queries, keyed by name."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from storelens import incremental, jobs, models, plans, streaming


def _discover_functions(prefix: str) -> dict[str, Callable[..., DataFrame]]:
    functions = {}
    for package in (jobs, plans, incremental, streaming, models):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, member in vars(importlib.import_module(module.name)).items():
                if name.startswith(prefix):
                    functions[name.removeprefix(prefix)] = member
    return functions


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the ``run_<name>`` functions, which take a session, input paths and an output path."""
    return _discover_functions("run_")


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the ``query_<name>`` functions, which take a session and a data directory."""
    return _discover_functions("query_")
