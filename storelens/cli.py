"""CLI with one subcommand per job, plus ``query`` to run an analysis on a data directory.

Subcommand arguments are derived from each job's function signature, so the two stay in sync. The
exit code is 0 on success, 1 on job failure and 2 on invalid arguments.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from decimal import Decimal, InvalidOperation

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from storelens.registry import all_jobs, all_queries
from storelens.session import build_session
from storelens.sinks.output import validate_output_path, write_table

log = logging.getLogger("storelens")

_SHOW_TRUNCATE_WIDTH = 60

_PATH_HELP = {
    "exports": "raw CSV files, or a Parquet table of their lines",
    "landing": "the folder in which raw CSV files land",
    "listings": "a Parquet table of listings, or CSV exports",
    "reviews": "a Parquet table of reviews, or CSV exports",
    "feed": "the Parquet files of the review feed",
    "updates": "the Parquet files of listing updates",
    "flights": "flight returns, as Parquet or CSV",
    "output": "the folder to write to",
}

# Flag aliases for path parameters that have defaults.
_FLAG_ALIASES = {"exports": ["--data", "-data"], "output": ["-output"]}


def _parse_decimal(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(f"not a number: {text}") from None


_TYPE_PARSERS = {
    int: int,
    float: float,
    Decimal: _parse_decimal,
    date: date.fromisoformat,
}


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "").replace("%", "%%")


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job, eval_str=True).parameters.values())[1:]


def _add_option(
    add_argument: Callable, name: str, type_hint: type, default: object
) -> None:
    flags = ["--" + name.replace("_", "-"), *_FLAG_ALIASES.get(name, [])]
    value_type = next(iter(typing.get_args(type_hint)), type_hint)
    kwargs = {"type": _TYPE_PARSERS.get(value_type)}
    if value_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    add_argument(*flags, default=default, help="default: %(default)s", **kwargs)


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add required parameters as positionals and the rest as options, one per dataclass field."""
    for parameter in _get_job_parameters(job):
        default = parameter.default
        if default is inspect.Parameter.empty:
            parser.add_argument(parameter.name, help=_PATH_HELP.get(parameter.name))
        elif dataclasses.is_dataclass(default):
            group = parser.add_argument_group(parameter.name, inspect.getdoc(default))
            for name, type_hint in typing.get_type_hints(type(default)).items():
                _add_option(group.add_argument, name, type_hint, getattr(default, name))
        else:
            _add_option(
                parser.add_argument, parameter.name, parameter.annotation, default
            )


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job_kwargs = {}
    for parameter in _get_job_parameters(options.function):
        if dataclasses.is_dataclass(parameter.default):
            fields = {name: getattr(options, name) for name in vars(parameter.default)}
            job_kwargs[parameter.name] = dataclasses.replace(
                parameter.default, **fields
            )
        else:
            job_kwargs[parameter.name] = getattr(options, parameter.name)
    result_df = options.function(spark, **job_kwargs)
    if options.show:
        result_df.show(options.show, truncate=_SHOW_TRUNCATE_WIDTH)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.output:
        validate_output_path(
            spark, options.output, options.data_dir, replace=options.replace
        )
    result_df: DataFrame = options.function(spark, options.data_dir)
    if options.output:
        write_table(result_df, options.output, options.replace)
    else:
        result_df.show(options.show, truncate=_SHOW_TRUNCATE_WIDTH)


def create_command_parser(
    program: str,
    description: str,
    jobs: Mapping[str, Callable],
    queries: Mapping[str, Callable],
) -> argparse.ArgumentParser:
    """Create a parser with one subcommand per job and a ``query`` subcommand."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name.replace("_", "-"),
            help=_get_doc_summary(job),
            description=inspect.getdoc(job),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_job_arguments(subparser, job)
        subparser.add_argument(
            "--show", type=int, default=0, help="rows of the result to print"
        )
        subparser.set_defaults(runner=_run_job, function=job)

    query_parser = subparsers.add_parser(
        "query", help="Run an analysis over the tables of a data folder."
    )
    query_subparsers = query_parser.add_subparsers(metavar="name", required=True)
    for name, function in queries.items():
        subparser = query_subparsers.add_parser(name, help=_get_doc_summary(function))
        subparser.add_argument("data_dir")
        subparser.add_argument(
            "--output", help="write the whole result here as Parquet"
        )
        subparser.add_argument(
            "--replace", action="store_true", help="replace an earlier output"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
        subparser.set_defaults(runner=_run_query, function=function)
    return parser


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all app-store and flight commands."""
    return create_command_parser(
        "storelens", "App-store analytics on Spark.", all_jobs(), all_queries()
    )


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> int:
    """Run a command and return its exit code."""
    options = (parser or build_parser()).parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.runner(SparkSession.getActiveSession() or build_session(), options)
    except (OSError, ValueError, PySparkException) as error:
        log.error("%s failed: %s", options.command, error)
        return 1
    except Exception:
        log.exception("%s failed", options.command)
        return 1
    log.info("%s succeeded", options.command)
    return 0
