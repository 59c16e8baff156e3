"""CLI for the corpus jobs and reports. Run with ``python -m storelens.llm`` or ``spark-submit``."""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from types import ModuleType

from storelens import cli
from storelens.llm import jobs, queries


def _find_functions_by_prefix(module: ModuleType, prefix: str) -> dict[str, Callable]:
    members = vars(module).items()
    return {
        name.removeprefix(prefix): value
        for name, value in members
        if name.startswith(prefix)
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    commands = _find_functions_by_prefix(jobs, "run_"), _find_functions_by_prefix(
        queries, "query_"
    )
    return cli.main(
        argv,
        cli.create_command_parser("storelens.llm", "Prepare a text corpus.", *commands),
    )


if __name__ == "__main__":
    sys.exit(main())
