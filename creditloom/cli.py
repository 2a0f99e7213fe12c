"""Command-line interface for listing and running the built-in jobs."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from creditloom.plans import (
    encoding,
    end_to_end,
    evaluation,
    evidence,
    exploration,
    features,
    ingestion,
    labelling,
    release,
    scoring,
    streams,
    training,
)
from creditloom.session import build_session
from creditloom.sources.tables import save_table

_JOB_MODULES = (
    *(ingestion, exploration, features, labelling, encoding, evidence),
    *(training, release, evaluation, scoring, streams, end_to_end),
)


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(
    argv: Sequence[str] | None = None,
    jobs: Iterable[Callable[..., DataFrame]] | None = None,
) -> None:
    """Run the job named in the arguments, then show or save its result. ``jobs`` overrides the default job list."""
    options = vars(_build_parser(jobs or available_jobs().values()).parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("creditloom").setLevel(logging.INFO)
    result = job(build_session(f"creditloom {job.__name__}"), **options)
    if result_path:
        save_table(result, result_path)
    else:
        result.show(num_rows)


def _build_parser(jobs: Iterable[Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword parameter."""
    parser = argparse.ArgumentParser(
        prog="creditloom", description="Ready-made jobs over a folder of tables."
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = commands.add_parser(
            job.__name__, help=summary, description=description
        )
        command.set_defaults(job=job)
        command.add_argument(
            "data_dir",
            nargs="?",
            help="the folder of input tables, unless an option names CSV files",
        )
        command.add_argument(
            "--result", help="write the result here as Parquet instead of showing it"
        )
        command.add_argument(
            "--show", type=int, default=20, help="how many rows of the result to show"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=(
                    str
                    if parameter.annotation in ("str", "str | None")
                    else _json_or_text
                ),
                default=argparse.SUPPRESS,
                help=f"default: {json.dumps(parameter.default, default=str)}",
            )
    return parser


def _json_or_text(argument: str) -> Any:
    try:
        return json.loads(argument)
    except json.JSONDecodeError:
        return argument
