"""Command-line interface: `python -m chatwarden <job or query> --option value ...`.

Each command's options are generated from its function signature, so `--help` is always complete.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chatwarden.catalog import JOBS, QUERIES
from chatwarden.plans.moderation import ModerationStopped
from chatwarden.session import build_session
from chatwarden.sources.layout import MissingColumnsError
from chatwarden.sources.outputs import replace_tables


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    _session, *parameters = inspect.signature(function).parameters.values()
    for parameter in parameters:
        required = parameter.default is parameter.empty
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            type=next(iter(get_args(parameter.annotation)), parameter.annotation),
            nargs="+" if get_origin(parameter.annotation) is Sequence else None,
            required=required,
            default=None if required else parameter.default,
            help=None if required else "default: %(default)s",
        )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand for each job and query in the catalog."""
    parser = argparse.ArgumentParser(
        prog="chatwarden", description="Run a job or a query."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in {**JOBS, **QUERIES}.items():
        description = inspect.getdoc(function)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _add_options(subparser, function)
        if name in QUERIES:
            subparser.add_argument(
                "--save-to", help=f"write the result to SAVE_TO/{name}"
            )
    return parser


def _await_streams(job_result: object) -> None:
    """Wait for any streaming queries returned by a job, raising as soon as one fails."""
    results = job_result if isinstance(job_result, list) else [job_result]
    running = [result for result in results if isinstance(result, StreamingQuery)]
    while running:
        running = [query for query in running if not query.awaitTermination(timeout=1)]


def _save_or_show(df: DataFrame, name: str, save_to: str | None) -> None:
    if save_to:
        replace_tables(save_to, **{name: df})
    else:
        df.show(truncate=60)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("command")
    save_to = options.pop("save_to", None)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("chatwarden").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"chatwarden {name}")
    try:
        if name in QUERIES:
            _save_or_show(QUERIES[name](spark, **options), name, save_to)
        else:
            _await_streams(JOBS[name](spark, **options))
    except (ModerationStopped, MissingColumnsError, FileExistsError) as error:
        print(f"chatwarden: {error}", file=sys.stderr)
        return 1
    return 0
