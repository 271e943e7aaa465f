"""Command line: list jobs, reports and queries, run a job file, or query stored tables."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections import ChainMap
from collections.abc import Sequence

from streamwatch.catalog import JOBS, QUERIES, REPORTS
from streamwatch.job_files import JobFile, SettingsError, resolve_choice
from streamwatch.session import build_session
from streamwatch.streaming.progress import ProgressLogger

_SECTIONS = {
    "Streaming jobs": {name: job.start for name, job in JOBS.items()},
    "Reports": REPORTS,
    "Queries": QUERIES,
}


def _list(_: argparse.Namespace) -> None:
    lines = []
    for heading, functions in _SECTIONS.items():
        lines.append(f"{heading}:")
        for name, function in functions.items():
            summary = inspect.getdoc(function).splitlines()[0].replace("``", "")
            lines += [f"  {name}", f"      {summary}"]
    sys.stdout.write("\n".join([*lines, ""]))


def _describe(arguments: argparse.Namespace) -> None:
    function = resolve_choice(ChainMap(*_SECTIONS.values()), arguments.name, "name")
    print(
        f"{inspect.getdoc(function)}\n\n{function.__module__}.{function.__name__} takes:"
    )
    for name, parameter in inspect.signature(function).parameters.items():
        has_default = parameter.default is not parameter.empty
        print(f"  {name} = {parameter.default!r}" if has_default else f"  {name}")


def _run(arguments: argparse.Namespace) -> None:
    job_file = JobFile.load(arguments.file)
    spark = build_session(job_file.job, job_file.spark)
    listener = ProgressLogger()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("streamwatch").setLevel(logging.INFO)
    spark.streams.addListener(listener)
    try:
        job_file.execute(spark)
    finally:
        spark.streams.removeListener(listener)


def _query(arguments: argparse.Namespace) -> None:
    query = resolve_choice(QUERIES, arguments.name, "query")
    result = query(build_session(arguments.name), arguments.data)
    if arguments.out:
        result.write.parquet(arguments.out)
    else:
        result.show(truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog="streamwatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="name every job, report and query").set_defaults(
        command=_list
    )
    describe_parser = subparsers.add_parser(
        "describe", help="explain one job, report or query"
    )
    describe_parser.add_argument("name")
    describe_parser.set_defaults(command=_describe)
    run_parser = subparsers.add_parser(
        "run", help="run the job or report that a TOML file describes"
    )
    run_parser.add_argument("file")
    run_parser.set_defaults(command=_run)
    query_parser = subparsers.add_parser(
        "query", help="run a query over a folder of stored tables"
    )
    query_parser.add_argument("name")
    query_parser.add_argument(
        "--data", required=True, help="the folder that holds the tables"
    )
    query_parser.add_argument(
        "--out", help="a new folder for the result; without it, show the first rows"
    )
    query_parser.set_defaults(command=_query)
    arguments = parser.parse_args(argv)
    try:
        arguments.command(arguments)
    except SettingsError as exc:
        parser.error(str(exc))
