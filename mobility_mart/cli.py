"""Command-line interface. Set master and cluster sizing via spark-submit or spark-defaults.conf."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from mobility_mart import commands
from mobility_mart.jobs import get_all_jobs, get_area_jobs
from mobility_mart.session import create_session
from mobility_mart.sources.scratch import remove_scratch


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command, creating a SparkSession if none is active."""
    _run(vars(_build_parser().parse_args(argv)))


def offer(
    program: str, jobs: Iterable[Callable], argv: Sequence[str] | None = None
) -> None:
    """Run a CLI like ``main``, with the given jobs as its subcommands."""
    parser = argparse.ArgumentParser(prog=program)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        _add_command(subparsers, job)
    _run(vars(parser.parse_args(argv)))


def _run(options: dict) -> None:
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("mobility_mart").setLevel(logging.INFO)
    handler = options.pop("run")
    spark = SparkSession.getActiveSession()
    if spark:
        handler(spark, **options)
        return
    with create_session() as spark:
        try:
            handler(spark, **options)
        finally:
            remove_scratch(spark)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="mobility-mart")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in (commands.load, commands.report, commands.publish, commands.sql):
        _add_command(subparsers, command)
    for name, help_text, jobs in (
        ("job", "Run one batch job on a folder of raw tables.", get_all_jobs()),
        (
            "stream",
            "Keep one table current from arriving files.",
            get_area_jobs("streaming"),
        ),
    ):
        group = subparsers.add_parser(name, help=help_text).add_subparsers(
            required=True, metavar="NAME"
        )
        for job in jobs.values():
            _add_command(group, job)
    return parser


def _add_command(subparsers, function: Callable) -> None:
    """Register a subcommand, exposing each parameter after the SparkSession as a CLI argument."""
    description = inspect.getdoc(function)
    signature = inspect.signature(function)
    parser = subparsers.add_parser(
        function.__name__, help=description.splitlines()[0], description=description
    )
    for parameter in list(signature.parameters.values())[1:]:
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name)
            continue
        flag = f"--{parameter.name.replace('_', '-')}"
        if parameter.annotation is bool:
            parser.add_argument(flag, action="store_true")
        else:
            arg_type = _get_argument_type(parameter.annotation)
            default = parameter.default
            help_text = None if default is None else f"default: {default}"
            parser.add_argument(flag, type=arg_type, default=default, help=help_text)
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--save-to", help="store the whole result as Parquet in this folder"
        )
        parser.add_argument(
            "--show", type=int, default=20, help="rows to print otherwise (20)"
        )
        parser.set_defaults(run=partial(_deliver, function))
    else:
        parser.set_defaults(run=function)


def _get_argument_type(annotation) -> Callable[[str], object]:
    if annotation in (date, date | None):
        return date.fromisoformat
    return annotation if annotation in (int, float) else str


def _deliver(
    job: Callable, spark: SparkSession, save_to: str | None, show: int, **options
) -> None:
    result = job(spark, **options)
    if save_to:
        result.write.parquet(save_to)
    else:
        result.show(show, truncate=False)
