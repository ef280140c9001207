"""Command-line interface with one subcommand per job and options derived from the job's parameters."""

import argparse
import dataclasses
import inspect
import pkgutil
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from clicktide.jobs import JOBS
from clicktide.plans.catalog import QUERIES
from clicktide.session import build_session
from clicktide.streaming.runner import Run


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    name = options.pop("command")
    function = query if name == "query" else JOBS[name]
    job_kwargs = {
        parameter.name: options.pop(parameter.name)
        for parameter in _get_job_parameters(function)
    }

    spark = build_session(f"clicktide {name}")
    if _is_stream_job(function):
        function(Run(spark, **options), **job_kwargs)
    elif _returns_dataframe(function):
        function(spark, **job_kwargs).write.parquet(options["output"])
    else:
        function(spark, **job_kwargs)


def query(spark: SparkSession, *, name: str, data_dir: str) -> DataFrame:
    """Run a predefined query against a directory containing the shop's tables."""
    if name not in QUERIES:
        raise SystemExit(
            f"unknown query {name!r}; choose from {', '.join(sorted(QUERIES))}"
        )
    return QUERIES[name](spark, data_dir)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="clicktide", description="Clickstream, order and payment jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in sorted({**JOBS, "query": query}.items()):
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in _get_job_parameters(function):
            _add_option(subparser, parameter)
        if _is_stream_job(function):
            _add_run_options(subparser)
        elif _returns_dataframe(function):
            subparser.add_argument(
                "--output", required=True, help="new folder for the result, as Parquet"
            )
    return parser


def _get_job_parameters(function: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(function).parameters.values())[1:]


def _is_stream_job(function: Callable) -> bool:
    return "run" in inspect.signature(function).parameters


def _returns_dataframe(function: Callable) -> bool:
    return inspect.signature(function).return_annotation is DataFrame


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    annotation = parameter.annotation
    if annotation is bool:
        parser.add_argument(flag, action="store_true")
    elif typing.get_origin(annotation) is Callable or dataclasses.is_dataclass(
        annotation
    ):
        option_kwargs = (
            {"required": True}
            if parameter.default is parameter.empty
            else {"default": parameter.default}
        )
        parser.add_argument(
            flag, type=pkgutil.resolve_name, metavar="MODULE:NAME", **option_kwargs
        )
    elif parameter.default is parameter.empty:
        parser.add_argument(flag, type=annotation, required=True)
    else:
        value_type, *_ = typing.get_args(annotation) or [annotation]
        parser.add_argument(
            flag,
            type=value_type,
            default=parameter.default,
            help="default: %(default)s",
        )


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("running the stream")
    group.add_argument(
        "--output", required=True, help="shared folder for the job's tables"
    )
    group.add_argument(
        "--checkpoint",
        required=True,
        help="shared folder for its position and state; reuse it to resume",
    )
    group.add_argument(
        "--trigger-seconds",
        type=float,
        help="run without end, looking for new input at this interval",
    )
    group.add_argument(
        "--max-files-per-trigger",
        type=int,
        help="take in at most this many files per micro-batch",
    )
    group.add_argument(
        "--max-batch-bytes",
        type=int,
        help="take in about this much input per micro-batch at most",
    )
    group.add_argument(
        "--set-aside-strays",
        action="store_true",
        help="put rows out of arrival order in a side table",
    )
    group.add_argument(
        "--state-partitions",
        type=int,
        help="state stores per aggregate; fixed at the first start",
    )
    group.add_argument(
        "--end-of-input",
        action="store_true",
        help="no more input will come: fire all pending timers",
    )
