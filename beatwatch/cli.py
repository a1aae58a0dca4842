"""Command-line interface: `python -m beatwatch JOB --source FOLDER [--target FOLDER] [settings]`.

Job options are generated from keyword arguments, which keeps the help text in sync with the code.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from beatwatch.catalog import JOBS, JOBS_BY_CATEGORY
from beatwatch.session import build_session
from beatwatch.sources.console import preview


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = build_session(f"beatwatch {args.job}", args.master)
    spark.sparkContext.setLogLevel(args.log_level)
    try:
        run(spark, args)
    finally:
        spark.stop()


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a parsed command in an existing session, then save or show its result."""
    job = JOBS[args.job]
    source = dict(args.table) | ({"*": args.source} if args.source else {})
    job_kwargs = {
        name: _resolve_argument(args, name, default)
        for name, default in _get_parameter_defaults(job).items()
    }
    result_df = job(spark, source, **job_kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        preview(f"Result of {args.job}", result_df, args.show)
    return result_df


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    raw_formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        "beatwatch",
        description="Run a job. @FILE reads further arguments from FILE, one per line.",
        epilog=_format_job_list(),
        formatter_class=raw_formatter,
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(
        dest="job", required=True, metavar="JOB", help="see below"
    )
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, description=description, formatter_class=raw_formatter
        )
        _add_common_options(subparser)
        _add_job_options(subparser.add_argument_group("settings of this job"), job)
    return parser


def _format_job_list() -> str:
    lines = []
    for category, jobs in JOBS_BY_CATEGORY.items():
        lines.append(f"\n{category}:")
        lines += (
            f"  {job.__name__}\n      {inspect.getdoc(job).splitlines()[0]}"
            for job in jobs
        )
    return "\n".join(lines)


def _add_common_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--source", help="folder or database URL that holds the input tables"
    )
    parser.add_argument(
        "--table",
        type=_named_location,
        action="append",
        default=[],
        metavar="NAME=LOCATION",
        help="an input that lies elsewhere: a path, a database URL or a kafka:// address",
    )
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print instead"
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--log-level", default="ERROR", help="how much Spark itself logs"
    )


def _named_location(text: str) -> tuple[str, str]:
    name, _, location = text.partition("=")
    if not (name and location):
        raise argparse.ArgumentTypeError("expected NAME=LOCATION")
    return name, location


def _get_parameter_defaults(function: Callable) -> dict[str, object]:
    parameters = inspect.signature(function).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }


def _add_job_options(group, function: Callable) -> None:
    """Add one option per optional parameter, or one per field for dataclasses such as rules."""
    hints = typing.get_type_hints(function)
    for name, default in _get_parameter_defaults(function).items():
        flag = f"--{name.replace('_', '-')}"
        arg_type = next(iter(typing.get_args(hints[name])), hints[name])
        if dataclasses.is_dataclass(default):
            _add_job_options(group, type(default))
        elif arg_type is bool:
            group.add_argument(flag, action="store_true")
        else:
            group.add_argument(
                flag,
                type=arg_type,
                nargs="+" if isinstance(default, tuple) else None,
                default=default,
                metavar="TEXT" if arg_type is str else "N",
                help=None if default is None else "default: %(default)s",
            )


def _resolve_argument(args: argparse.Namespace, name: str, default: object) -> object:
    if not dataclasses.is_dataclass(default):
        return getattr(args, name)
    return type(default)(
        **{
            field: getattr(args, field)
            for field in _get_parameter_defaults(type(default))
        }
    )
