"""Command-line interface with one subcommand per job, exposing the job's keyword arguments as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass, replace
from datetime import date
from decimal import Decimal
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from leaktrace import jobs
from leaktrace.days import RunDays, resolve_relative_day
from leaktrace.session import build_session
from leaktrace.sources.workspace import scratch_space

DESCRIPTION = "Trace which app or address leaked case orders."

# A string option is treated as a day if its name contains one of these substrings.
_DAY_OPTION_MARKERS = ("day", "_until", "_from")


def _get_job_options(job: Callable[..., DataFrame]) -> dict[str, Any]:
    """Return the job's optional parameters mapped to their defaults."""
    parameters = inspect.signature(job).parameters.values()
    return {
        p.name: p.default
        for p in parameters
        if p.default is not inspect.Parameter.empty
    }


def _parse_decimal(text: str) -> Decimal:
    try:
        return Decimal(text)
    except ArithmeticError:
        raise argparse.ArgumentTypeError(f"{text!r} is not a number") from None


def _get_converter(name: str, default: Any) -> Callable[[str], Any]:
    option_type = str if default is None else type(default)
    if option_type is str and any(marker in name for marker in _DAY_OPTION_MARKERS):
        return lambda text: resolve_relative_day(text, date.today())
    return _parse_decimal if option_type is Decimal else option_type


def _add_option(parser: argparse.ArgumentParser, name: str, default: Any) -> None:
    """Add a ``--name`` option, or one ``--name.field`` option per field if the default is a dataclass."""
    flag = f"--{name.replace('_', '-')}"
    kwargs = {
        "dest": name,
        "default": argparse.SUPPRESS,
        "help": None if default is None else f"default: {default}",
    }
    if is_dataclass(default):
        for field, value in asdict(default).items():
            _add_option(parser, f"{name}.{field}", value)
    elif isinstance(default, bool):
        parser.add_argument(flag, action=argparse.BooleanOptionalAction, **kwargs)
    elif isinstance(default, tuple):
        parser.add_argument(
            flag, type=type(default[0]), nargs="+", metavar="VALUE", **kwargs
        )
    else:
        parser.add_argument(
            flag, type=_get_converter(name, default), metavar="VALUE", **kwargs
        )


def build_parser(
    offered: ModuleType = jobs, description: str = DESCRIPTION
) -> argparse.ArgumentParser:
    """Build a parser whose subcommands, options and help come from the jobs' signatures and docstrings."""
    parser = argparse.ArgumentParser(prog="leaktrace", description=description)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name in offered.__all__:
        job = getattr(offered, name)
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.add_argument(
            "data_dir", help="folder of the feeds, or catalog:DATABASE"
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the returned rows to this new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print if not saving",
        )
        for option, default in _get_job_options(job).items():
            _add_option(subparser, option, default)
    return parser


def build_job_kwargs(
    job: Callable[..., DataFrame], options: dict[str, Any]
) -> dict[str, Any]:
    """Build the job's keyword arguments from parsed options. Unspecified days are derived from the business day."""
    kwargs = {}
    for name, default in _get_job_options(job).items():
        fields = {
            key.removeprefix(f"{name}."): value
            for key, value in options.items()
            if key.startswith(f"{name}.")
        }
        if isinstance(default, RunDays):
            kwargs[name] = RunDays.of(**{"business": default.business, **fields})
        else:
            kwargs[name] = (
                replace(default, **fields) if fields else options.get(name, default)
            )
    return kwargs


def _run_job(job: Callable[..., DataFrame], options: argparse.Namespace) -> None:
    kwargs = build_job_kwargs(job, vars(options))
    spark = build_session()
    with scratch_space(spark):
        result_df = job(spark, options.data_dir, **kwargs)
        if options.save:
            result_df.write.parquet(options.save)
        else:
            result_df.show(options.show, truncate=60)


def main(
    argv: Sequence[str] | None = None,
    offered: ModuleType = jobs,
    description: str = DESCRIPTION,
) -> None:
    """Run a job from the ``offered`` module. Exit with status 2 on invalid days or feeds."""
    parser = build_parser(offered, description)
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("leaktrace").setLevel(logging.INFO)
    try:
        _run_job(getattr(offered, options.job), options)
    except ValueError as error:
        parser.exit(2, f"leaktrace {options.job}: {error}\n")
