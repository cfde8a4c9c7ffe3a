"""CLI that exposes each ``lotwise.plans`` job as a subcommand, with keyword-only args as options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace
from datetime import date, datetime
from types import ModuleType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from lotwise.operators.holidays import collect_holiday_dates
from lotwise.plans import (
    features,
    forecasting,
    history,
    ingestion,
    monitoring,
    pricing,
    recommendations,
    refresh,
    sites,
    streams,
    training,
)
from lotwise.session import build_session
from lotwise.sources.tables import read_calendar

_MODULES = (
    ingestion,
    history,
    monitoring,
    sites,
    pricing,
    features,
    training,
    forecasting,
    recommendations,
    streams,
    refresh,
)
_ARG_PARSERS = {
    str: str,
    str | None: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    datetime | None: datetime.fromisoformat,
}


def discover_jobs(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: public functions whose first parameters are ``spark, data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    annotation = parameter.annotation
    default = parameter.default
    if is_dataclass(default):
        arg_kwargs = {
            "type": lambda text: replace(default, **json.loads(text)),
            "metavar": "JSON",
        }
    elif get_origin(annotation) is Sequence:
        arg_kwargs = {"type": _ARG_PARSERS[get_args(annotation)[0]], "nargs": "*"}
    elif annotation in _ARG_PARSERS:
        arg_kwargs = {"type": _ARG_PARSERS[annotation]}
    else:
        return
    if default is parameter.empty:
        subparser.add_argument(flag, required=True, **arg_kwargs)
    else:
        help_text = None if default is None else f"default: {default}"
        subparser.add_argument(flag, default=default, help=help_text, **arg_kwargs)
    if parameter.name == "holidays":
        help_text = "Parquet table whose holiday_date column replaces --holidays"
        subparser.add_argument(
            "--calendar", dest="holiday_table", metavar="TABLE", help=help_text
        )


def build_parser(modules: Sequence[ModuleType] = _MODULES) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="lotwise", description="Run one data job.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="folder of the input tables, each as NAME.parquet"
        )
        subparser.add_argument(
            "--result", help="new folder for the result; otherwise it is shown"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    """Run the job named on the command line."""
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lotwise").setLevel(logging.INFO)
    spark = build_session()
    if holiday_table := options.pop("holiday_table", None):
        options["holidays"] = collect_holiday_dates(read_calendar(spark, holiday_table))
    result_df = job(spark, **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show()
