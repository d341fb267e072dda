"""Command-line interface with one subcommand per library entry point.

python -m ledgerloom run_maintenance_cycle EXTRACT --state-dir STATE
python -m ledgerloom receivables_aging STATE --output REPORT
"""

import argparse
import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable, Sequence
from datetime import date, datetime
from itertools import chain

from pyspark.sql import DataFrame

import ledgerloom
from ledgerloom.clock import UTC, to_utc
from ledgerloom.jobs.runner import Job
from ledgerloom.plans.cycle import JOBS_BY_NAME
from ledgerloom.session import build_session

_ENTRY_POINT_PACKAGES = (
    "ingest",
    "jobs",
    "models",
    "plans",
    "quality",
    "reports",
    "streaming",
)


def discover_entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions that require exactly ``(spark, data_dir)`` and return a DataFrame, keyed by name."""
    entry_points = {}
    packages = [
        importlib.import_module(f"ledgerloom.{name}") for name in _ENTRY_POINT_PACKAGES
    ]
    for module in chain(
        *(pkgutil.iter_modules(pkg.__path__, f"{pkg.__name__}.") for pkg in packages)
    ):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            signature = inspect.signature(function)
            required = [
                param.name
                for param in signature.parameters.values()
                if param.default is param.empty
            ]
            if (
                required == ["spark", "data_dir"]
                and signature.return_annotation is DataFrame
            ):
                entry_points[name] = function
    return dict(sorted(entry_points.items()))


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    function = options.pop("function")
    output = options.pop("output")
    num_rows = options.pop("show")
    result = function(build_session(), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(num_rows, truncate=False)


def _instant(text: str) -> datetime:
    return to_utc(datetime.fromisoformat(text))


def _job(name: str) -> Job:
    if name not in JOBS_BY_NAME:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(JOBS_BY_NAME)}")
    return JOBS_BY_NAME[name]


# Maps parameter types to argparse options. Parameters of other types can only be set from Python.
_ARGPARSE_OPTIONS_BY_TYPE = {
    str | None: {"metavar": "FOLDER"},
    int: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime: {"type": _instant, "metavar": "YYYY-MM-DDTHH:MM"},
    Sequence[Job]: {"type": _job, "nargs": "+", "metavar": "JOB"},
}


def _build_description(function: Callable) -> str:
    """Build help text from a function's docstring and that of the transform it references, if any."""
    text = inspect.getdoc(function)
    reference = re.search(r"; see ``(\w+)``", text)
    if reference:
        text = f"{text.replace(reference[0], '')}\n\n{inspect.getdoc(function.__globals__[reference[1]])}"
    return text.replace("``", "")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerloom", description=ledgerloom.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in discover_entry_points().items():
        help_text = _build_description(function)
        command = subparsers.add_parser(
            name,
            help=help_text.splitlines()[0].replace("%", "%%"),
            description=help_text,
        )
        command.set_defaults(function=function)
        command.add_argument("data_dir", help="an extract or a state folder")
        for parameter in inspect.signature(function).parameters.values():
            if parameter.annotation in _ARGPARSE_OPTIONS_BY_TYPE:
                default = (
                    datetime.now(UTC)
                    if parameter.name == "clock"
                    else argparse.SUPPRESS
                )
                flag = f"--{parameter.name.replace('_', '-')}"
                command.add_argument(
                    flag,
                    default=default,
                    **_ARGPARSE_OPTIONS_BY_TYPE[parameter.annotation],
                )
        command.add_argument(
            "--output",
            metavar="FOLDER",
            help="write the whole result to this new Parquet folder",
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="or print this many rows of it",
        )
    return parser
