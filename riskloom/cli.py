"""Command-line interface: ``python -m riskloom JOB [options]``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException

from riskloom import plans, streaming
from riskloom.jobs import JOBS
from riskloom.operators.checks import DataQualityError
from riskloom.session import build_session


def available_jobs() -> dict[str, Callable]:
    """Import the job modules and return all registered jobs, sorted by name."""
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__):
            importlib.import_module(f"{package.__name__}.{module.name}")
    return dict(sorted(JOBS.items()))


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        "riskloom", description="Run a feature or risk-scoring job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, function in available_jobs().items():
        description = inspect.getdoc(function).replace("``", "'")
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(
            inspect.signature(function, eval_str=True).parameters.values()
        )[1:]:
            _add_option(command, parameter)
        command.add_argument(
            "--result",
            help="a new folder for the job's result as Parquet; without it, it is shown",
        )
        command.add_argument(
            "--show", type=int, default=20, help="rows to show (default: %(default)s)"
        )
        command.add_argument(
            "--conf",
            nargs=2,
            action="append",
            metavar=("KEY", "VALUE"),
            help="a Spark setting",
        )
    return parser


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    arg_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    kwargs = (
        {"action": argparse.BooleanOptionalAction}
        if arg_type is bool
        else {"type": arg_type}
    )
    if parameter.default is inspect.Parameter.empty:
        kwargs["required"] = True
    elif parameter.default is not None:
        kwargs.update(default=parameter.default, help="default: %(default)s")
    command.add_argument("--" + parameter.name.replace("_", "-"), **kwargs)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write or show its result."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("job")
    result_dir = options.pop("result")
    rows_to_show = options.pop("show")
    spark_conf = dict(options.pop("conf") or [])
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)

    try:
        result = JOBS[name](build_session(f"riskloom {name}", spark_conf), **options)
        if result_dir is None:
            result.show(rows_to_show, truncate=60)
        else:
            result.write.parquet(result_dir)
    except (DataQualityError, AnalysisException, FileNotFoundError) as error:
        raise SystemExit(f"riskloom {name}: {error}") from error
