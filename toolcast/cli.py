"""Command-line interface: `python -m toolcast JOB --data-dir FOLDER [options]`.

Each library entry point is exposed as a job, with its parameters as command-line options.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from toolcast import models, plans, streaming
from toolcast.session import build_session

Job = Callable[..., DataFrame]


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return a module's jobs by name: its public functions taking `(spark, data_dir, ...)`, except `read_*`."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and function.__module__ == module.__name__
        and not name.startswith(("_", "read_"))
    }


def find_jobs() -> dict[str, Job]:
    """Discover all jobs in the batch, streaming and model packages."""
    jobs = {}
    for package in (plans, streaming, models):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            jobs |= get_module_jobs(importlib.import_module(module.name))
    return dict(sorted(jobs.items()))


def build_parser(jobs: dict[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. `run_date` and `run_year` default to the current date and year."""
    parser = argparse.ArgumentParser(
        prog="toolcast", description="Run one job and show or export its result."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    today = date.today()
    defaults = {"run_date": today, "run_year": today.year}
    for name, job in (jobs or find_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            default = defaults.get(parameter.name, parameter.default)
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_infer_argument_kwargs(default),
            )
        subparser.add_argument(
            "--output", help="write the whole result as Parquet to this new folder"
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("toolcast").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show(truncate=False)


def _infer_argument_kwargs(default: object) -> dict[str, object]:
    """Infer `add_argument` keyword arguments from a parameter's default value."""
    if default is inspect.Parameter.empty:
        return {"required": True}
    if default is None:
        return {}
    base_kwargs = {"default": default, "help": "default: %(default)s"}
    if isinstance(default, bool):
        return {**base_kwargs, "action": argparse.BooleanOptionalAction}
    if isinstance(default, tuple):
        return {**base_kwargs, "nargs": "+", "type": type(default[0])}
    return {
        **base_kwargs,
        "type": date.fromisoformat if isinstance(default, date) else type(default),
    }
