"""Run a job by name: `python -m shelfcast JOB DATA_DIR [NAME=VALUE ...] [--output PATH]`."""

from __future__ import annotations

import argparse
import dataclasses
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shelfcast import plans, streaming

Job = Callable[..., DataFrame]


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the functions in `module` whose first parameters are `spark` and `data_dir`, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def discover_jobs() -> dict[str, Job]:
    """Return all jobs in the batch and streaming packages, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def parse_options(job: Job, assignments: Sequence[str]) -> dict[str, Any]:
    """Parse `name=value` pairs into keyword arguments. Non-string values are parsed as JSON."""
    parameters = inspect.signature(job).parameters.values()
    keyword_params = {
        param.name: param for param in parameters if param.kind is param.KEYWORD_ONLY
    }
    options = {}
    for assignment in assignments:
        name, _, value = assignment.partition("=")
        if name not in keyword_params:
            raise ValueError(
                f"{job.__name__} has no option {name!r}; its options are {list(keyword_params)}"
            )
        if keyword_params[name].annotation.startswith("str"):
            options[name] = value
        elif dataclasses.is_dataclass(keyword_params[name].default):
            options[name] = dataclasses.replace(
                keyword_params[name].default, **json.loads(value)
            )
        else:
            options[name] = json.loads(value)
    return options


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run one of `jobs` (the retail jobs by default) and write the result as Parquet or show it."""
    jobs = jobs or discover_jobs()
    summaries = (
        f"  {name}\n      {jobs[name].__doc__.splitlines()[0]}" for name in sorted(jobs)
    )
    parser = argparse.ArgumentParser(
        prog="shelfcast",
        epilog="jobs:\n" + "\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder of the input tables"
    )
    parser.add_argument(
        "options", nargs="*", metavar="NAME=VALUE", help="an option of the job"
    )
    parser.add_argument(
        "--output", metavar="PATH", help="a new folder for the result, as Parquet"
    )
    args = parser.parse_intermixed_args(argv)
    try:
        options = parse_options(jobs[args.job], args.options)
    except (TypeError, ValueError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"shelfcast {args.job}").getOrCreate()
    result_df = jobs[args.job](spark, args.data_dir, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()
