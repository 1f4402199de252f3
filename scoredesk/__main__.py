"""Run a job from the command line: ``python -m scoredesk JOB DATA_DIR``."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from scoredesk.jobs import (
    calls,
    fleet,
    latency,
    meters,
    models,
    outcomes,
    scoring,
    traffic,
)
from scoredesk.session import build_session


def get_available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job entry points, keyed by name."""
    return discover_jobs(
        scoring, calls, outcomes, meters, latency, fleet, traffic, models
    )


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """Run the job named in the arguments, or list the available jobs if none is given."""
    jobs = jobs or get_available_jobs()
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.job is None:
        summaries = {
            name: inspect.getdoc(job).splitlines()[0] for name, job in jobs.items()
        }
        print("\n".join(f"{name:28} {summary}" for name, summary in summaries.items()))
        return
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; run without arguments for the list")
    job = jobs[args.job]
    if args.data_dir is None:
        parameters = list(inspect.signature(job).parameters.values())[2:]
        print(inspect.getdoc(job))
        for parameter in parameters:
            print(f"  --set {parameter.name}={parameter.default!r}")
        return
    kwargs = {name: _parse_value(text) for name, text in args.set}
    try:
        inspect.signature(job).bind(None, args.data_dir, **kwargs)
    except TypeError as error:
        parser.error(f"{args.job} {error}")
    result = job(
        build_session(args.job, args.master, dict(args.conf)), args.data_dir, **kwargs
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="scoredesk", description="Run a job, or list the jobs."
    )
    parser.add_argument(
        "job", nargs="?", help="the job; alone, it is described and not run"
    )
    parser.add_argument("data_dir", nargs="?", help="the folder with the input tables")
    parser.add_argument(
        "--save", metavar="PATH", help="write the result here, not to the screen"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    kv_opts = {
        "action": "append",
        "default": [],
        "type": _pair,
        "metavar": "NAME=VALUE",
    }
    parser.add_argument(
        "--set", help="a parameter of the job, as JSON or plain text", **kv_opts
    )
    parser.add_argument("--conf", help="a Spark option", **kv_opts)
    return parser


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _parse_value(text: str) -> Any:
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


if __name__ == "__main__":
    main()
