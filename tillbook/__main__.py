"""Run one job from the command line.

    python -m tillbook JOB FOLDER [--set NAME=VALUE ...] [--out PATH [--format parquet|csv|json]] [--master URL]

JOB is any batch job of ``tillbook.plans.queries`` or streaming job of
``tillbook.streaming.jobs``; FOLDER holds the tables.  ``--set`` passes a job
parameter (converted to the type of its default).  Without ``--out`` the
result is shown on the console.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tillbook.plans import queries
from tillbook.session import build_session
from tillbook.sources.sinks import write_csv, write_json, write_table
from tillbook.streaming import jobs as live_jobs


def find_job(name: str):
    """The job function called ``name``, or None."""
    for module in (queries, live_jobs):
        job = getattr(module, name, None)
        if inspect.isfunction(job) and job.__module__ == module.__name__ and not name.startswith("_"):
            params = list(inspect.signature(job).parameters)
            if params[:2] == ["spark", "folder"]:
                return job
    return None


def job_arguments(job, settings: list[str]) -> dict:
    """``NAME=VALUE`` settings typed after the job's parameter defaults."""
    params = inspect.signature(job).parameters
    out = {}
    for item in settings:
        name, _, value = item.partition("=")
        if name not in params or name in ("spark", "folder"):
            raise SystemExit(f"unknown parameter {name!r}; expected one of {', '.join(list(params)[2:])}")
        default = params[name].default
        if isinstance(default, bool):
            out[name] = value.lower() in ("1", "true", "yes")
        elif isinstance(default, int):
            out[name] = int(value)
        elif isinstance(default, float):
            out[name] = float(value)
        else:
            out[name] = value
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tillbook", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("folder")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--out")
    parser.add_argument("--format", choices=("parquet", "csv", "json"), default="parquet")
    parser.add_argument("--master")
    parser.add_argument("--show", type=int, default=50, help="rows shown when there is no --out")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    if job is None:
        raise SystemExit(f"unknown job {args.job!r}")
    kwargs = job_arguments(job, args.set)
    spark = build_session(f"tillbook-{args.job}", master=args.master)
    result = job(spark, args.folder, **kwargs)
    if args.out:
        {"parquet": write_table, "csv": write_csv, "json": write_json}[args.format](result, args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
