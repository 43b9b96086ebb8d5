"""Run one job from the command line.

    python -m deskflow list
    python -m deskflow misses_by_client --tables /data/desk --out /reports/misses --format parquet
    python -m deskflow ticket_log_weekly --tables /data/desk --param as_of=2024-04-17 --show 20

Jobs are the functions of ``deskflow.jobs`` that take ``(spark, tables_dir,
...)``; ``--param name=value`` sets their keyword parameters (text values;
dates as ``yyyy-MM-dd``). The result is written to ``--out`` (Parquet or
CSV) and/or shown.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable

import deskflow.jobs
from deskflow.session import build_session
from deskflow.sources.files import write_csv, write_table


def available_jobs() -> dict[str, Callable]:
    jobs = {}
    for info in pkgutil.iter_modules(deskflow.jobs.__path__):
        module = importlib.import_module(f"deskflow.jobs.{info.name}")
        for name, fn in vars(module).items():
            if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_"):
                if list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]:
                    jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m deskflow", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("--tables", help="folder holding one <table>.parquet per table")
    parser.add_argument("--param", action="append", default=[], help="keyword parameter name=value")
    parser.add_argument("--out", help="folder to write the result to")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", help="Spark master, e.g. local[*]; default from the environment")
    args = parser.parse_args(argv)

    if args.job == "list":
        for name, fn in sorted(jobs.items()):
            summary = " ".join((inspect.getdoc(fn) or "").split("\n\n")[0].split())
            print(f"{name:36s} {summary}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    if not args.tables:
        parser.error("--tables is required")
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(f"deskflow-{args.job}", master=args.master)
    result = jobs[args.job](spark, args.tables, **params)
    if args.out:
        (write_csv if args.format == "csv" else write_table)(result, args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
