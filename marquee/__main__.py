"""Run one job from the command line.

    python -m marquee list
    python -m marquee run JOB DATA_DIR [--show N] [--write PATH] [--format parquet]

``run`` builds a session with ``marquee.session.builder()``, runs the job over
the data folder, and either shows the first rows or writes the whole result.
Jobs are the public functions of ``marquee.plans`` taking (spark, data_dir).
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

import marquee.plans
from marquee.session import builder


def discover_jobs() -> dict[str, object]:
    jobs = {}
    for module_info in pkgutil.iter_modules(marquee.plans.__path__):
        module = importlib.import_module(f"marquee.plans.{module_info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
                jobs[name] = fn
    return dict(sorted(jobs.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m marquee")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    run.add_argument("--write", help="write the whole result to this path instead of showing it")
    run.add_argument("--format", default="parquet")
    args = parser.parse_args(argv)

    jobs = discover_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            summary = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:32s} {summary}")
        return
    if args.job not in jobs:
        parser.error(f"unknown job {args.job}; see `python -m marquee list`")
    spark = builder(f"marquee-{args.job}").getOrCreate()
    try:
        result = jobs[args.job](spark, args.data_dir)
        if args.write:
            result.write.mode("overwrite").format(args.format).save(args.write)
        else:
            result.show(args.show, truncate=False)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
