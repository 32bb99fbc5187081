"""Run one job from the command line and print its result.

    python -m obsflow <job> <folder> [--rows N] [--master URL]

``job`` is the name of a job function in ``obsflow.plans`` (for example
``state_year_summary`` or ``summary_stream_to_console``); ``folder`` holds
the tables it reads.
"""

from __future__ import annotations

import argparse
import sys

from .plans import export, history, messages, streams, yearly_files

PLAN_MODULES = (messages, export, yearly_files, history, streams)


def find_job(name: str):
    """The job function called ``name`` in the plan modules."""
    for module in PLAN_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and fn.__module__ == module.__name__:
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m obsflow", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    job = find_job(args.job)

    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"obsflow {args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    try:
        job(spark, args.folder).show(args.rows, truncate=False)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
