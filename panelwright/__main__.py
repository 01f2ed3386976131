"""Command line: run one job and write its result as Parquet.

    python -m panelwright JOB INPUT_FOLDER OUTPUT_FOLDER [--master URL]

INPUT_FOLDER holds the source tables as ``<table>.parquet``; OUTPUT_FOLDER
must not exist yet. ``python -m panelwright --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from panelwright import jobs
from panelwright.session import build_session, remove_stages


def job_names() -> list[str]:
    out = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"]:
            out.append(name)
    return sorted(out)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m panelwright")
    parser.add_argument("job", nargs="?")
    parser.add_argument("input", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not (args.input and args.output):
        parser.error("give a job name (see --list), an input folder and an output folder")
    spark = build_session(args.master)
    getattr(jobs, args.job)(spark, args.input).write.mode("errorifexists").parquet(args.output)
    remove_stages(spark)
    return 0


if __name__ == "__main__":
    sys.exit(main())
