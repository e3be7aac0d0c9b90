"""Command line: run one job over a folder of raw tables.

    python -m onboardlens JOB DATA_DIR [--out FOLDER] [--show N] [--master URL]

The job's result is written as Parquet to ``--out`` if given, else its first
``--show`` rows are printed.  ``python -m onboardlens --list`` lists the jobs.
A daily warehouse refresh, for example, is

    python -m onboardlens refresh_warehouse /data/raw
"""

from __future__ import annotations

import argparse
import inspect
import sys

from onboardlens import jobs
from onboardlens.session import build_session


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="onboardlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(f"{n}: {(getattr(jobs, n).__doc__ or '').strip().splitlines()[0]}"
                        for n in job_names()))
        return 0
    if args.job not in job_names() or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR; see --list")
    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
