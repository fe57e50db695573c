"""Command line: run one job over a folder of raw Parquet inputs.

    python -m lendwatch <job> <input folder> [--out <folder>] [--show N]

Without ``--out`` the result is printed (``--show`` rows, default 20); with
it, the result is written there as Parquet, replacing any earlier content.
``python -m lendwatch --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from lendwatch.plans import jobs
from lendwatch.session import build_session
from lendwatch.sources.sinks import replace_table


def available_jobs() -> dict:
    return {
        name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters) == ["spark", "base"]
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lendwatch", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("base", nargs="?", help="folder holding the raw Parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    known = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(known.items()):
            print(f"{name:42s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in known or not args.base:
        parser.error("give a job from --list and an input folder")
    spark = build_session()
    result = known[args.job](spark, args.base)
    if args.out:
        replace_table(result, args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
