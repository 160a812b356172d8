"""Command line: run one job over a data folder.

    python -m emberlens <job> <data_dir> [--output DIR] [--show N]
    spark-submit --py-files emberlens.zip emberlens/__main__.py <job> <data_dir> ...
    python -m emberlens --list

With ``--output`` the job's result is written there as Parquet (replacing an
earlier result); otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from emberlens.jobs import JOBS
from emberlens.session import build_session
from emberlens.sources import sinks


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and print or write its result."""
    parser = argparse.ArgumentParser(prog="emberlens", description="Employee burnout analytics on Spark.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in sorted(JOBS.items()):
            doc = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:34s} {doc}")
        return 0
    if args.job not in JOBS or not args.data_dir:
        parser.error("give a job from --list and the data folder")
    spark = build_session()
    result = JOBS[args.job](spark, args.data_dir)
    if args.output:
        sinks.replace_table(result, args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
