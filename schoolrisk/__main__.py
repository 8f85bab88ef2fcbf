"""Run one job from the command line.

    python -m schoolrisk JOB BASE_DIR [--show N] [--output PATH] [--master URL]
    spark-submit --py-files schoolrisk.zip schoolrisk/__main__.py refresh_risk_model /data/exports

``JOB`` is any function of ``schoolrisk.plans.jobs`` (``--list`` prints them).
The result is shown (``--show``) or written as Parquet to a new ``--output``
folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from schoolrisk.plans import jobs
from schoolrisk.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_")
                  and name != "preparation_record")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="schoolrisk", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("base_dir", nargs="?", help="folder holding the <table>.parquet exports")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0: none)")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.base_dir:
        parser.error(f"unknown job {args.job!r} or missing BASE_DIR; see --list")
    spark = SparkSession.getActiveSession()
    if spark is None or args.master:
        spark = build_session(args.master or "local[*]")
    result = getattr(jobs, args.job)(spark, args.base_dir)
    if args.output:
        result.write.parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
