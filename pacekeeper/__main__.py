"""Run one job from the command line.

    python -m pacekeeper <job> <tables_dir> [--work DIR] [--out DIR] [--master URL]

The job's result is written as Parquet to ``--out`` (replacing it) or, without it,
counted and a few rows are shown. ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pacekeeper.jobs import catalog
from pacekeeper.session import build_session


def main(argv: list[str] | None = None) -> int:
    jobs = catalog()
    parser = argparse.ArgumentParser(prog="python -m pacekeeper", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", choices=sorted(jobs), metavar="job")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--work", help="folder for what the job writes (default: below "
                                       "spark.checkpoint.dir)")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--master", help="Spark master URL (default: from spark-submit)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if not args.tables_dir:
        parser.error("tables_dir is required")
    spark = build_session(f"pacekeeper-{args.job}", master=args.master)
    job = jobs[args.job]
    kwargs = {"work_dir": args.work} if args.work and "work_dir" in inspect.signature(job).parameters else {}
    result = job(spark, args.tables_dir, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        print(f"{args.job}: {result.count()} rows")
        result.show(5, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
