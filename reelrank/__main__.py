"""Run one named job from the command line.

    python -m reelrank --list
    python -m reelrank trending_answer /data/tables --show 20
    python -m reelrank rating_model_report /data/tables --out /shared/report --format json

Without ``--out`` the first rows are printed.  The session comes from
``spark-submit`` settings when launched that way, else a local one.
"""

from __future__ import annotations

import argparse

from reelrank.jobs import all_jobs
from reelrank.session import build_session


def main(argv=None) -> int:
    jobs = all_jobs()
    parser = argparse.ArgumentParser(prog="python -m reelrank", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    if args.list:
        for name, fn in jobs.items():
            summary = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:36s} {summary}")
        return 0
    if not args.job or not args.tables_dir or args.job not in jobs:
        parser.error("give a job name from --list and a tables folder")

    spark = build_session(args.master)
    result = jobs[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
