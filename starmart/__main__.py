"""Run one job over a landing folder from the command line.

    python -m starmart build_warehouse /data/landing
    python -m starmart build_from_csv /data/delivery
    python -m starmart macronutrient_supply /data/landing --show 20
    python -m starmart --list
"""

from __future__ import annotations

import argparse

from starmart.jobs import catalog


def main() -> None:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("landing_dir", nargs="?", help="folder holding the landing Parquet tables, or the CSV files for build_from_csv")
    parser.add_argument("--show", type=int, default=0, help="print the first N result rows")
    parser.add_argument("--output", help="also write the result as Parquet to this folder")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args()
    jobs = catalog.JOBS
    if args.list or not args.job:
        for name in sorted(jobs):
            print(f"{name:32s} {catalog.describe(name)}")
        return
    if args.landing_dir is None:
        parser.error("landing_dir is required")

    from starmart.session import build_session

    spark = build_session(args.master)
    result = jobs[args.job](spark, args.landing_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    elif not args.output:
        print(f"{args.job}: {result.count()} rows")


if __name__ == "__main__":
    main()
