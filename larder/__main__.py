"""Command line for the curation jobs.

    python -m larder curate-menus   <tables folder> <target folder>
    python -m larder curate-reviews <tables folder> <target folder>
    python -m larder <table job>    <tables folder> <target folder> [--limit N]

A table job, such as ``dish_range_job``, writes one table; with a limit it is a
trial run on that many rows.  Under ``spark-submit`` the submitted session and
its settings are used; run directly, a local session is created.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from larder.jobs import curation
from larder.jobs.runner import Snapshots, now_utc
from larder.session import build_session

JOBS = {
    "curate-menus": curation.curate_menus_job,
    "curate-reviews": curation.curate_reviews_job,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="larder", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted({*JOBS, *curation.TABLE_JOBS}))
    parser.add_argument("tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("target", help="folder receiving one folder per written table")
    parser.add_argument("--snapshots", help="root folder for text snapshots (default: under target)")
    parser.add_argument("--limit", type=int, help="trial run of a table job on this many rows")
    args = parser.parse_args(argv)
    if args.limit is not None and args.job in JOBS:
        parser.error("only table jobs take a limit")

    spark = SparkSession.getActiveSession() or build_session()
    target = args.target.rstrip("/")
    snapshots = Snapshots(args.snapshots or f"{target}/_snapshots", now_utc())
    if args.job in JOBS:
        counts = JOBS[args.job](spark, args.tables, target_root=target, snapshots=snapshots)
        for row in counts.orderBy("table_name").collect():
            print(f"{row.table_name}\t{row.row_count}")
        return
    table = curation.TABLE_JOBS[args.job].table
    if args.limit is None:
        written = curation.table_job(spark, args.tables, args.job, f"{target}/{table}", snapshots)
    else:
        written = curation.table_job_trial(spark, args.tables, args.job, args.limit, f"{target}/{table}")[1]
    print(f"{table}\t{written.count()}")


if __name__ == "__main__":
    main()
