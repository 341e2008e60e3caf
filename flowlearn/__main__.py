"""Command line: run one job over a folder of tables and write its result as Parquet.

    python -m flowlearn <job> <data_dir> <output_dir> [--show N]

Jobs are listed by ``python -m flowlearn --list``.  The session comes from the
usual Spark settings (``spark-submit`` or ``SPARK_*`` variables); a local one
is created when none is configured.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    from flowlearn.jobs.registry import JOBS

    p = argparse.ArgumentParser(prog="flowlearn", description="Run one flowlearn job.")
    p.add_argument("job", nargs="?", help="job name")
    p.add_argument("data_dir", nargs="?", help="folder holding the Parquet tables")
    p.add_argument("output_dir", nargs="?", help="where to write the result as Parquet")
    p.add_argument("--show", type=int, default=0, help="also print the first N rows")
    p.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = p.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.data_dir or not args.output_dir:
        p.error("give a known job, a data folder and an output folder")
    spark = SparkSession.builder.appName(f"flowlearn-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    result.write.mode("overwrite").parquet(args.output_dir)
    if args.show:
        spark.read.parquet(args.output_dir).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
