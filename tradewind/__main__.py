"""Run one job from the command line.

    python -m tradewind list
    python -m tradewind sales_by_category_monthly /data/marketplace --show 20
    python -m tradewind load_warehouse /data/marketplace --out /shared/reports/load_counts

Uses the active Spark configuration (``spark-submit`` settings, or a local session when
run directly). ``--out`` writes the result as Parquet instead of printing it.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession


def job_names() -> list[str]:
    """Names of the runnable jobs."""
    from tradewind.plans import jobs

    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and getattr(fn, "__wrapped__", None) is not None
    )


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run one job."""
    parser = argparse.ArgumentParser(prog="tradewind", description="Run a marketplace analytics job.")
    parser.add_argument("job", help="job name, or 'list' to print the available jobs")
    parser.add_argument("root", nargs="?", help="folder holding the raw exports (<name>.parquet)")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--out", help="write the result as Parquet to this folder instead of printing it")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.root:
        parser.error("give a job name from 'list' and the exports folder")
    from tradewind.plans import jobs
    from tradewind.session import LOCAL_CONF

    builder = SparkSession.builder.appName(f"tradewind-{args.job}")
    if not SparkSession.getActiveSession():
        for key, value in LOCAL_CONF.items():
            builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = getattr(jobs, args.job)(spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
