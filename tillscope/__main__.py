"""Command line: list the ready-to-run jobs, or run one and write its result as Parquet.

    python -m tillscope list
    python -m tillscope run sales_by_category --data /data/retail --out /data/out/by_category
    python -m tillscope run fraud_statistics --data /data/retail --show 20

With ``spark-submit``, pass this module's path and the same arguments; the session then comes
from the submit configuration (set ``spark.checkpoint.dir`` to a shared folder on a cluster).
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ``run_<name>`` job of ``tillscope.jobs``, by name."""
    from tillscope.jobs import cleaning, fraud, insights, ranking, reviews, sales, stores

    jobs = {}
    for module in (cleaning, sales, ranking, fraud, reviews, insights, stores):
        for attr in sorted(dir(module)):
            if attr.startswith("run_"):
                jobs[attr[len("run_"):]] = getattr(module, attr)
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillscope", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder with the input Parquet tables")
    run.add_argument("--out", help="write the result here as Parquet (replacing it)")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name, job in jobs.items():
            summary = (job.__doc__ or "").strip().splitlines()[0] if job.__doc__ else ""
            print(f"{name:32s} {summary}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = SparkSession.builder.appName(f"tillscope-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.data)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
