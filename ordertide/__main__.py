"""Run one named job from the command line.

    python -m ordertide JOB BASE_DIR [--out FOLDER] [--show N] [--run-dir FOLDER] [--table NAME]

JOB is a function name from ``ordertide.plans`` (for example
``orders_by_customer`` or ``revenue_by_region_window_job``); BASE_DIR holds the
landed tables (``order_events.parquet``, ``order_messages.parquet``, ...).
With ``--out`` the result is written there as Parquet, otherwise the first
N rows are shown.  ``--run-dir`` names the folder of a streaming job's checkpoint
and sink; given again after a stop, the job resumes.  ``--table`` names the catalog table
that a merge job updates.  Under spark-submit, pass this file as the application.
"""

from __future__ import annotations

import argparse
import importlib
import sys

PLAN_MODULES = ("batch", "ingest", "changelog", "maintenance", "streaming", "steps")


def find_job(name: str):
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"ordertide.plans.{module_name}")
        job = getattr(module, name, None)
        if callable(job) and getattr(job, "__module__", "") == module.__name__:
            return job
    raise SystemExit(f"no job named {name!r} in ordertide.plans")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ordertide", description="Run one order job.")
    parser.add_argument("job")
    parser.add_argument("base_dir")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--run-dir", help="keep a streaming job's checkpoint and sink here, and resume from it")
    parser.add_argument("--table", help="the catalog table that a merge job updates")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"ordertide-{args.job}").getOrCreate()
    result = job(spark, args.base_dir, **{k: v for k, v in (("run_dir", args.run_dir), ("table", args.table)) if v})
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
