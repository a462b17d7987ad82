"""Command-line runner: ``python -m eventide.run JOB TABLE_FOLDER OUTPUT``.

Runs one ready-made job of ``eventide.plans`` over the tables in TABLE_FOLDER and writes its result
as Parquet to OUTPUT (replacing it). ``--list`` prints the job names. Under ``spark-submit`` the
session comes from the submit options; otherwise ``--master`` starts one.
"""

from __future__ import annotations

import argparse
import inspect

from eventide.plans import car_jobs, geo_jobs, live_jobs, order_jobs, report_jobs, stream_jobs, table_jobs, text_jobs

MODULES = (text_jobs, order_jobs, car_jobs, geo_jobs, report_jobs, table_jobs, stream_jobs, live_jobs)
# Table loaders of the job modules; they take (spark, root) too but only read a table.
LOADERS = {"regular", "vip", "readings", "positions", "trips"}


def jobs() -> dict:
    """Every public job: a function of (spark, root) defined in one of the job modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or name in LOADERS or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one eventide job and write its result as Parquet.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("output", nargs="?", help="Parquet folder for the result")
    parser.add_argument("--master", default=None, help="Spark master when not under spark-submit")
    parser.add_argument("--list", action="store_true", help="print the job names")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.tables or not args.output:
        parser.error(f"need a known job, a table folder and an output folder; jobs: {', '.join(sorted(available))}")
    from pyspark.sql import SparkSession

    from eventide.session import build_session

    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    available[args.job](spark, args.tables).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
