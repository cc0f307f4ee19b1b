"""Run one job from the command line.

    python -m tillgrid JOB DATA_DIR [--show N | --out PATH]
    python -m tillgrid --list

DATA_DIR holds the tables as ``<name>.parquet``. Without ``--out`` the first N
rows of the result are printed; with it the result is written as Parquet to a
new folder PATH.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillgrid.plans import arrival_jobs, feed_jobs, grid_jobs, history_jobs, purchase_jobs
from tillgrid.streaming import jobs as stream_jobs
from tillgrid.streaming import silences

JOB_MODULES = (purchase_jobs, grid_jobs, feed_jobs, arrival_jobs, history_jobs, stream_jobs, silences)


def job_catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public function of the job modules taking (spark, data_dir)."""
    catalog = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                catalog[name] = fn
    return catalog


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tillgrid", description="Run one tillgrid job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    args = parser.parse_args(argv)
    catalog = job_catalog()
    if args.list:
        for name in sorted(catalog):
            doc = (catalog[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return
    if not args.job or not args.data_dir:
        parser.error("give a job and a data folder, or --list")
    if args.job not in catalog:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"tillgrid {args.job}").getOrCreate()
    result = catalog[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
