"""Run one job over a folder of tables from the command line.

    python -m tarmac list
    python -m tarmac run delays_by_month /data/tables
    python -m tarmac run clean_table /data/tables --out /data/results/clean_table
    python -m tarmac prepare /data/exports /data/prepared
    spark-submit --py-files tarmac.zip -m tarmac run route_delay_summary s3a://bucket/tables

Without ``--out`` the first rows are shown; with it the whole result is
written as Parquet to a new folder (an existing folder is an error).
``explain`` prints the physical plan of a job's result; jobs that store
tables or fit models do that work first.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import tarmac.plans
from tarmac.plans.ingest import prepare_csv


# Functions of (spark, tables_dir) that give a job its input rather than a result.
INPUT_HELPERS = {"flights", "cleaned_flights", "training_rows", "scored_flights"}


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of the plans modules: public functions of (spark, tables_dir) returning a DataFrame."""
    found: dict[str, Callable] = {}
    for info in pkgutil.iter_modules(tarmac.plans.__path__):
        module = importlib.import_module(f"tarmac.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in INPUT_HELPERS:
                continue
            signature = inspect.signature(fn)
            if list(signature.parameters)[:2] == ["spark", "tables_dir"] and signature.return_annotation == "DataFrame":
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tarmac")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    explain = sub.add_parser("explain", help="print a job's physical plan")
    explain.add_argument("job")
    explain.add_argument("tables_dir")
    prepare = sub.add_parser("prepare", help="clean CSV exports into a Parquet snapshot")
    prepare.add_argument("csv", help="file, folder or pattern, as a path or URI")
    prepare.add_argument("out", help="new folder for the snapshot and the checks beside it")
    args = parser.parse_args(argv)
    if args.command == "prepare":
        print(prepare_csv(SparkSession.builder.appName("tarmac-prepare").getOrCreate(), args.csv, args.out))
        return
    available = jobs()
    if args.command == "list":
        for name, fn in available.items():
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'python -m tarmac list'")
    spark = SparkSession.builder.appName(f"tarmac-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    if args.command == "explain":
        result.explain("formatted")
        return
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
