"""Command line: run one job over a folder of tables and show or write its result.

    python -m coverstats top_products_report --tables /data/tables --param h=5 --param country=Italy
    python -m coverstats coreset_kcenter_summary --tables /data/tables --param k=10 --param z=100 \\
        --param partitions=16 --out /data/out/summary

Parameters are ``name=value`` pairs passed to the job as keyword arguments; values are read
as integers, floats or comma-separated lists when they look like them, else as text.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from pyspark.sql import SparkSession

from coverstats.plans import geometry_jobs, load_jobs, retail_jobs, text_jobs

MODULES = (retail_jobs, text_jobs, geometry_jobs, load_jobs)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def parse_value(text: str):
    if "," in text:
        return [parse_value(t) for t in text.split(",") if t]
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="coverstats", description="Run a coverstats job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    args = parser.parse_args(argv)
    params = {}
    for p in args.param:
        name, _, value = p.partition("=")
        params[name] = parse_value(value)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("coverstats").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"coverstats-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables, **params)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
