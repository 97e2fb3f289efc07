"""Run one job from the command line.

    python -m linework JOB TABLES_DIR [OUT_DIR]
    python -m linework --text JOB TEXT_DIR [OUT_DIR]
    python -m linework land_text_folder TEXT_DIR [OUT_DIR]

``TABLES_DIR`` holds the landing tables (``<name>.parquet``).  With ``--text``
the job reads a folder of text files instead, which is landed first.
``OUT_DIR`` is where an exporting job writes (a fresh folder under the
session's checkpoint folder when omitted).  The job's result rows are counted and
the count is printed; ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from linework.plans import addresses, free_text, landing, readings, records, relations, scores
from linework.session import fresh_dir

MODULES = [free_text, scores, readings, relations, addresses, records]


def jobs() -> dict:
    """Every public job of the plan modules: functions taking
    ``(spark, tables_dir, ...)``, and the one that lands text files."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found | {"land_text_folder": landing.land_text_folder}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="linework", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--text", action="store_true")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job or missing tables folder; jobs: {', '.join(sorted(available))}")
    fn = available[args.job]
    spark = SparkSession.builder.appName(f"linework {args.job}").getOrCreate()
    kwargs = {"out_dir": args.out_dir} if "out_dir" in inspect.signature(fn).parameters and args.out_dir else {}
    tables_dir = args.tables_dir
    if args.text and fn is not landing.land_text_folder:
        tables_dir = fresh_dir(spark, "text-tables")
        landing.land_text_folder(spark, args.tables_dir, f"{tables_dir}/{sys.modules[fn.__module__].TABLE}.parquet")
    result = fn(spark, tables_dir, **kwargs)
    print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
