"""Run one named report from the command line.

    python -m pricetrends ticker_summary /data/market --show 20
    python -m pricetrends sector_year_trends /data/market --since 2012-01-01 --output /shared/reports/sector_trends
    python -m pricetrends same_trend_groups /data/market --years 2014 2015 2016 --show 20

``--output`` publishes the report as a new version folder (Parquet) under the
given folder and prints its path; ``--show`` prints the first rows.
``--since`` and ``--years`` apply to reports that take them.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from pricetrends import queries
from pricetrends.functions.prices import as_date
from pricetrends.session import new_version_dir


def report_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(queries, inspect.isfunction)
                  if fn.__module__ == queries.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m pricetrends", description="Run one named report.")
    parser.add_argument("report", choices=report_names())
    parser.add_argument("folder", help="folder holding prices.parquet, companies.parquet, ...")
    parser.add_argument("--output", help="publish the report as a new version folder under this folder")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--since", type=as_date, help="first day that counts, yyyy-mm-dd")
    parser.add_argument("--years", type=int, nargs="+", help="calendar years to compare")
    args = parser.parse_args(argv)
    report = getattr(queries, args.report)
    options = {name: value for name, value in (("since", args.since), ("years", args.years)) if value is not None}
    for name in options:
        if name not in inspect.signature(report).parameters:
            parser.error(f"{args.report} takes no --{name}")
    spark = SparkSession.builder.appName(f"pricetrends {args.report}").getOrCreate()
    df = report(spark, args.folder, **options)
    if args.output:
        path = new_version_dir(args.output)
        df.write.mode("errorifexists").parquet(path)
        print(path)
    if args.show:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
