"""Command line: run a named batch job over a folder of tables.

    python -m trendlens list
    python -m trendlens run hot_items --input /data/shop --output /data/out/hot_items
    python -m trendlens explain hot_pages --input /data/shop

The output is written as Parquet (overwriting the output folder).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from trendlens.plans.catalog import JOBS
from trendlens.session import RECOMMENDED_CONF


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="trendlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named jobs")
    for name in ("run", "explain"):
        p = sub.add_parser(name)
        p.add_argument("job", choices=sorted(JOBS))
        p.add_argument("--input", required=True, help="folder of the Parquet tables")
        if name == "run":
            p.add_argument("--output", required=True, help="folder for the result")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            print(name)
        return 0
    builder = SparkSession.builder.appName(f"trendlens-{args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = JOBS[args.job](spark, args.input)
    if args.command == "explain":
        result.explain("formatted")
    else:
        result.write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
