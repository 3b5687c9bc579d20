"""Command-line entry point for the scheduled jobs and ad-hoc queries.

Run with ``spark-submit`` (cluster settings, including
``spark.checkpoint.dir``, come from the submit configuration)::

    spark-submit -m fundbars.cli daily   --tables /data/landing --root /data/warehouse
    spark-submit -m fundbars.cli load    --tables /data/landing --root /data/warehouse/raw
    spark-submit -m fundbars.cli refresh --tables /data/landing --root /data/warehouse
    spark-submit -m fundbars.cli query daily_performance --tables /data/landing --show 20

Jobs write everything first and then exit non-zero if a run or a data test
failed, so a scheduler's retry sees the failure without losing the good
part of the load.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from fundbars import catalog
from fundbars.plans.daily_run import daily_warehouse_run
from fundbars.plans.incremental import incremental_load
from fundbars.plans.refresh import warehouse_refresh
from fundbars.sources.tables import Tables


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fundbars")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("daily", "load", "refresh"):
        p = sub.add_parser(name)
        p.add_argument("--tables", required=True, help="folder with the stored tables")
        p.add_argument("--root", required=True, help="warehouse folder the job writes")
        p.add_argument("--as-of", default=None, help="report date (default: today)")
        p.add_argument("--now", default=None, help="load timestamp (default: now)")
        p.add_argument("--benchmark", default=catalog.BENCHMARK)
    q = sub.add_parser("query")
    q.add_argument("name")
    q.add_argument("--tables", required=True)
    q.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"fundbars-{args.command}").getOrCreate()
    if args.command == "query":
        getattr(catalog, args.name)(spark, args.tables).show(args.show, truncate=False)
        return 0
    t = Tables(spark, args.tables)
    if args.command == "load":
        result = incremental_load(spark, t.quote_payloads, args.root, args.now, t.price_bars, t.load_cursors)
        result.run_status.show(truncate=False)
    elif args.command == "refresh":
        result = warehouse_refresh(
            spark, t.price_bars, t.fund_versions, t.markets, args.root, args.as_of, args.now, args.benchmark
        )
        result.summary.show(truncate=False)
    else:
        result = daily_warehouse_run(
            spark,
            t.quote_payloads,
            t.price_bars,
            t.load_cursors,
            t.fund_versions,
            t.fund_snapshots,
            t.markets,
            args.root,
            args.as_of,
            args.now,
            args.benchmark,
        )
        result.summary.show(truncate=False)
    try:
        result.raise_for_failures()
    except RuntimeError as err:
        print(f"fundbars {args.command}: {err}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
