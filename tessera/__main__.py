"""Command line: run one report over a folder of tables and write or show the result.

    python -m tessera list
    python -m tessera run monthly_bill /data/tables --out /warehouse/monthly_bill
    python -m tessera run funnel /data/tables --show 20
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tessera.catalog import REPORTS
from tessera.session import build_session
from tessera.sources.io import write_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tessera")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run one report")
    run.add_argument("report", choices=sorted(REPORTS))
    run.add_argument("tables", help="folder holding <table>.parquet files")
    run.add_argument("--out", help="write the result here as parquet (replacing earlier output)")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(REPORTS):
            doc = (REPORTS[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return
    existing = SparkSession.getActiveSession()
    spark = build_session(app=f"tessera-{args.report}", master=args.master)
    result = REPORTS[args.report](spark, args.tables)
    if args.out:
        write_table(result, args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    if existing is None:  # stop only a session this command started
        spark.stop()


if __name__ == "__main__":
    main()
