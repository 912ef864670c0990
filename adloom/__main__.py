"""Command line: run the full optimization over one report folder.

    python -m adloom --reports /shared/reports/2027-01 --out /shared/out/run-1 --run-time 2027-01-01T00:00:00
"""

from __future__ import annotations

import argparse
from datetime import datetime

from .plans.pipeline import run_optimization
from .session import build_session
from .sources.reports import read_csv_reports


def main() -> None:
    ap = argparse.ArgumentParser(prog="adloom", description="Sponsored-product optimization run")
    ap.add_argument("--reports", required=True, help="folder holding <report>.parquet tables")
    ap.add_argument("--csv", action="store_true", help="the folder holds headed <report>.csv exports instead")
    ap.add_argument("--total-budget", type=float, help="soft cap on the sum of recommended daily budgets")
    ap.add_argument("--out", required=True, help="shared output folder for this run")
    ap.add_argument("--run-time", required=True, help="run time stamped into output names (ISO format)")
    ap.add_argument("--master", default=None, help="Spark master; default: the cluster's")
    args = ap.parse_args()
    spark = build_session(args.master) if args.master else build_session()
    summary, manifest = run_optimization(
        spark, args.reports, args.out, datetime.fromisoformat(args.run_time),
        raw=read_csv_reports(spark, args.reports) if args.csv else None, total_budget=args.total_budget,
    )
    manifest.show(truncate=False)
    summary.show(truncate=False, vertical=True)


if __name__ == "__main__":
    main()
