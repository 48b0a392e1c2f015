"""Command line: import a folder of flight tables, then print the punctuality reports.

    python -m tardyjet SOURCE TARGET [--overwrite] [--k 3] [--city "New York"]

SOURCE holds ``flight_records``, ``carrier_lookup`` and ``airport_lookup`` as Parquet;
TARGET receives the enriched flights. Add ``--csv FLIGHTS CARRIERS AIRPORTS`` to import
delivered CSV files instead of SOURCE's tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tardyjet.operators.reports import format_report
from tardyjet.plans import jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tardyjet", description=__doc__.splitlines()[0])
    parser.add_argument("source", help="folder holding the flight and lookup tables")
    parser.add_argument("target", help="where the enriched flights are stored")
    parser.add_argument("--overwrite", action="store_true", help="replace an existing target")
    parser.add_argument("--k", type=int, default=3, help="rows per report")
    parser.add_argument("--city", default="New York", help="city for the airlines-to-city report")
    parser.add_argument("--csv", nargs=3, metavar=("FLIGHTS", "CARRIERS", "AIRPORTS"), help="import CSV files")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("tardyjet").getOrCreate()
    if args.csv:
        result = jobs.flight_import_csv(spark, *args.csv, args.target, overwrite=args.overwrite)
    else:
        result = jobs.flight_import(spark, args.source, args.target, overwrite=args.overwrite)
    print(f"Imported {result.row_count} rows into {result.target}")
    report = jobs.run_report(spark, result.target, k=args.k, city=args.city)
    print(format_report(report.collect(), k=args.k, city=args.city))
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
