"""Command-line nightly rebuild of the three marts.

    spark-submit --py-files bankmarts.zip bankmarts/plans/nightly.py \\
        --raw s3a://bank/raw --target s3a://bank/marts --as-of 2025-01-15

or ``python -m bankmarts.plans.nightly ...`` with the package installed.  Reads the five raw
tables from Parquet files in ``--raw`` (or from catalog tables with ``--raw-database``), writes
the ten tables to ``--target`` (or to a catalog database with ``--target-database``), and prints
the row count of each.  ``--as-of`` defaults to today and ``--loaded-at`` to now, both fixed once
for the run.
"""

from __future__ import annotations

import argparse

from bankmarts.plans.refresh import refresh_all
from bankmarts.session import build_session
from bankmarts.sources.raw import CatalogTables, read_catalog_tables, read_raw_tables


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(description="Rebuild the customer, package and monthly flow marts.")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--raw", help="folder with clienti.parquet, conti.parquet, ...")
    source.add_argument("--raw-database", help="catalog database holding the five raw tables")
    target = parser.add_mutually_exclusive_group(required=True)
    target.add_argument("--target", help="folder to write the staging tables and marts into")
    target.add_argument("--target-database", help="catalog database to write the tables into")
    parser.add_argument("--as-of", help="reporting date, YYYY-MM-DD (default: today, UTC)")
    parser.add_argument("--loaded-at", help="load stamp, YYYY-MM-DD HH:MM:SS (default: now, UTC)")
    parser.add_argument("--master", help="Spark master, when not given by spark-submit")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    args = parse_args(argv)
    spark = build_session(args.master, app_name="bankmarts-nightly")
    raw = read_raw_tables(spark, args.raw) if args.raw else read_catalog_tables(spark, args.raw_database)
    target = args.target or CatalogTables(args.target_database)
    counts = refresh_all(raw, target, args.as_of, args.loaded_at)
    for row in counts.orderBy("tbl").collect():
        print(f"{row.tbl}\t{row.num_righe}")


if __name__ == "__main__":
    main()
