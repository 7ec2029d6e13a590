"""Command line: ``python -m tillflow list`` or
``python -m tillflow run JOB FOLDER [--show N | --write PATH]``."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tillflow.plans.catalog import jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillflow", description=__doc__)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a data folder")
    run.add_argument("job")
    run.add_argument("folder", help="folder with tx_messages.parquet and the other tables")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--write", help="write the whole result as Parquet here instead")
    args = parser.parse_args(argv)

    catalog = jobs()
    if args.command == "list":
        for name, fn in catalog.items():
            summary = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:36s} {summary[0] if summary else ''}")
        return
    spark = SparkSession.builder.appName(f"tillflow {args.job}").getOrCreate()
    result = catalog[args.job](spark, args.folder)
    if args.write:
        result.write.mode("overwrite").parquet(args.write)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
