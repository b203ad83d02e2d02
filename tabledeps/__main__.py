"""Command line for the end-to-end jobs, for ``spark-submit`` or ``python -m tabledeps``.

    python -m tabledeps text  INPUT OUTPUT [--width N] [--drop-trailing-empty]
    python -m tabledeps table INPUT.parquet OUTPUT [--resumable]

Both write a report folder holding one text file with a line
``[X1,X2]:A1,A2`` per left side of a minimal functional dependency.
The output folder must not exist yet.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tabledeps.plans import jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tabledeps", description="Find every minimal functional dependency.")
    sub = parser.add_subparsers(dest="kind", required=True)
    text = sub.add_parser("text", help="headerless comma-separated text; columns are column1..columnN")
    text.add_argument("input")
    text.add_argument("output")
    text.add_argument("--width", type=int, default=None, help="number of fields (default: from the first line)")
    text.add_argument("--drop-trailing-empty", action="store_true", help="ignore empty fields at the end of a line")
    table = sub.add_parser("table", help="a Parquet table; columns keep their names")
    table.add_argument("input")
    table.add_argument("output")
    table.add_argument("--resumable", action="store_true", help="save progress under spark.checkpoint.dir")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("tabledeps").getOrCreate()
    if args.kind == "text":
        jobs.text_job(spark, args.input, args.output, width=args.width, drop_trailing_empty=args.drop_trailing_empty)
    elif args.resumable:
        jobs.resumable_table_job(spark, args.input, args.output)
    else:
        jobs.table_job(spark, args.input, args.output)


if __name__ == "__main__":
    main()
