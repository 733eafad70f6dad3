"""Command-line run: scan the movie and rating CSV files, evaluate the
requested metrics in order and write their report.

    python -m reelscope --movies <folder or glob> --ratings <folder or glob> \\
        --output <folder> [--metrics 1,2,3,4,5,6] [--show]

Every id is checked before anything is read.  The report lines are written
under ``<output>/report`` (text) and ``<output>/lines`` (Parquet), each
metric's result under ``<output>/results``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from reelscope.plans.metrics import DEFAULT_IDS, metrics_report, resolve_metrics


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reelscope", description=__doc__.split("\n\n")[0])
    parser.add_argument("--movies", required=True, help="movie CSV files (folder, file or glob)")
    parser.add_argument("--ratings", required=True, help="rating CSV files (folder, file or glob)")
    parser.add_argument("--output", required=True, help="folder for the report and result tables")
    parser.add_argument("--metrics", default=",".join(DEFAULT_IDS), help="comma-separated ids 1-6")
    parser.add_argument("--show", action="store_true", help="also print the report lines")
    args = parser.parse_args(argv)
    ids = args.metrics.split(",")
    resolve_metrics(ids)
    spark = SparkSession.builder.appName("reelscope").getOrCreate()
    lines = metrics_report(spark, args.movies, args.ratings, args.output, ids)
    if args.show:
        for row in lines.orderBy("position", "line_no").toLocalIterator():
            if row.line_no == 1:
                print(f"\n{row.heading}")
            print(row.line)


if __name__ == "__main__":
    main()
