"""Command-line interface: list the built-in queries, or run one and show or save its result."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from quayside.plans.registry import get_all_queries
from quayside.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    queries = get_all_queries()
    parser = argparse.ArgumentParser(prog="quayside", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every query and say what it does")
    run_parser = subparsers.add_parser("run", help="run one query")
    run_parser.add_argument("query", choices=queries, metavar="QUERY")
    run_parser.add_argument(
        "data_dir",
        metavar="DATA_DIR",
        help="the folder with one NAME.parquet per table",
    )
    run_parser.add_argument(
        "--output",
        help="write the result as Parquet to this new folder instead of showing it",
    )
    run_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, query in sorted(queries.items()):
            print(f"{name:28}{query.__doc__}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    result_df = queries[args.query](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
