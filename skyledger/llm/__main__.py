"""Run one corpus query: ``python -m skyledger.llm NAME DATA_DIR [--output FOLDER]``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from skyledger.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    """Show a query's first rows, or write the full result to a new Parquet directory."""
    queries_by_name = {
        name: query
        for name, query in inspect.getmembers(queries, inspect.isfunction)
        if query.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser(
        prog="skyledger.llm",
        epilog="\n".join(
            f"  {name:24}{query.__doc__}" for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=queries_by_name, metavar="name", help="one of the names below"
    )
    parser.add_argument("data_dir", help="the corpus folder")
    parser.add_argument(
        "--output", help="a new folder to which the result is written as Parquet"
    )
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName("skyledger").config(
        "spark.ui.enabled", False
    )
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    result_df = queries_by_name[args.name](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
