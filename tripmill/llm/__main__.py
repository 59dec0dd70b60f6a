"""Run a predefined corpus query: ``python -m tripmill.llm QUERY DATA OUTPUT``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tripmill.catalog import get_public_functions
from tripmill.llm import queries
from tripmill.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its result as Parquet."""
    queries_by_name = {
        name: function
        for name, function in get_public_functions(queries).items()
        if function.__annotations__["return"] == "DataFrame"
    }
    parser = argparse.ArgumentParser(
        "python -m tripmill.llm", description=queries.__doc__
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("data", help="dataset folder with one Parquet table per input")
    parser.add_argument("output", help="new Parquet folder for the result")
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    queries_by_name[options.query](spark, options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
