"""CLI commands for the predefined queries, which run on an archived dataset."""

import inspect
import textwrap

from pyspark.sql import DataFrame, SparkSession

from tripmill.catalog import discover_queries


def list_queries() -> None:
    """Print the name and description of each predefined query."""
    for name, query in discover_queries().items():
        print(name, textwrap.indent(inspect.getdoc(query), "    "), "", sep="\n")


def run_query(spark: SparkSession, *, query: str, data: str) -> DataFrame:
    """Run a predefined query on a dataset directory."""
    return discover_queries()[query](spark, data)
