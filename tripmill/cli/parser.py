"""Build the command-line interface from the command functions' signatures and docstrings."""

import argparse
import inspect
import logging
import sys
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from tripmill.catalog import discover_queries, get_public_functions
from tripmill.cli import daily, datasets, ledger, streams, tables
from tripmill.errors import TripmillError
from tripmill.session import build_session

_COMMAND_MODULES = (tables, daily, ledger, streams, datasets)
_MAX_DISPLAY_ROWS = 40

_OPTION_HELP = {
    "allow_new_columns": "add columns that the table lacks instead of refusing the file",
    "batch_usage": "Parquet path of the compute service's batch records",
    "checkpoint": "folder in which the stream keeps its progress",
    "data": "dataset folder with one Parquet table per input",
    "deployment_id": "number under which this installation is logged",
    "file": "path of a monthly Parquet file of trips",
    "file_month": "the month that the file was published for, YYYY-MM",
    "inbox": "folder in which Parquet files of trips land",
    "interval": "keep running at this interval, such as '1 minute'; else stop once caught up",
    "job": "the daily job to run",
    "keep_runs": "how many of the latest daily runs' states must stay readable",
    "keep_versions": "how many of the latest versions must stay readable",
    "ledger": "location of the performance ledger",
    "ledger_files": "Parquet path of raw ledger files, as deployment_id and csv_text",
    "lookup": "path of the zone lookup CSV",
    "month": "pickup month, YYYY-MM",
    "name": "name of the table in the catalog, as namespace.table",
    "one_by_one": "run the jobs in turn, so that each logged duration is that job's alone",
    "output": "folder that holds <output name>/<run date> for each job",
    "progress": "folder in which finished jobs are recorded",
    "quarantine": "location of the table for rejected rows",
    "query": "name of a ready-made query",
    "raw": "folder of the raw monthly files, or one *.parquet archive with a file_month column",
    "run_date": "date of the run, YYYYMMDD",
    "schedule": "JSON file with first_file, and appends and deletes by run number",
    "side_table": "location of the table for the rows that the stream sets aside",
    "stream": "the streaming job to run",
    "summary": "location of the stored revenue and tip summary",
    "table": "location of the stored table",
    "task_results": "Parquet path of the scheduler's task results",
    "validated": "new folder for the accepted and the quarantined trips",
    "view": "which report to give, by default the series",
    "warehouse": "folder that holds the named tables",
    "window_months": "how many months the table keeps, the file's own included",
    "zones": "location of the stored zone table",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    save_to = options.pop("save_to", None)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tripmill").setLevel(logging.INFO)
    if "spark" in inspect.signature(command).parameters:
        options["spark"] = SparkSession.getActiveSession() or build_session()
    try:
        result = command(**options)
    except TripmillError as error:
        print(f"tripmill: {error}", file=sys.stderr)
        return 1
    if save_to is not None:
        result.write.parquet(save_to)
    elif result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tripmill", description="Daily Spark jobs over cab trips."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    choices = {
        "job": daily.JOBS,
        "query": sorted(discover_queries()),
        "stream": streams.STREAMS,
        "view": ledger.VIEWS,
    }
    for module in _COMMAND_MODULES:
        for name, command in get_public_functions(module).items():
            summary = command.__doc__
            signature = inspect.signature(command)
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=summary, description=summary
            )
            subparser.set_defaults(command=command)
            for param in signature.parameters.values():
                if param.kind is param.KEYWORD_ONLY:
                    _add_option(subparser, param, choices.get(param.name))
            if signature.return_annotation is DataFrame:
                subparser.add_argument(
                    "--save-to",
                    help="new Parquet folder for the result; else its start is shown",
                )
    return parser


def _add_option(
    parser: argparse.ArgumentParser,
    param: inspect.Parameter,
    choices: Collection[str] | None,
) -> None:
    flag = f"--{param.name.replace('_', '-')}"
    description = _OPTION_HELP[param.name]
    if param.annotation is bool:
        parser.add_argument(flag, action="store_true", help=description)
        return
    parser.add_argument(
        flag,
        type=int if param.annotation is int else str,
        required=param.default is param.empty,
        default=param.default,
        choices=choices,
        metavar=param.name.upper(),
        help=f"{description}: %(choices)s" if choices else description,
    )
