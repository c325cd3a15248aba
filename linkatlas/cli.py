"""CLI for web-link analytics on Spark, from archive files to hosts by country, category and ad flag."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from linkatlas.commands import ANALYSES, COMMANDS, URL_STREAMS
from linkatlas.session import build_session
from linkatlas.sources.database import Database
from linkatlas.sources.folder import DataFolder
from linkatlas.sources.remote import CallPolicy

MAX_DISPLAY_ROWS = 100

# argparse settings for each command parameter. Entries with a default are options; the rest are positional.
CLI_ARGUMENTS = {
    "folder": {"type": DataFolder, "help": "the data folder"},
    "gold_folder": {"help": "the folder of a gold table"},
    "snapshot": {"help": "the folder of a snapshot"},
    "source": {"help": "a folder of Parquet files"},
    "analysis": {
        "choices": ANALYSES,
        "metavar": "analysis",
        "help": "one of those listed below",
    },
    "stream": {"choices": URL_STREAMS, "help": "which table to keep"},
    "delivery": {"help": "a name for the delivery; each name is merged only once"},
    "base_url": {"help": "the address of the mirror that publishes the crawls"},
    "crawl": {"help": "the name of a crawl"},
    "segments": {"help": "segments of the crawl, separated by commas or spaces"},
    "location_url": {
        "help": "the address of the location service, with {ip} in place of the address asked about"
    },
    "jdbc_url": {"help": "the JDBC address of the database"},
    "database": {
        "default": None,
        "help": "the JDBC address of a database that holds the URL table",
    },
    "connections": {
        "default": Database.connections,
        "type": int,
        "help": "to the database (default: %(default)s)",
    },
    "locate_with": {
        "default": None,
        "help": "a location service to ask about unplaced hosts; see 'locate --help'",
    },
    "table": {
        "default": Database.table,
        "help": "the database table (default: %(default)s)",
    },
    "properties_file": {
        "default": None,
        "help": "a local file of key=value lines for JDBC, such as user and password",
    },
    "max_files": {
        "default": None,
        "type": int,
        "help": "the most files to fetch from each segment",
    },
    "workers": {
        "default": CallPolicy.workers,
        "type": int,
        "help": "tasks that make calls (default: %(default)s)",
    },
    "calls_per_second": {
        "default": CallPolicy.calls_per_second,
        "type": float,
        "help": "for all workers together",
    },
    "refetch": {
        "default": False,
        "action": "store_true",
        "help": "also replace the files that 'check' found broken",
    },
    "first_page": {
        "default": False,
        "action": "store_true",
        "help": "take only each archive's first page with links",
    },
    "chunks": {
        "default": 1,
        "type": int,
        "help": "into how many parts to divide the archives (default: %(default)s)",
    },
    "wait": {
        "default": 0,
        "type": float,
        "help": "how many seconds to wait for a first archive",
    },
    "every": {
        "default": None,
        "help": "keep watching at this interval, such as '2 minutes'; else catch up and stop",
    },
    "output": {
        "default": None,
        "help": "write all rows to this new Parquet folder, instead of showing the first",
    },
}


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per entry in ``COMMANDS``."""
    parser = argparse.ArgumentParser(prog="linkatlas", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting; may repeat",
    )
    subcommands = parser.add_subparsers(
        dest="command", required=True, metavar="command"
    )
    for name, command in COMMANDS.items():
        signature = inspect.signature(command)
        summary = _get_docstring_summary(command)
        subparser = subcommands.add_parser(
            name,
            help=summary,
            description=summary,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        output_params = ["output"] if signature.return_annotation is DataFrame else []
        for parameter in [*signature.parameters, *output_params][1:]:
            is_option = "default" in CLI_ARGUMENTS[parameter]
            arg_name = f"--{parameter.replace('_', '-')}" if is_option else parameter
            subparser.add_argument(arg_name, **CLI_ARGUMENTS[parameter])
    analysis_help = (
        f"  {name}\n      {_get_docstring_summary(query)}"
        for name, query in ANALYSES.items()
    )
    subcommands.choices["analyse"].epilog = "\n".join(["analyses:", *analysis_help])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, reusing the active Spark session if there is one."""
    options = vars(build_parser().parse_args(argv))
    command = COMMANDS[options.pop("command")]
    output = options.pop("output", None)
    spark_conf = {
        key: value
        for key, _, value in (setting.partition("=") for setting in options.pop("conf"))
    }
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("linkatlas").setLevel(logging.INFO)
    try:
        result = command(
            SparkSession.getActiveSession() or build_session(settings=spark_conf),
            **options,
        )
    except (OSError, ValueError) as error:
        sys.exit(f"linkatlas: {error}")
    if output:
        result.write.parquet(output)
    elif result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=80)
