"""Command-line interface for running jobs manually or from a scheduler."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException

from shelfrank import commands
from shelfrank.errors import NotFound, ShelfrankError
from shelfrank.plans.daily import TODAY
from shelfrank.plans.staged_run import TASKS
from shelfrank.schemas import LOG_SCHEMAS
from shelfrank.session import build_session
from shelfrank.sources.inputs import Inputs

EXIT_FAILED, EXIT_NOT_FOUND = 1, 4


def day(text: str) -> date:
    """Parse a yyyy-MM-dd date."""
    return date.fromisoformat(text)


def day_or_today(text: str) -> date | str:
    """Parse a date or the ``TODAY`` sentinel, which stands for the day the job runs."""
    return TODAY if text == TODAY else day(text)


_OPTIONS = {
    "advertiser": {"help": "advertiser ID, matched exactly"},
    "archive": {"help": "location of the archive"},
    "batch": {"help": "Parquet file or folder with the store's columns"},
    "connection": {
        "help": "JSON file with the JDBC url and properties such as user and password"
    },
    "counts": {"help": "location of the daily counts that this command keeps"},
    "data": {"help": "folder of Parquet input tables"},
    "dataset": {"choices": list(LOG_SCHEMAS)},
    "days": {"type": int, "help": "days to look back (default: %(default)s)"},
    "delivery": {"help": "ID under which the delivery is recorded"},
    "file": {"help": "a CSV file of any size"},
    "file_bytes": {"type": int, "help": "target file size (default: %(default)s)"},
    "first": {"type": day, "help": "first run date"},
    "inputs": {"help": "folder of input tables"},
    "interval": {
        "help": "time between batches, such as '5 minutes' (default: stop once caught up)"
    },
    "job": {"choices": list(commands.STREAM_JOBS)},
    "k": {"type": int, "help": "list length (default: %(default)s)"},
    "last": {"type": day, "help": "last run date"},
    "mode": {
        "choices": ["replace", "insert", "upsert"],
        "help": "default: %(default)s",
    },
    "model": {"help": "top_products or top_ctr"},
    "name": {"help": "a name from list-queries, such as traffic.ctr_anomalies"},
    "output": {"help": "location to write to"},
    "quarantine": {"help": "location for the rows that are set aside"},
    "rebuild": {
        "action": "store_true",
        "help": "count the whole window instead of advancing",
    },
    "run_date": {"type": day, "help": "run date as yyyy-MM-dd"},
    "since": {
        "type": day,
        "help": "do not open files that were last changed before this date",
    },
    "stages": {"help": "location of the stage outputs"},
    "store": {"help": "location of the store"},
    "strict": {"action": "store_true", "help": "fail on a malformed date"},
    "table": {"help": "the table to work on"},
    "task": {
        "choices": TASKS,
        "help": "run just this task, even if it has finished before",
    },
    "uploads": {
        "help": "folder of CSV files whose names, or whose folders' names, start with their dataset"
    },
    "version": {"type": int, "help": "version number, as logged by the commit"},
    "whole_dates": {
        "action": "store_true",
        "help": "never split a date, so that publishes may run meanwhile",
    },
    "window_end": {
        "type": day_or_today,
        "help": f"a date or '{TODAY}' (default: the run date)",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build one subcommand per public function in ``commands``. Parameters without a default are required."""
    parser = argparse.ArgumentParser(
        prog="shelfrank", description="Product recommendations for advertisers."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, function in vars(commands).items():
        if inspect.getmodule(function) is not commands or name.startswith("_"):
            continue
        subparser = subparsers.add_parser(name.replace("_", "-"), help=function.__doc__)
        subparser.description = function.__doc__
        subparser.set_defaults(function=function)
        for parameter in inspect.signature(function).parameters.values():
            if parameter.name == "spark":
                continue
            flag = f"--{parameter.name.replace('_', '-')}"
            required = parameter.default is parameter.empty
            subparser.add_argument(
                flag,
                required=required,
                default=parameter.default,
                **_OPTIONS[parameter.name],
            )
            if parameter.name == "inputs":
                subparser.add_argument(
                    "--format", choices=["parquet", "orc", "csv"], default="parquet"
                )
                subparser.add_argument(
                    "--multi-line",
                    action="store_true",
                    help="CSV fields may hold line breaks",
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = build_parser()
    arguments = vars(parser.parse_args(argv))
    if (arguments.get("first") or date.min) > (arguments.get("last") or date.max):
        parser.error("--first lies after --last")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shelfrank").setLevel(logging.INFO)
    function = arguments.pop("function")
    if "inputs" in arguments:
        read_options = arguments.pop("format"), arguments.pop("multi_line")
        arguments["inputs"] = Inputs(
            build_session(), arguments["inputs"], *read_options
        )
    if "spark" in inspect.signature(function).parameters:
        arguments["spark"] = build_session()
    try:
        function(**arguments)
    except (ShelfrankError, AnalysisException) as error:
        print(f"shelfrank: {error}", file=sys.stderr)
        return EXIT_NOT_FOUND if isinstance(error, NotFound) else EXIT_FAILED
    return 0
