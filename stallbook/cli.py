"""Command-line interface. Each entry point becomes a subcommand, and its parameters become options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from stallbook.catalog import get_entry_points
from stallbook.plans.closing import LOAD_MODES
from stallbook.plans.loads import LOADS
from stallbook.runtime import scratch_scope
from stallbook.session import build_session
from stallbook.sinks.database import Database
from stallbook.sources.layout import PageLayout
from stallbook.streaming.watch import STREAM_NAMES


def _load_database_config(path: str) -> Database:
    """Load database settings from a JSON file, which keeps passwords out of the process list."""
    return Database(**json.loads(Path(path).read_text("utf-8")))


def _load_page_layout(path: str) -> PageLayout:
    return PageLayout(**json.loads(Path(path).read_text("utf-8")))


_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPTIONS = {
    "data_dir": {"help": "folder of the input tables"},
    "output_dir": {
        "help": "folder of the written tables; where optional, the default is a scratch folder"
    },
    "download_dir": {
        "help": "folder of XLSX files to read instead of the table of workbooks"
    },
    "database": {
        "type": _load_database_config,
        "metavar": "FILE",
        "help": "JSON file with the JDBC url, properties and targets",
    },
    "layout": {
        "type": _load_page_layout,
        "metavar": "FILE",
        "help": "JSON file with page markers and the product link text",
    },
    "modes": {
        "nargs": "+",
        "choices": LOAD_MODES,
        "help": "the ways to load; both by default",
    },
    "lateness": {
        "metavar": "INTERVAL",
        "help": "how late a poll may reach the state store, such as '48 hours'",
    },
    "arrival": {
        "choices": ["fetched_at", "response_id"],
        "help": "replay in time order, or in landing order",
    },
    "jobs": {
        "nargs": "+",
        "choices": list(LOADS),
        "help": "the loads to run; all by default",
    },
    "stream": {"choices": STREAM_NAMES, "help": "the stream to run"},
    "inbox": {"help": "folder in which capture files land"},
    "inbox_format": {
        "choices": ["parquet", "json", "xlsx"],
        "help": "their format; parquet by default",
    },
    "every": {
        "metavar": "INTERVAL",
        "help": "such as '1 minute'; without it, stop once caught up",
    },
    "max_files": {"type": int, "help": "the most files in one micro-batch"},
    "first_day": {**_DATE_OPTION, "help": "the first business day to take"},
    "last_day": {**_DATE_OPTION, "help": "the last business day to take"},
    "run_day": {**_DATE_OPTION, "help": "the day on which the requests will be sent"},
    "max_days": {"type": int, "help": "stop each job after this many days"},
    "stop_after_days": {"type": int, "help": "days to load before the rehearsed stop"},
    "max_size": {"type": int, "help": "the most SKUs in one request"},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stallbook", description="Loads, streams and reports for seller data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in get_entry_points().items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(function=function)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **_OPTIONS[parameter.name],
            )
        subparser.add_argument(
            "--save",
            metavar="NEW_DIR",
            help="write the result as Parquet instead of showing it",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(_build_parser().parse_args(argv))
    function = arguments.pop("function")
    save_dir = arguments.pop("save")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    with scratch_scope():
        result = function(build_session(), **arguments)
        if isinstance(result, DataFrame) and save_dir:
            result.write.parquet(save_dir)
        elif isinstance(result, DataFrame):
            result.show(truncate=40)
        elif result is not None:
            print(json.dumps(result, default=str))
