"""Command-line interface with one subcommand per job, run against the configured lakehouse.

The exit code is 0 on success, 1 if a check or job precondition fails, and 2 on a usage error.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from gaitkeeper.audits.checks import DataQualityError
from gaitkeeper.cli import builds, checks, intake, queries, reports, streams, upkeep
from gaitkeeper.cli.arguments import assignment
from gaitkeeper.plans.refresh import DeliveryOutOfOrderError
from gaitkeeper.session import start_session
from gaitkeeper.sources.files import HiddenDataError
from gaitkeeper.sources.intake import LineCountMismatch
from gaitkeeper.sources.lakehouse import FORMATS, Lakehouse
from gaitkeeper.sources.scratch import workspace
from gaitkeeper.sources.tables import SchemaConflict, TableNotReady

logger = logging.getLogger("gaitkeeper")

_USER_ERRORS = (
    AnalysisException,
    DataQualityError,
    DeliveryOutOfOrderError,
    FileExistsError,
    FileNotFoundError,
    HiddenDataError,
    LineCountMismatch,
    SchemaConflict,
    TableNotReady,
)


def make_parser() -> argparse.ArgumentParser:
    """Build the argument parser with the global options and all subcommands."""
    parser = argparse.ArgumentParser(prog="gaitkeeper", description=__doc__)
    parser.add_argument(
        "--database", required=True, help="catalog database of the tables"
    )
    parser.add_argument("--root", required=True, help="folder that holds the zones")
    parser.add_argument(
        "--format", choices=FORMATS, default="json", help="of new tables' files"
    )
    parser.add_argument(
        "--location",
        type=assignment,
        action="append",
        default=[],
        metavar="TABLE=FOLDER",
        help="keep a table somewhere else than under the root",
    )
    parser.add_argument(
        "--master", help="Spark master, if the environment does not set one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (builds, checks, intake, reports, upkeep, streams, queries):
        module.register(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, clean up its temporary files, and return the exit code."""
    args = make_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = start_session(args.master)
    lakehouse = Lakehouse(
        spark, args.database, args.root, args.format, dict(args.location)
    )
    try:
        with workspace(spark):
            args.run(lakehouse, args)
    except _USER_ERRORS as error:
        logger.error("%s", error)
        return 1
    return 0
