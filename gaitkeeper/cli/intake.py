"""Commands that inspect raw files and validate them against the declared schemas."""

from __future__ import annotations

from argparse import Namespace
from typing import Any

from pyspark.sql.functions import lit

from gaitkeeper.audits.feed_quality import schema_drift
from gaitkeeper.cli.arguments import (
    add_command,
    add_folder_options,
    add_output_options,
    output_result,
)
from gaitkeeper.feeds import FEEDS
from gaitkeeper.operators.frames import union_all
from gaitkeeper.sources.intake import validate_feeds
from gaitkeeper.sources.json_files import infer_columns, read_lines
from gaitkeeper.sources.lakehouse import Lakehouse

_FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}


def register(subparsers: Any) -> None:
    """Register this module's subcommands."""
    add_folder_options(add_command(subparsers, "screen", _quarantine_invalid_lines))

    infer_parser = add_command(subparsers, "infer-schema", _infer_schema)
    infer_parser.add_argument("folders", nargs="+", metavar="FOLDER")
    add_output_options(infer_parser)

    drift_parser = add_command(subparsers, "schema-drift", _report_schema_drift)
    drift_parser.add_argument("feed", choices=_FEEDS_BY_NAME)
    drift_parser.add_argument(
        "folders", nargs="+", metavar="FOLDER", help="the deliveries, oldest first"
    )
    add_output_options(drift_parser)


def _quarantine_invalid_lines(lakehouse: Lakehouse, args: Namespace) -> None:
    """Split each feed's lines into the tables <feed>_accepted and <feed>_quarantine."""
    lines = {
        feed: read_lines(lakehouse.spark, getattr(args, feed.name)) for feed in FEEDS
    }
    validate_feeds(lakehouse, lines)


def _infer_schema(lakehouse: Lakehouse, args: Namespace) -> None:
    """Infer column names and types from the JSON Lines files under the given directories."""
    output_result(
        lakehouse, args, infer_columns(read_lines(lakehouse.spark, args.folders))
    )


def _report_schema_drift(lakehouse: Lakehouse, args: Namespace) -> None:
    """Report schema drift: the field name variants and types first seen in each feed delivery."""
    deliveries = union_all(
        read_lines(lakehouse.spark, folder).withColumn("delivery", lit(delivery_number))
        for delivery_number, folder in enumerate(args.folders, 1)
    )
    output_result(lakehouse, args, schema_drift(deliveries, _FEEDS_BY_NAME[args.feed]))
