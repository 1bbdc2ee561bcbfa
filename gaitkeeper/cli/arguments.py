"""Shared command-line arguments and input/output helpers."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame

from gaitkeeper.audits.checks import assert_no_pii_columns
from gaitkeeper.feeds import FEEDS, TRAINING_TABLE, Feed, Landing
from gaitkeeper.operators.frames import lowercase_column_names, project
from gaitkeeper.sources import json_files
from gaitkeeper.sources.lakehouse import Lakehouse
from gaitkeeper.sources.landing import read_declared

SOURCE_HELP = "a folder tree of JSON lines, parquet:PATH or table:NAME"

CommandHandler = Callable[[Lakehouse, argparse.Namespace], None]


def assignment(text: str) -> tuple[str, str]:
    """Parse an argument of the form NAME=VALUE."""
    name, separator, value = text.partition("=")
    if not (name and separator and value):
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text}")
    return name, value


def add_command(
    subparsers: Any, name: str, handler: CommandHandler
) -> argparse.ArgumentParser:
    """Add a subcommand, using the handler's docstring as its help text."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__.splitlines()[0], description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    return parser


def add_source_options(
    parser: argparse.ArgumentParser, feeds: Iterable[Feed] = FEEDS
) -> None:
    """Add an option to override each feed's source, which defaults to its landing table."""
    for feed in feeds:
        help_text = f"{SOURCE_HELP}; by default the table {feed.landing}"
        parser.add_argument(_feed_option_name(feed), metavar="SOURCE", help=help_text)


def add_folder_options(
    parser: argparse.ArgumentParser, feeds: Iterable[Feed] = FEEDS
) -> None:
    """Add a required input directory option for each feed."""
    for feed in feeds:
        help_text = f"folder tree of the {feed.name} feed"
        parser.add_argument(
            _feed_option_name(feed), metavar="FOLDER", required=True, help=help_text
        )


def add_output_options(parser: argparse.ArgumentParser) -> None:
    """Add options to write a command's result to a table instead of showing its first rows."""
    parser.add_argument(
        "--output", metavar="TABLE", help="replace this table with the result"
    )
    parser.add_argument(
        "--append", action="store_true", help="add to the table instead"
    )
    parser.add_argument("--partition-by", nargs="+", default=[], metavar="COLUMN")


def output_result(
    lakehouse: Lakehouse, args: argparse.Namespace, result: DataFrame
) -> None:
    """Show the result or write it to a table, based on the options from `add_output_options`."""
    if not args.output:
        result.show(truncate=40)
        return
    if args.output.lower() == TRAINING_TABLE:
        assert_no_pii_columns(result)
    table = lakehouse.table(args.output, args.partition_by)
    if args.append:
        table.append(result)
    else:
        table.replace(result)


def _feed_option_name(feed: Feed) -> str:
    return "--" + feed.name.replace("_", "-")


def read_source(
    lakehouse: Lakehouse, source: str, feed: Feed | None = None
) -> DataFrame:
    """Read a source, projecting it to the feed's declared columns if `feed` is given."""
    spark = lakehouse.spark
    source_type, _, location = source.partition(":")
    if source_type == "table":
        df = lowercase_column_names(_read_table(lakehouse, location))
    elif source_type == "parquet":
        df = lowercase_column_names(spark.read.parquet(location))
    elif feed is None:
        df = json_files.read_with_inferred_schema(spark, source)
    else:
        df = json_files.read_json_recursive(spark, source, feed.columns)
    return df if feed is None else project(df, feed.columns)


def _read_table(lakehouse: Lakehouse, name: str) -> DataFrame:
    """Read a table from the lakehouse, falling back to the Spark catalog."""
    for feed in FEEDS:
        if name == feed.landing:
            return read_declared(lakehouse, feed)
    in_lakehouse = "." not in name and lakehouse.has(name)
    return lakehouse.read(name) if in_lakehouse else lakehouse.spark.table(name)


def read_feed(lakehouse: Lakehouse, args: argparse.Namespace, feed: Feed) -> DataFrame:
    """Read a feed from the source given in `args`, defaulting to its registered landing table."""
    source = getattr(args, feed.name)
    return (
        read_source(lakehouse, source, feed)
        if source
        else read_declared(lakehouse, feed)
    )


def read_landing(lakehouse: Lakehouse, args: argparse.Namespace) -> Landing:
    """Read all three landing feeds using `read_feed`."""
    return Landing(*(read_feed(lakehouse, args, feed) for feed in FEEDS))
