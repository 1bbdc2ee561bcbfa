"""Commands that run a SQL statement or a built-in query against a dataset."""

from __future__ import annotations

import inspect
from argparse import Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable
from importlib import import_module
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from gaitkeeper.cli.arguments import (
    SOURCE_HELP,
    add_command,
    add_output_options,
    assignment,
    output_result,
    read_source,
)
from gaitkeeper.operators.frames import run_sql
from gaitkeeper.sources.lakehouse import Lakehouse

_PACKAGES = (
    "sources",
    "plans",
    "operators",
    "audits",
    "privacy",
    "streaming",
    "learning",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions taking (spark, data_dir) in each package's `queries` module."""
    modules = [import_module(f"gaitkeeper.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def register(subparsers: Any) -> None:
    """Register this module's subcommands."""
    sql_parser = add_command(subparsers, "sql", _sql)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "inputs", nargs="*", type=assignment, metavar="NAME=SOURCE", help=SOURCE_HELP
    )
    add_output_options(sql_parser)

    queries = discover_queries()
    query_parser = add_command(subparsers, "query", _query)
    query_parser.formatter_class = RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in queries.items()
    )
    query_parser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of those listed below"
    )
    query_parser.add_argument("data_dir", help="folder of the dataset's Parquet tables")
    add_output_options(query_parser)


def _sql(lakehouse: Lakehouse, args: Namespace) -> None:
    """Run a SQL statement against named input sources."""
    inputs = {name: read_source(lakehouse, source) for name, source in args.inputs}
    output_result(lakehouse, args, run_sql(lakehouse.spark, args.statement, inputs))


def _query(lakehouse: Lakehouse, args: Namespace) -> None:
    """Run a built-in query end to end on a dataset of Parquet tables."""
    output_result(
        lakehouse, args, discover_queries()[args.name](lakehouse.spark, args.data_dir)
    )
