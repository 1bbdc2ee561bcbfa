"""Data quality commands. Each prints all check results and fails if any check fails."""

from __future__ import annotations

from argparse import Namespace
from typing import Any

from pyspark.sql import DataFrame

from gaitkeeper.audits import checks
from gaitkeeper.audits.stored_zones import check_consent, compute_expected_row_counts
from gaitkeeper.cli.arguments import (
    add_command,
    add_source_options,
    assignment,
    read_feed,
    read_landing,
)
from gaitkeeper.feeds import CUSTOMER, FEEDS, TRAINING_TABLE
from gaitkeeper.plans.build import read_derived_tables, read_last_build_config
from gaitkeeper.sources.lakehouse import Lakehouse


def register(subparsers: Any) -> None:
    """Register this module's subcommands."""
    validate_parser = add_command(subparsers, "validate", _validate)
    validate_parser.add_argument(
        "expected",
        nargs="*",
        type=_parse_expected_count,
        metavar="TABLE=ROWS",
        help="by default the sizes that follow from the feeds under the last build's rules",
    )
    add_source_options(validate_parser)
    add_source_options(
        add_command(subparsers, "check-consent", _check_consent), [CUSTOMER]
    )

    not_null_parser = add_command(subparsers, "check-not-null", _check_not_null)
    not_null_parser.add_argument(
        "required",
        nargs="*",
        type=assignment,
        metavar="TABLE=COLUMN,...",
        help="by default the trusted zone's consent and join keys",
    )

    no_pii_parser = add_command(subparsers, "check-no-pii", _check_no_pii)
    no_pii_parser.add_argument(
        "tables", nargs="*", default=[TRAINING_TABLE], metavar="TABLE"
    )
    no_pii_parser.add_argument(
        "--forbid", nargs="+", default=checks.PII_COLUMNS, metavar="COLUMN"
    )


def _parse_expected_count(text: str) -> tuple[str, int]:
    table, row_count = assignment(text)
    return table, int(row_count)


def _raise_on_failed_checks(report: DataFrame) -> None:
    results = report.collect()
    for row in [report.columns, *results]:
        print(*row, sep="\t")
    if failed_count := sum(result.status == "FAIL" for result in results):
        raise checks.DataQualityError(f"{failed_count} of {len(results)} checks failed")


def _validate(lakehouse: Lakehouse, args: Namespace) -> None:
    """Validate exact row counts and check that the training table has no PII columns."""
    expected = dict(args.expected)
    if not expected:
        expected = compute_expected_row_counts(
            read_landing(lakehouse, args), read_last_build_config(lakehouse)
        )
    feeds = {feed.landing: feed for feed in FEEDS}
    tables = {
        name: (
            read_feed(lakehouse, args, feeds[name])
            if name in feeds
            else lakehouse.read(name)
        )
        for name in {*expected, TRAINING_TABLE}
    }
    _raise_on_failed_checks(checks.validate_build(tables, expected))


def _check_consent(lakehouse: Lakehouse, args: Namespace) -> None:
    """Check that every row in the trusted and curated zones is covered by customer consent."""
    customers = read_feed(lakehouse, args, CUSTOMER)
    _raise_on_failed_checks(
        check_consent(
            read_derived_tables(lakehouse), customers, read_last_build_config(lakehouse)
        )
    )


def _check_not_null(lakehouse: Lakehouse, args: Namespace) -> None:
    """Check that required columns contain no nulls."""
    overrides = {name: columns.split(",") for name, columns in args.required}
    required = overrides or checks.REQUIRED_NON_NULL_COLUMNS
    _raise_on_failed_checks(
        checks.check_not_null(
            {name: lakehouse.read(name) for name in required}, required
        )
    )


def _check_no_pii(lakehouse: Lakehouse, args: Namespace) -> None:
    """Check that the given tables (default: the training table) have no PII columns."""
    tables = {name: lakehouse.read(name) for name in args.tables}
    _raise_on_failed_checks(checks.check_no_pii_columns(tables, args.forbid))
