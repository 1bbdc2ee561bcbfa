"""Commands that register the landing tables and build the downstream zones."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from typing import Any

from pyspark.sql import DataFrame

from gaitkeeper.cli.arguments import (
    add_command,
    add_folder_options,
    add_output_options,
    add_source_options,
    output_result,
    read_feed,
    read_landing,
    read_source,
)
from gaitkeeper.feeds import CUSTOMER, CUSTOMER_TRUSTED, FEEDS, Feed, Landing
from gaitkeeper.plans.build import build, report_row_counts
from gaitkeeper.plans.jobs import (
    DEVICE_GATES,
    STRICT_CONFIG,
    Period,
    BuildConfig,
    create_jobs,
)
from gaitkeeper.plans.refresh import apply_delivery
from gaitkeeper.plans.review import read_rules, review_rules
from gaitkeeper.sources.intake import parse_with_schema_evolution
from gaitkeeper.sources.json_files import read_lines
from gaitkeeper.sources.lakehouse import Lakehouse
from gaitkeeper.sources.landing import (
    declare_feeds,
    get_declared_folder,
    report_landing,
)


def register(subparsers: Any) -> None:
    """Register this module's subcommands."""
    add_folder_options(add_command(subparsers, "declare", _register_landing_tables))

    job_parser = add_command(subparsers, "job", _run_job)
    job_parser.add_argument("name", choices=[job.name for job in create_jobs()])
    job_parser.add_argument(
        "--append", action="store_true", help="add to the table, not replace it"
    )
    job_parser.add_argument(
        "--partition-by", nargs="+", default=[], metavar="COLUMN", help="or epoch_day"
    )
    job_parser.add_argument(
        "--since", type=int, metavar="MS", help="take only readings from then on"
    )
    job_parser.add_argument(
        "--until", type=int, metavar="MS", help="take only readings from before then"
    )
    _add_build_options(job_parser)

    build_parser = add_command(subparsers, "build", _build)
    build_parser.add_argument(
        "--resume", action="store_true", help="go on where the last build stopped"
    )
    build_parser.add_argument(
        "--by-day", action="store_true", help="partition the readings by epoch_day"
    )
    build_parser.set_defaults(append=False)
    _add_build_options(build_parser)

    review_parser = add_command(subparsers, "review-rules", _review_rules)
    review_parser.add_argument(
        "proposed", metavar="FOLDER", help="a <table>.sql for each rule to change"
    )
    add_source_options(review_parser)
    add_output_options(review_parser)

    refresh_parser = add_command(subparsers, "refresh", _refresh)
    refresh_parser.add_argument("delivery", type=int, help="number of the delivery")
    add_folder_options(refresh_parser)


def _add_build_options(parser: ArgumentParser) -> None:
    add_source_options(parser)
    parser.add_argument(
        "--no-cutoff",
        dest="cutoff",
        action="store_false",
        help="also admit phone readings from before their owner's consent",
    )
    parser.add_argument(
        "--device-gate",
        choices=DEVICE_GATES,
        default=STRICT_CONFIG.device_gate,
        help="the customers whose serial numbers admit device readings",
    )
    parser.add_argument(
        "--new-keys",
        action="store_true",
        help="let the trusted customers keep whatever keys the feed sends beyond the declared ten",
    )


def _rules_from_args(args: Namespace) -> BuildConfig:
    return BuildConfig(args.cutoff, args.device_gate, args.new_keys)


def _read_input(lakehouse: Lakehouse, args: Namespace, feed: Feed) -> DataFrame:
    if feed is not CUSTOMER or not args.new_keys:
        return read_feed(lakehouse, args, feed)
    source = (
        args.customer or get_declared_folder(lakehouse, feed) or f"table:{feed.landing}"
    )
    if source.startswith(("table:", "parquet:")):
        return read_source(lakehouse, source)
    target_table = lakehouse.table(CUSTOMER_TRUSTED) if args.append else None
    return parse_with_schema_evolution(
        read_lines(lakehouse.spark, source), feed, target_table
    )


def _register_landing_tables(lakehouse: Lakehouse, args: Namespace) -> None:
    """Register the three landing tables over raw JSON files and report their row counts."""
    landing = declare_feeds(
        lakehouse, {feed: getattr(args, feed.name) for feed in FEEDS}
    )
    for feed, df in zip(FEEDS, landing):
        report_landing(feed, df)


def _run_job(lakehouse: Lakehouse, args: Namespace) -> None:
    """Run one of the five curation jobs, overwriting or appending to its output table."""
    job = next(
        job for job in create_jobs(_rules_from_args(args)) if job.name == args.name
    )
    input_feeds = [feed for feed in FEEDS if feed.landing in job.inputs]
    job.run(
        lakehouse,
        {feed.landing: _read_input(lakehouse, args, feed) for feed in input_feeds},
        partition_by=args.partition_by,
        append=args.append,
        period=Period(args.since, args.until),
    )


def _build(lakehouse: Lakehouse, args: Namespace) -> None:
    """Run the five jobs in order and report the row counts of all eight tables."""
    landing = Landing(*(_read_input(lakehouse, args, feed) for feed in FEEDS))
    build(
        lakehouse,
        landing,
        _rules_from_args(args),
        resume=args.resume,
        by_day=args.by_day,
    )
    report_row_counts(lakehouse, landing)


def _review_rules(lakehouse: Lakehouse, args: Namespace) -> None:
    """Build all zones from the SQL rules, and report what proposed rules would add and remove."""
    rule_sets = read_rules(), read_rules(args.proposed)
    output_result(
        lakehouse,
        args,
        review_rules(lakehouse, read_landing(lakehouse, args), *rule_sets),
    )


def _refresh(lakehouse: Lakehouse, args: Namespace) -> None:
    """Load one delivery of raw files into every zone of an incrementally maintained lakehouse."""
    lines = {
        feed: read_lines(lakehouse.spark, getattr(args, feed.name)) for feed in FEEDS
    }
    apply_delivery(lakehouse, args.delivery, lines)
