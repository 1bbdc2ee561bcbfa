"""CLI commands for customer table maintenance, sender sketches and model training."""

from __future__ import annotations

from argparse import Namespace
from typing import Any

from gaitkeeper.audits.sketches import (
    SENDER_SKETCHES_TABLE,
    active_senders,
    daily_sender_sketches,
)
from gaitkeeper.cli.arguments import (
    SOURCE_HELP,
    add_command,
    add_output_options,
    add_source_options,
    output_result,
    read_feed,
    read_landing,
    read_source,
)
from gaitkeeper.feeds import CUSTOMER, FEEDS, PHONE, PRIVACY_REQUESTS, TRAINING_TABLE
from gaitkeeper.learning.clusters import (
    CLUSTER_CENTRES,
    NUM_CLUSTERS,
    MOTION_CLUSTERS,
    cluster_motion,
)
from gaitkeeper.learning.distance import train_distance_model
from gaitkeeper.learning.step_detector import train_step_detector
from gaitkeeper.learning.step_events import STEP_EVENTS, train_step_events
from gaitkeeper.operators import serials
from gaitkeeper.operators.gates import filter_by_consent
from gaitkeeper.operators.steps import STEP_DISTANCE
from gaitkeeper.privacy.lineage import parse_landing_with_origins, record_lineage
from gaitkeeper.privacy.records import CURRENT_CUSTOMERS, upsert_customers
from gaitkeeper.privacy.requests import erase_customers
from gaitkeeper.privacy.withdrawals import apply_withdrawals
from gaitkeeper.sources.lakehouse import Lakehouse


def register(subparsers: Any) -> None:
    """Register this module's CLI subcommands."""
    add_source_options(add_command(subparsers, "upsert", _upsert), [CUSTOMER])
    add_command(subparsers, "erase", _erase).add_argument("requests", help=SOURCE_HELP)

    withdraw_parser = add_command(subparsers, "withdraw", _apply_consent_withdrawals)
    withdraw_parser.add_argument("requests", help=SOURCE_HELP)
    add_source_options(withdraw_parser)
    add_output_options(withdraw_parser)

    lineage_parser = add_command(subparsers, "lineage", _write_lineage)
    for feed in FEEDS:
        lineage_parser.add_argument(
            feed.name, help="its archived lines, as parquet:PATH or table:NAME"
        )

    repair_parser = add_command(subparsers, "repair-serials", _repair_serials)
    repair_parser.add_argument(
        "--min-shared", type=int, default=serials.MIN_SHARED_TIMESTAMPS, metavar="N"
    )
    add_source_options(repair_parser)

    add_source_options(add_command(subparsers, "sketch-senders", _sketch_senders))
    active_parser = add_command(subparsers, "active-senders", _estimate_active_senders)
    active_parser.add_argument(
        "--days", type=int, default=7, help="length of the period"
    )
    add_output_options(active_parser)

    steps_parser = add_command(subparsers, "train-steps", _train_steps)
    distance_parser = add_command(subparsers, "train-distance", _train_distance)
    events_parser = add_command(subparsers, "train-step-events", _train_step_events)
    add_source_options(events_parser)
    for parser in (steps_parser, distance_parser, events_parser):
        parser.add_argument("model", help="new folder to save the model in")
    for parser in (steps_parser, events_parser):
        parser.add_argument("--step-distance", type=int, default=STEP_DISTANCE)

    cluster_parser = add_command(subparsers, "cluster-motion", _cluster_motion)
    cluster_parser.add_argument("--clusters", type=int, default=NUM_CLUSTERS)
    add_source_options(cluster_parser, [CUSTOMER, PHONE])


def _upsert(lakehouse: Lakehouse, args: Namespace) -> None:
    """Upsert customer records into the current customers table, keyed by email."""
    upsert_customers(
        lakehouse.table(CURRENT_CUSTOMERS), read_feed(lakehouse, args, CUSTOMER)
    )


def _erase(lakehouse: Lakehouse, args: Namespace) -> None:
    """Apply erasure requests to the curated customer table."""
    erase_customers(lakehouse, read_source(lakehouse, args.requests, PRIVACY_REQUESTS))


def _apply_consent_withdrawals(lakehouse: Lakehouse, args: Namespace) -> None:
    """Remove data captured after consent was withdrawn and output the retracted rows."""
    requests_df = read_source(lakehouse, args.requests, PRIVACY_REQUESTS)
    output_result(
        lakehouse,
        args,
        apply_withdrawals(lakehouse, read_landing(lakehouse, args), requests_df),
    )


def _write_lineage(lakehouse: Lakehouse, args: Namespace) -> None:
    """Write row-level lineage from the training table back to the raw input lines."""
    archives = {
        feed: read_source(lakehouse, getattr(args, feed.name)) for feed in FEEDS
    }
    record_lineage(lakehouse, parse_landing_with_origins(archives))


def _repair_serials(lakehouse: Lakehouse, args: Namespace) -> None:
    """Infer each consenting customer's device and write the mapping and corrected records."""
    landing = read_landing(lakehouse, args)
    repairs_table = lakehouse.table(serials.SERIAL_REPAIRS)
    repairs_table.replace(serials.infer_serial_repairs(landing, args.min_shared))
    repaired_df = serials.apply_repairs(landing.customers, repairs_table.read())
    lakehouse.table(serials.REPAIRED_CUSTOMERS).replace(repaired_df)


def _sketch_senders(lakehouse: Lakehouse, args: Namespace) -> None:
    """Write daily sketches of distinct senders."""
    lakehouse.table(SENDER_SKETCHES_TABLE).replace(
        daily_sender_sketches(read_landing(lakehouse, args))
    )


def _estimate_active_senders(lakehouse: Lakehouse, args: Namespace) -> None:
    """Estimate active users and devices per day and period from the stored sketches."""
    output_result(
        lakehouse,
        args,
        active_senders(lakehouse.read(SENDER_SKETCHES_TABLE), args.days),
    )


def _train_steps(lakehouse: Lakehouse, args: Namespace) -> None:
    """Train the step detector on the training table."""
    train_step_detector(lakehouse.read(TRAINING_TABLE), args.model, args.step_distance)


def _train_distance(lakehouse: Lakehouse, args: Namespace) -> None:
    """Train the distance model on the training table."""
    train_distance_model(lakehouse.read(TRAINING_TABLE), args.model)


def _train_step_events(lakehouse: Lakehouse, args: Namespace) -> None:
    """Train the step event model and write the detected events."""
    result = train_step_events(
        read_landing(lakehouse, args), args.model, args.step_distance
    )
    lakehouse.table(STEP_EVENTS).replace(result.rows)


def _cluster_motion(lakehouse: Lakehouse, args: Namespace) -> None:
    """Cluster windows of consented phone motion and write the assignments and centres."""
    phones_df = read_feed(lakehouse, args, PHONE)
    customers_df = read_feed(lakehouse, args, CUSTOMER)
    centres_table = lakehouse.table(CLUSTER_CENTRES)
    clustered_df = cluster_motion(
        filter_by_consent(phones_df, customers_df, PHONE), centres_table, args.clusters
    )
    lakehouse.table(MOTION_CLUSTERS).replace(clustered_df)
