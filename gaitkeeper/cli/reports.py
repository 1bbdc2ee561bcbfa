"""The `report` command: audit or analyze the landing zone, then show or save the result."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import date
from functools import partial, wraps
from typing import Any

from pyspark.sql import DataFrame

from gaitkeeper.audits import (
    checks,
    feed_quality,
    gate_losses,
    sketches,
    training_table,
)
from gaitkeeper.cli.arguments import (
    SOURCE_HELP,
    add_command,
    add_output_options,
    add_source_options,
    output_result,
    read_landing,
    read_source,
)
from gaitkeeper.feeds import DEVICE, PRIVACY_REQUESTS, TRAINING_COLUMNS, Landing
from gaitkeeper.functions.instants import VALID_TIMESTAMP_RANGE
from gaitkeeper.learning.faults import rank_faulty
from gaitkeeper.operators import alignment, serials, steps
from gaitkeeper.operators.frames import report_per_sensor, project
from gaitkeeper.operators.gates import join_on_consent, consented_readings
from gaitkeeper.plans.outline import Outline
from gaitkeeper.privacy import records, requests
from gaitkeeper.sources.lakehouse import Lakehouse

Report = Callable[..., DataFrame]


def register(subparsers: Any) -> None:
    """Register this module's subcommands."""
    help_text = "Audit or analyse the landing feeds."
    parser = subparsers.add_parser("report", help=help_text, description=help_text)
    add = partial(_add_report, parser.add_subparsers(required=True, metavar="REPORT"))

    add("missing-values", _null_counts)
    add("reused-serials", _duplicate_serials)
    add(
        "customer-dates",
        _invalid_customer_dates,
        birthdays=feed_quality.VALID_BIRTHDAY_RANGE,
    )
    add("unmatched-senders", _unmatched_senders)
    add("repeated-readings", _duplicate_readings)
    add("clock-faults", _invalid_timestamps, plausible=VALID_TIMESTAMP_RANGE)
    add("heavy-keys", sketches.heavy_join_keys, share=sketches.HEAVY_HITTER_THRESHOLD)
    add("quantiles", _quantiles)
    add("faulty-sensors", _faulty_sensors)

    add("consent-funnel", gate_losses.consent_funnel)
    add("reading-outcomes", _reading_outcomes)
    add("cutoff-loss", _cutoff_loss)
    add("dropped-customers", _dropped_customers)
    add("gate-loss", gate_losses.gate_loss)
    add("gate-keys", gate_losses.gate_keys)

    add("training-size", training_table.training_size)
    add("alignment-fanout", training_table.alignment_fanout)
    add("cutoff-cost", training_table.cutoff_cost_per_device)
    add("device-profile", training_table.device_profile)
    add("cross-owner-pairs", training_table.cross_owner_pairs)

    add("same-owner-pairs", _same_owner_pairs)
    add(
        "nearest-pairs",
        alignment.nearest_pairs,
        tolerance_ms=alignment.NEAREST_TOLERANCE_MS,
    )
    add(
        "clock-offsets",
        alignment.clock_offsets,
        tolerance_ms=alignment.OFFSET_TOLERANCE_MS,
    )
    add(
        "corrected-pairs",
        alignment.corrected_pairs,
        tolerance_ms=alignment.OFFSET_TOLERANCE_MS,
    )
    add(
        "daily-steps",
        _daily_steps,
        step_distance=steps.STEP_DISTANCE,
        max_gap_ms=steps.MAX_GAP_MS,
    )
    add("linked-groups", _linked_groups)
    add("likely-owners", serials.likely_owners, minimum=serials.MIN_SHARED_TIMESTAMPS)

    add("consent-history", _consent_history)
    add("devices-after-consent", _devices_after_consent)
    for name, report in {
        "active-consent": _readings_with_active_consent,
        "request-footprint": requests.request_footprint,
        "relink-risk": training_table.relink_risk,
    }.items():
        add(name, report).add_argument(
            "requests", help=f"the privacy requests: {SOURCE_HELP}"
        )


def _add_report(
    reports: Any, name: str, report: Report, **defaults: Any
) -> ArgumentParser:
    """Register a landing feed report as a subcommand, with an option for each key in `defaults`."""

    @wraps(report)
    def run(lakehouse: Lakehouse, args: Namespace) -> None:
        inputs = [read_landing(lakehouse, args)]
        if "requests" in args:
            inputs.append(read_source(lakehouse, args.requests, PRIVACY_REQUESTS))
        output_result(
            lakehouse,
            args,
            report(*inputs, **{key: getattr(args, key) for key in defaults}),
        )

    parser = add_command(reports, name, run)
    for key, default in defaults.items():
        is_range = isinstance(default, tuple)
        value_type = type(default[0] if is_range else default)
        parser.add_argument(
            "--" + key.replace("_", "-"),
            type=date.fromisoformat if value_type is date else value_type,
            nargs=2 if is_range else None,
            metavar=("FROM", "TO") if is_range else None,
            default=default,
            help="by default "
            + " to ".join(map(str, default if is_range else [default])),
        )
    add_source_options(parser)
    add_output_options(parser)
    return parser


def _null_counts(landing: Landing) -> DataFrame:
    """Report row and null counts for every landing column."""
    return checks.missing_values(landing.tables())


def _duplicate_serials(landing: Landing) -> DataFrame:
    """Find serial numbers that appear in multiple customer records."""
    return feed_quality.find_duplicate_keys(landing.customers)


def _invalid_customer_dates(
    landing: Landing, birthdays: tuple[date, date]
) -> DataFrame:
    """Count customer records with an invalid birthday or out-of-order dates."""
    return feed_quality.customer_dates(landing.customers, birthdays)


def _unmatched_senders(landing: Landing) -> DataFrame:
    """Find users and devices that have readings but no matching customer record."""
    return report_per_sensor(
        landing, partial(feed_quality.unmatched_senders, customers=landing.customers)
    )


def _duplicate_readings(landing: Landing) -> DataFrame:
    """Find exact and conflicting duplicate readings by sender and timestamp."""
    return report_per_sensor(landing, feed_quality.repeated_readings)


def _invalid_timestamps(landing: Landing, plausible: tuple[int, int]) -> DataFrame:
    """Find phones and devices whose timestamps are not plausible epoch milliseconds."""
    return report_per_sensor(
        landing, partial(feed_quality.clock_faults, plausible=plausible)
    )


def _quantiles(landing: Landing) -> DataFrame:
    """Compute percentiles for each sensor channel over the consented readings."""
    return report_per_sensor(consented_readings(landing), sketches.channel_quantiles)


def _faulty_sensors(landing: Landing) -> DataFrame:
    """Rank phones and devices by evidence of stuck, noisy or miscalibrated sensors."""
    return report_per_sensor(consented_readings(landing), rank_faulty)


def _reading_outcomes(landing: Landing) -> DataFrame:
    """Report whether the consent filter keeps or drops each user's readings, and why."""
    return gate_losses.reading_outcomes(landing.phones, landing.customers)


def _cutoff_loss(landing: Landing) -> DataFrame:
    """Count consenting customers' phone readings dropped by the consent-time cutoff."""
    return gate_losses.cutoff_loss(landing.phones, landing.customers)


def _dropped_customers(landing: Landing) -> DataFrame:
    """Find consenting customer records whose email has no trusted phone readings."""
    return Outline(landing).dropped_customers


def _same_owner_pairs(landing: Landing) -> DataFrame:
    """Build training rows by joining each device only to its owner's phone readings."""
    return project(alignment.same_owner_pairs(landing), TRAINING_COLUMNS)


def _daily_steps(landing: Landing, step_distance: int, max_gap_ms: int) -> DataFrame:
    """Count steps per device and day from consented distance readings."""
    return steps.daily_steps(
        consented_readings(landing).devices, step_distance, max_gap_ms
    )


def _linked_groups(landing: Landing) -> DataFrame:
    """Find connected components of customers linked by shared serial numbers."""
    return serials.linked_groups(landing.customers)


def _consent_history(landing: Landing) -> DataFrame:
    """Return the research consent history for each email."""
    return records.consent_history(landing.customers)


def _devices_after_consent(landing: Landing) -> DataFrame:
    """Filter trusted device readings by the same consent-time cutoff as phone readings."""
    return join_on_consent(landing.devices, Outline(landing).curated_keys, DEVICE)


def _readings_with_active_consent(landing: Landing, asked: DataFrame) -> DataFrame:
    """Return phone readings recorded while consent was granted and not withdrawn."""
    return requests.filter_by_active_consent(landing.phones, landing.customers, asked)
