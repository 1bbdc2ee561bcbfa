"""Commands that run the streaming jobs. Each source is a JSON Lines directory or parquet:PATH."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gaitkeeper.cli.arguments import (
    add_command,
    add_folder_options,
    add_source_options,
    read_feed,
)
from gaitkeeper.feeds import (
    CUSTOMER,
    CUSTOMER_CURATED,
    CUSTOMER_TRUSTED,
    DEVICE,
    PHONE,
    Feed,
)
from gaitkeeper.operators.sessions import SESSION_GAP_MS, WINDOW_MS
from gaitkeeper.sources.lakehouse import Lakehouse
from gaitkeeper.streaming import gates, ingest, scoring, summaries
from gaitkeeper.streaming.runtime import watch_json, read_lines_stream, watch_parquet

StreamHandler = Callable[[Lakehouse, Namespace], StreamingQuery]


def register(subparsers: Any) -> None:
    """Register this module's subcommands."""

    def add(
        name: str,
        start_query: StreamHandler,
        stream_feeds: Sequence[Feed],
        *static_feeds: Feed,
    ) -> ArgumentParser:
        @wraps(start_query)
        def run(lakehouse: Lakehouse, args: Namespace) -> None:
            start_query(lakehouse, args).awaitTermination()

        parser = add_command(subparsers, f"stream-{name}", run)
        add_folder_options(parser, stream_feeds)
        add_source_options(parser, static_feeds)
        parser.add_argument(
            "--every",
            metavar="INTERVAL",
            help="keep running, with a batch every '1 minute', say; by default stop when caught up",
        )
        return parser

    add("ingest", _ingest, [DEVICE])
    add("phone-gate", _filter_phone_readings, [PHONE], CUSTOMER)
    add("device-gate", _filter_device_readings, [DEVICE, CUSTOMER])
    add("align", _join_streams, [DEVICE, PHONE])
    add("consent", _track_consent, [CUSTOMER])
    motion_parser = add("motion", _aggregate_motion, [PHONE], CUSTOMER)
    motion_parser.add_argument("--window-ms", type=int, default=WINDOW_MS)
    sessions_parser = add("sessions", _sessionize, [DEVICE], CUSTOMER)
    sessions_parser.add_argument("--gap-ms", type=int, default=SESSION_GAP_MS)
    steps_parser = add("steps", _detect_steps, [PHONE], CUSTOMER)
    steps_parser.add_argument("model", help="folder of the saved step detector")


def _is_json(args: Namespace, feed: Feed) -> bool:
    return not getattr(args, feed.name).startswith("parquet:")


def _read_stream(lakehouse: Lakehouse, args: Namespace, feed: Feed) -> DataFrame:
    reader = watch_json if _is_json(args, feed) else watch_parquet
    return reader(
        lakehouse.spark, getattr(args, feed.name).removeprefix("parquet:"), feed
    )


def _ingest(lakehouse: Lakehouse, args: Namespace) -> StreamingQuery:
    """Ingest the device feed's JSON files, excluding duplicate readings and malformed lines."""
    lines = read_lines_stream(lakehouse.spark, getattr(args, DEVICE.name))
    return ingest.ingest_files(lakehouse, lines, DEVICE, args.every)


def _filter_phone_readings(lakehouse: Lakehouse, args: Namespace) -> StreamingQuery:
    """Filter streaming phone readings by consent and write them to the trusted zone."""
    customers = read_feed(lakehouse, args, CUSTOMER)
    return gates.gate_phones(
        lakehouse, _read_stream(lakehouse, args, PHONE), customers, args.every
    )


def _filter_device_readings(lakehouse: Lakehouse, args: Namespace) -> StreamingQuery:
    """Filter streaming device readings, buffering each until a matching consent record arrives."""
    devices = _read_stream(lakehouse, args, DEVICE)
    customers = _read_stream(lakehouse, args, CUSTOMER)
    return gates.gate_devices(lakehouse, devices, customers, args.every)


def _join_streams(lakehouse: Lakehouse, args: Namespace) -> StreamingQuery:
    """Join both sensor streams into the training table, filtered by the stored customer tables."""
    devices = _read_stream(lakehouse, args, DEVICE)
    phones = _read_stream(lakehouse, args, PHONE)
    trusted = lakehouse.read(CUSTOMER_TRUSTED)
    curated = lakehouse.read(CUSTOMER_CURATED)
    has_json_source = _is_json(args, DEVICE) or _is_json(args, PHONE)
    return gates.align_feeds(
        lakehouse,
        devices,
        phones,
        trusted,
        curated,
        args.every,
        cache_batches=has_json_source,
    )


def _track_consent(lakehouse: Lakehouse, args: Namespace) -> StreamingQuery:
    """Track the latest research consent status for each email."""
    return summaries.track_consent(
        lakehouse, _read_stream(lakehouse, args, CUSTOMER), args.every
    )


def _aggregate_motion(lakehouse: Lakehouse, args: Namespace) -> StreamingQuery:
    """Maintain windowed motion aggregates over consented phone readings."""
    phones = _read_stream(lakehouse, args, PHONE)
    customers = read_feed(lakehouse, args, CUSTOMER)
    return summaries.track_motion(
        lakehouse, phones, customers, args.window_ms, args.every
    )


def _sessionize(lakehouse: Lakehouse, args: Namespace) -> StreamingQuery:
    """Incrementally group each device's readings into exercise sessions."""
    devices = _read_stream(lakehouse, args, DEVICE)
    customers = read_feed(lakehouse, args, CUSTOMER)
    return summaries.track_sessions(
        lakehouse, devices, customers, args.gap_ms, args.every
    )


def _detect_steps(lakehouse: Lakehouse, args: Namespace) -> StreamingQuery:
    """Score streaming phone readings with a saved step detection model."""
    phones = _read_stream(lakehouse, args, PHONE)
    customers = read_feed(lakehouse, args, CUSTOMER)
    return scoring.score_phones(lakehouse, phones, customers, args.model, args.every)
