"""Queries that run a streaming job over a dataset to completion and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gaitkeeper.feeds import (
    CUSTOMER,
    DEVICE,
    DEVICE_TRUSTED,
    PHONE,
    PHONE_TRUSTED,
    TRAINING_TABLE,
    Feed,
)
from gaitkeeper.learning.step_detector import train_step_detector
from gaitkeeper.plans.outline import Outline
from gaitkeeper.sources.batched import BATCH_COLUMN
from gaitkeeper.sources.dataset import (
    get_feed_path,
    read_feed,
    read_landing,
    unpack_feed,
)
from gaitkeeper.sources.lakehouse import Lakehouse
from gaitkeeper.sources.scratch import materialize, new_scratch_path
from gaitkeeper.streaming import gates, ingest, scoring, summaries
from gaitkeeper.streaming.runtime import read_lines_stream, watch_parquet


def _read_feed_stream(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return watch_parquet(spark, get_feed_path(data_dir, feed), feed)


def _run_and_read_table(
    query: StreamingQuery, lakehouse: Lakehouse, table_name: str
) -> DataFrame:
    query.awaitTermination()
    return lakehouse.read(table_name).drop(BATCH_COLUMN)


def stream_ingest_device_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the device feed's raw files and return the deduplicated readings."""
    lakehouse = Lakehouse.scratch(spark, "parquet")
    lines = read_lines_stream(spark, unpack_feed(spark, data_dir, DEVICE))
    query = ingest.ingest_files(lakehouse, lines, DEVICE)
    return _run_and_read_table(query, lakehouse, ingest.ingested_table_name(DEVICE))


def stream_consent_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the phone stream by consent and return the trusted readings."""
    lakehouse = Lakehouse.scratch(spark, "parquet")
    customers = read_feed(spark, data_dir, CUSTOMER)
    query = gates.gate_phones(
        lakehouse, _read_feed_stream(spark, data_dir, PHONE), customers
    )
    return _run_and_read_table(query, lakehouse, PHONE_TRUSTED)


def stream_device_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both the device and customer feeds and return the consented device readings."""
    lakehouse = Lakehouse.scratch(spark, "parquet")
    devices = _read_feed_stream(spark, data_dir, DEVICE)
    customers = _read_feed_stream(spark, data_dir, CUSTOMER)
    return _run_and_read_table(
        gates.gate_devices(lakehouse, devices, customers), lakehouse, DEVICE_TRUSTED
    )


def stream_time_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table incrementally from the two sensor streams."""
    lakehouse = Lakehouse.scratch(spark, "parquet")
    zones = Outline(read_landing(spark, data_dir))
    query = gates.align_feeds(
        lakehouse,
        _read_feed_stream(spark, data_dir, DEVICE),
        _read_feed_stream(spark, data_dir, PHONE),
        zones.trusted_customers,
        zones.curated_keys,
    )
    return _run_and_read_table(query, lakehouse, TRAINING_TABLE)


def stream_consent_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current research consent for each email in the customer stream."""
    lakehouse = Lakehouse.scratch(spark, "parquet")
    query = summaries.track_consent(
        lakehouse, _read_feed_stream(spark, data_dir, CUSTOMER)
    )
    return _run_and_read_table(query, lakehouse, summaries.CONSENT_STATE)


def stream_motion_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each consenting user's phone motion into ten-second tumbling windows."""
    lakehouse = Lakehouse.scratch(spark, "parquet")
    customers = read_feed(spark, data_dir, CUSTOMER)
    query = summaries.track_motion(
        lakehouse, _read_feed_stream(spark, data_dir, PHONE), customers
    )
    return _run_and_read_table(query, lakehouse, summaries.MOTION_WINDOWS)


def stream_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's exercise sessions, split on inactivity gaps longer than a minute."""
    lakehouse = Lakehouse.scratch(spark, "parquet")
    customers = read_feed(spark, data_dir, CUSTOMER)
    query = summaries.track_sessions(
        lakehouse, _read_feed_stream(spark, data_dir, DEVICE), customers
    )
    return _run_and_read_table(query, lakehouse, summaries.DEVICE_SESSIONS)


def stream_step_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the step detector, then score consented phone readings as they arrive."""
    lakehouse = Lakehouse.scratch(spark, "parquet")
    model_path = new_scratch_path(spark, "model")
    landing = read_landing(spark, data_dir)
    train_step_detector(materialize(Outline(landing).training_rows()), model_path)
    phones = _read_feed_stream(spark, data_dir, PHONE)
    query = scoring.score_phones(lakehouse, phones, landing.customers, model_path)
    return _run_and_read_table(query, lakehouse, scoring.SCORED_READINGS)
