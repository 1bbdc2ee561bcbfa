"""Predefined read and write queries for a dataset. Tables are created in a new scratch lakehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaitkeeper.feeds import (
    CONSENT_COLUMN,
    CUSTOMER,
    CUSTOMER_TRUSTED,
    DEVICE,
    PHONE,
    PHONE_TRUSTED,
    Feed,
)
from gaitkeeper.functions import json_lines
from gaitkeeper.functions.instants import epoch_day
from gaitkeeper.operators.frames import (
    lowercase_column_names,
    count_table_rows,
    union_with_label,
)
from gaitkeeper.operators.gates import join_on_consent, consented
from gaitkeeper.sources import intake, json_files
from gaitkeeper.sources.dataset import (
    read_archive,
    read_archives,
    read_feed,
    read_landing,
    unpack_feed,
    unpack_feeds,
)
from gaitkeeper.sources.lakehouse import Lakehouse
from gaitkeeper.sources.landing import declare_feeds, declare_landing, report_landing

# Cutoff between the two incremental loads: noon on 2024-07-01, so both write to that day's partition.
FIRST_LOAD_END_MS = 1_719_835_200_000
# The device feed's JSON keys in their usual source casing.
DEVICE_KEYS = {
    "sensorReadingTime": "bigint",
    "serialNumber": "string",
    "distanceFromObject": "int",
}


def _declare_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    landing_df = declare_landing(
        Lakehouse.scratch(spark), feed, unpack_feed(spark, data_dir, feed)
    )
    report_landing(feed, landing_df)
    return landing_df


def declare_customer_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and read the typed customer table over the raw JSON files."""
    return _declare_feed(spark, data_dir, CUSTOMER)


def declare_accelerometer_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and read the typed phone readings table over the raw JSON files."""
    return _declare_feed(spark, data_dir, PHONE)


def declare_step_trainer_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and read the typed device readings table over the raw JSON files."""
    return _declare_feed(spark, data_dir, DEVICE)


def external_json_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register all landing tables in one database and return row counts by table name."""
    landing = declare_feeds(Lakehouse.scratch(spark), unpack_feeds(spark, data_dir))
    return count_table_rows(landing.tables())


def scan_json_recursive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column names and types from every file in each feed's folder tree."""
    columns_by_feed = {
        feed.name: json_files.infer_columns(json_files.read_lines(spark, folder))
        for feed, folder in unpack_feeds(spark, data_dir).items()
    }
    return union_with_label("feed", columns_by_feed)


def scan_json_case_insensitive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the phone feed's JSON objects, matching keys case-insensitively."""
    return json_lines.parse_valid_rows(
        read_archive(spark, data_dir, PHONE), PHONE.columns
    )


def scan_json_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the device feed permissively, returning an all-null row for each malformed line."""
    return json_lines.parse_rows(read_archive(spark, data_dir, DEVICE), DEVICE.columns)


def project_lowercase_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the device feed's JSON objects and lowercase their camelCase keys for the catalog."""
    lines_df = read_archive(spark, data_dir, DEVICE)
    return lowercase_column_names(json_lines.parse_valid_rows(lines_df, DEVICE_KEYS))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all three feeds and return quarantined lines with their origin and rejection reason."""
    return intake.validate_feeds(
        Lakehouse.scratch(spark, "parquet"), read_archives(spark, data_dir)
    )


def sink_catalog_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write consenting customers to a table created on first write, and read it back."""
    table = Lakehouse.scratch(spark).table(CUSTOMER_TRUSTED)
    table.append(consented(read_feed(spark, data_dir, CUSTOMER)))
    return table.read()


def scan_catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read email, serial number and consent from the trusted customer table, as a downstream job would."""
    return sink_catalog_create(spark, data_dir).select(
        "email", "serialnumber", CONSENT_COLUMN
    )


def sink_json_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append consenting customers twice and return the table, with every row duplicated."""
    table = Lakehouse.scratch(spark).table(CUSTOMER_TRUSTED)
    for _ in range(2):
        table.append(consented(read_feed(spark, data_dir, CUSTOMER)))
    return table.read()


def sink_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append trusted phone readings in two loads to a table partitioned by day, and read it back."""
    customer_df, phone_df, _ = read_landing(spark, data_dir)
    table = Lakehouse.scratch(spark).table(PHONE_TRUSTED, partition_by=["epoch_day"])
    event_time = phone_df[PHONE.time]
    for load_filter in (
        event_time < FIRST_LOAD_END_MS,
        event_time >= FIRST_LOAD_END_MS,
    ):
        trusted_df = join_on_consent(phone_df.filter(load_filter), customer_df, PHONE)
        table.append(trusted_df.withColumn("epoch_day", epoch_day(event_time)))
    return table.read()
