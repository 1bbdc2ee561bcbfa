"""Predefined queries that apply the operators to a dataset's landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaitkeeper.feeds import CUSTOMER, DEVICE, PHONE, TRAINING_COLUMNS
from gaitkeeper.operators import alignment, frames, gates, serials, steps
from gaitkeeper.plans.outline import Outline
from gaitkeeper.sources.dataset import read_feed, read_landing
from gaitkeeper.sources.lakehouse import Lakehouse

PREVIEW_ROWS = 10
PUBLIC_SHARING_RULE = """
    SELECT r.user, r.timestamp, r.x, r.y, r.z
    FROM readings r
    JOIN customers c ON c.email = r.user AND c.sharewithpublicasofdate <= r.timestamp
"""


def preview_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary phone readings to check that the table is readable."""
    return read_feed(spark, data_dir, PHONE).limit(PREVIEW_ROWS)


def filter_consented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer records with research consent."""
    return gates.consented(read_feed(spark, data_dir, CUSTOMER))


def filter_unconsented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer records without research consent."""
    return gates.filter_without_consent(read_feed(spark, data_dir, CUSTOMER))


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a subset of phone columns, including two whose names are reserved words."""
    return frames.project(read_feed(spark, data_dir, PHONE), ["timestamp", "user", "z"])


def project_drop_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop PII from trusted phone readings by selecting only allow-listed training columns."""
    return frames.project(
        join_consent_cutoff(spark, data_dir), [PHONE.time, *PHONE.channels]
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicate customer records, keeping differing records for the same email."""
    return frames.distinct_rows(read_feed(spark, data_dir, CUSTOMER), CUSTOMER.columns)


def sql_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select publicly shareable phone readings using a plain SQL query."""
    customers, phones, _ = read_landing(spark, data_dir)
    return frames.run_sql(
        spark, PUBLIC_SHARING_RULE, {"customers": customers, "readings": phones}
    )


def join_consent_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return phone readings of consenting customers, without a consent-time cutoff."""
    customers, phones, _ = read_landing(spark, data_dir)
    return gates.join_on_consent(phones, customers, PHONE, cutoff=False)


def join_consent_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return phone readings taken at or after their owner's consent time."""
    customers, phones, _ = read_landing(spark, data_dir)
    return gates.join_on_consent(phones, customers, PHONE)


def join_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct consenting customer records whose email has a trusted phone reading."""
    return Outline(read_landing(spark, data_dir)).curated_customers


def join_dropped_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consenting customer records whose email has no trusted phone reading."""
    return Outline(read_landing(spark, data_dir)).dropped_customers


def join_device_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join device readings to curated customers on serial number, returning one row per match."""
    landing = read_landing(spark, data_dir)
    return gates.join_on_consent(
        landing.devices, Outline(landing).curated_keys, DEVICE, cutoff=False
    )


def join_membership_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return device readings of curated customers, without fan-out from duplicate serials."""
    landing = read_landing(spark, data_dir)
    return gates.filter_by_consent(
        landing.devices, Outline(landing).curated_keys, DEVICE, cutoff=False
    )


def device_consent_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join device readings to curated customers with the consent-time cutoff used for phones."""
    landing = read_landing(spark, data_dir)
    return gates.join_on_consent(landing.devices, Outline(landing).curated_keys, DEVICE)


def join_time_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training rows in a single query plan, without writing intermediate zones."""
    return Outline(read_landing(spark, data_dir)).training_rows()


def align_same_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training rows from device and phone readings that belong to the same customer."""
    pairs = alignment.same_owner_pairs(read_landing(spark, data_dir))
    return frames.project(pairs, TRAINING_COLUMNS)


def align_nearest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each device reading to its owner's nearest phone reading within 100 ms."""
    return alignment.nearest_pairs(read_landing(spark, data_dir))


def device_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each device's clock offset relative to its owner's phone."""
    return alignment.clock_offsets(read_landing(spark, data_dir))


def align_corrected_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build same-owner training rows after correcting each device's clock offset."""
    return alignment.corrected_pairs(read_landing(spark, data_dir))


def device_daily_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count steps per device and day from consented distance readings."""
    customers, _, devices = read_landing(spark, data_dir)
    return steps.daily_steps(gates.filter_by_consent(devices, customers, DEVICE))


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of customers connected by shared serial numbers."""
    return serials.linked_groups(read_feed(spark, data_dir, CUSTOMER))


def infer_device_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each device's most likely user and flag whether a customer record matches."""
    return serials.likely_owners(read_landing(spark, data_dir))


def repair_serial_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a one-to-one customer-to-device mapping, write it to a table and return it."""
    table = Lakehouse.scratch(spark, "parquet").table(serials.SERIAL_REPAIRS)
    table.replace(serials.infer_serial_repairs(read_landing(spark, data_dir)))
    return table.read()
