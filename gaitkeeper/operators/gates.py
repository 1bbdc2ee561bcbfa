"""Consent filters that determine which customers and readings may be used for research.

A customer record matches a reading if it references the reading's sender and, with `cutoff`, its
consent timestamp is at or before the reading's. Keys match exactly, and nulls never match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from gaitkeeper.feeds import (
    CONSENT_COLUMN,
    CUSTOMER,
    DEVICE,
    PHONE,
    Landing,
    SensorFeed,
)
from gaitkeeper.operators.frames import distinct_rows, distinct_values
from gaitkeeper.operators.joins import fan_out, join_many_to_one, lookup
from gaitkeeper.operators.timelines import as_of_join


def consented(customers: DataFrame, consent: str = CONSENT_COLUMN) -> DataFrame:
    """Return records with any non-null consent timestamp, evaluating each record independently."""
    return customers.filter(customers[consent].isNotNull())


def filter_without_consent(
    customers: DataFrame, consent: str = CONSENT_COLUMN
) -> DataFrame:
    """Return records with a null consent timestamp."""
    return customers.filter(customers[consent].isNull())


def get_consent_grants(
    customers: DataFrame, sensor: SensorFeed, consent: str = CONSENT_COLUMN
) -> DataFrame:
    """Return the sender and consent timestamp (`since`) of each consenting record."""
    return customers.select(
        customers[sensor.owner].alias(sensor.sender), customers[consent].alias("since")
    ).filter(col(sensor.sender).isNotNull() & col("since").isNotNull())


def get_earliest_grants(
    customers: DataFrame, sensor: SensorFeed, consent: str = CONSENT_COLUMN
) -> DataFrame:
    """Return the earliest consent timestamp (`since`) for each sender."""
    grants = get_consent_grants(customers, sensor, consent)
    return grants.groupBy(sensor.sender).agg(F.min("since").alias("since"))


def join_on_consent(
    readings: DataFrame,
    customers: DataFrame,
    sensor: SensorFeed,
    *,
    cutoff: bool = True,
    consent: str = CONSENT_COLUMN,
) -> DataFrame:
    """Return each reading once per matching consenting record, without adding customer columns."""
    grants = get_consent_grants(customers, sensor, consent)
    if not cutoff:
        return fan_out(readings, grants.drop("since"), sensor.sender)
    return fan_out(
        readings, grants, sensor.sender, readings[sensor.time] >= col("since")
    )


def filter_by_consent(
    readings: DataFrame,
    customers: DataFrame,
    sensor: SensorFeed,
    *,
    cutoff: bool = True,
    consent: str = CONSENT_COLUMN,
) -> DataFrame:
    """Keep readings that match a consenting record, without adding or removing duplicates."""
    grants = get_earliest_grants(customers, sensor, consent)
    cutoff_condition = readings[sensor.time] >= col("since") if cutoff else None
    return lookup(readings, grants, sensor.sender, "semi", when=cutoff_condition)


def consented_readings(landing: Landing) -> Landing:
    """Filter both sensor feeds by consent, without duplicating readings."""
    customers, phones, devices = landing
    return landing._replace(
        phones=filter_by_consent(phones, customers, PHONE),
        devices=filter_by_consent(devices, customers, DEVICE),
    )


def with_consent_match_count(
    readings: DataFrame,
    customers: DataFrame,
    sensor: SensorFeed,
    *,
    cutoff: bool = True,
    consent: str = CONSENT_COLUMN,
) -> DataFrame:
    """Add `copies`, the number of rows `join_on_consent` produces for each reading (possibly 0)."""
    grants = get_consent_grants(customers, sensor, consent)
    record_count = count("*").alias("copies")
    if cutoff:
        grant_counts = grants.groupBy(
            sensor.sender, col("since").alias(sensor.time)
        ).agg(record_count)
        with_counts = as_of_join(
            readings, grant_counts, sensor.sender, sensor.time, F.sum
        )
    else:
        sender_counts = grants.groupBy(sensor.sender).agg(record_count)
        with_counts = lookup(readings, sender_counts, sensor.sender, "left")
    return with_counts.withColumn("copies", coalesce("copies", lit(0)))


def active_customers(customers: DataFrame, phones: DataFrame) -> DataFrame:
    """Return distinct customer records whose email has at least one phone reading."""
    return distinct_rows(
        join_many_to_one(customers, _get_distinct_emails(phones), "email", "semi"),
        CUSTOMER.columns,
    )


def find_inactive_customers(customers: DataFrame, phones: DataFrame) -> DataFrame:
    """Return customer records whose email has no phone readings, keeping duplicates."""
    return join_many_to_one(customers, _get_distinct_emails(phones), "email", "anti")


def _get_distinct_emails(phones: DataFrame) -> DataFrame:
    return distinct_values(phones, PHONE.sender).toDF("email")
