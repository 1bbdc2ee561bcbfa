"""Propagate consent withdrawals through an existing lakehouse.

A customer record's consent ends at its email's first withdrawal on or after the consent date, and
covers only readings taken before then. An undated withdrawal revokes all of the email's consents.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, coalesce, col, count, least, lit

from gaitkeeper.feeds import (
    CONSENT_COLUMN,
    CUSTOMER_CURATED,
    CUSTOMER_TRUSTED,
    DEVICE,
    DEVICE_TRUSTED,
    PHONE,
    PHONE_TRUSTED,
    TRAINING_TABLE,
    Landing,
    SensorFeed,
)
from gaitkeeper.functions.instants import MIN_TIMESTAMP
from gaitkeeper.operators.alignment import training_rows
from gaitkeeper.operators.frames import distinct_values, project, total
from gaitkeeper.operators.gates import active_customers
from gaitkeeper.operators.joins import fan_out, join_many_to_one, repeat_rows
from gaitkeeper.operators.timelines import as_of_join
from gaitkeeper.plans.build import read_last_build_config
from gaitkeeper.sources.lakehouse import Lakehouse
from gaitkeeper.sources.scratch import materialize
from gaitkeeper.sources.tables import Table

logger = logging.getLogger(__name__)

WITHDRAWALS = "consent_withdrawals"


def apply_withdrawals(
    lakehouse: Lakehouse, landing: Landing, requests: DataFrame
) -> DataFrame:
    """Remove data captured after consent ended from the four downstream tables.

    Returns each distinct training row retracted by this call, with its `copies_before` and
    `copies_after`. Only rows for the affected emails, serial numbers and timestamps are recomputed
    from the `landing` feeds, and rows are never added. Withdrawals accumulate in
    `consent_withdrawals`, so it is safe to rerun after an interruption or with more requests.
    """
    config = read_last_build_config(lakehouse)
    trusted_customers = lakehouse.read(CUSTOMER_TRUSTED)
    withdrawals = _merge_withdrawals(lakehouse.table(WITHDRAWALS), requests)
    emails = materialize(distinct_values(withdrawals, "email"))
    users = emails.toDF(PHONE.sender)
    affected_customers = _filter_by_keys(trusted_customers, emails)

    allowed_phones = _join_on_active_consent(
        _filter_by_keys(landing.phones, users),
        affected_customers,
        withdrawals,
        PHONE,
        config.cutoff,
    )
    _retract_excess_rows(lakehouse.table(PHONE_TRUSTED), users, allowed_phones)
    allowed_customers = active_customers(
        affected_customers, _filter_by_keys(lakehouse.read(PHONE_TRUSTED), users)
    )
    _retract_excess_rows(lakehouse.table(CUSTOMER_CURATED), emails, allowed_customers)

    serials = materialize(distinct_values(affected_customers, DEVICE.sender))
    device_readings = _filter_by_keys(landing.devices, serials)
    owners = _filter_by_keys(lakehouse.read(config.device_gate), serials)
    allowed_devices = _join_on_active_consent(
        device_readings, owners, withdrawals, DEVICE, cutoff=False
    )
    _retract_excess_rows(lakehouse.table(DEVICE_TRUSTED), serials, allowed_devices)

    reading_times = device_readings.select(DEVICE.time).union(
        _filter_by_keys(landing.phones, users).select(PHONE.time)
    )
    timestamps = materialize(distinct_values(reading_times, DEVICE.time))
    allowed_training_rows = training_rows(
        _filter_by_keys(lakehouse.read(DEVICE_TRUSTED), timestamps),
        _filter_by_keys(lakehouse.read(PHONE_TRUSTED), timestamps.toDF(PHONE.time)),
    )
    return _retract_excess_rows(
        lakehouse.table(TRAINING_TABLE), timestamps, allowed_training_rows
    )


def _merge_withdrawals(table: Table, requests: DataFrame) -> DataFrame:
    withdrawals = requests.filter(
        (col("kind") == "withdraw") & col("email").isNotNull()
    )
    withdrawals = withdrawals.select("email", "requestedat")
    table.create_if_absent(withdrawals.schema)
    new_withdrawals = materialize(withdrawals.subtract(table.read()))
    if not new_withdrawals.isEmpty():
        table.append(new_withdrawals)
    return table.read()


def _filter_by_keys(df: DataFrame, keys: DataFrame, how: str = "semi") -> DataFrame:
    return join_many_to_one(df, keys, keys.columns[0], how)


def _join_on_active_consent(
    readings: DataFrame,
    customers: DataFrame,
    withdrawals: DataFrame,
    sensor: SensorFeed,
    cutoff: bool,
) -> DataFrame:
    """Return each reading once per customer record whose consent covers it and had not ended."""
    # Reverse time so the as-of join looks forward from each consent. Undated withdrawals sort first.
    requested_at = col("requestedat")
    min_timestamp = lit(MIN_TIMESTAMP)
    withdrawal_events = withdrawals.groupBy(
        "email", coalesce(bitwise_not(requested_at), min_timestamp).alias("at")
    )
    withdrawal_events = withdrawal_events.agg(
        F.min(coalesce(requested_at, min_timestamp)).alias("until")
    )
    consents = customers.select(
        "email", DEVICE.owner, CONSENT_COLUMN, bitwise_not(CONSENT_COLUMN).alias("at")
    )
    consent_periods = as_of_join(
        consents, withdrawal_events, "email", "at", F.min
    ).select(sensor.owner, CONSENT_COLUMN, "until")
    consent_periods = materialize(consent_periods.toDF(sensor.sender, "since", "until"))

    reading_time = col(sensor.time)
    consent_end = col("until")
    is_covered = (consent_end.isNull() | (reading_time < consent_end)) & (
        (reading_time >= col("since")) | lit(not cutoff)
    )
    return fan_out(
        project(readings, sensor.columns), consent_periods, sensor.sender, is_covered
    )


def _retract_excess_rows(
    table: Table, keys: DataFrame, allowed_rows: DataFrame
) -> DataFrame:
    """Cap each row matching `keys` at its count in `allowed_rows`, and return the retracted rows."""
    table.recover()
    stored_rows = table.read()
    copies_before = col("copies_before")
    copies_after = col("copies_after")
    copy_counts = materialize(
        _count_row_copies(_filter_by_keys(stored_rows, keys), allowed_rows)
    )
    removed_count = copy_counts.agg(total(copies_before - copies_after)).first()[0]
    if removed_count:
        retained_rows = repeat_rows(copy_counts.drop(copies_before), "copies_after")
        table.rewrite(
            _filter_by_keys(stored_rows, keys, "anti").unionByName(retained_rows)
        )
    logger.info("withdrawals removed %d rows from %s", removed_count, table.name)
    return copy_counts.filter(copies_after < copies_before).select(
        *allowed_rows.columns, copies_before, copies_after
    )


def _count_row_copies(stored_rows: DataFrame, allowed_rows: DataFrame) -> DataFrame:
    """Return each distinct stored row with any derived partition key and its before/after counts."""
    combined = stored_rows.withColumn("is_stored", lit(True)).unionByName(
        allowed_rows, True
    )
    stored_count = count("is_stored")
    copy_counts = combined.groupBy(
        [combined[name] for name in allowed_rows.columns]
    ).agg(
        *(
            F.max(name).alias(name)
            for name in stored_rows.columns
            if name not in allowed_rows.columns
        ),
        stored_count.alias("copies_before"),
        least(stored_count, count("*") - stored_count).alias("copies_after"),
    )
    return copy_counts.filter(col("copies_before") > 0)
