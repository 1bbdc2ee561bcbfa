"""Row-level lineage from training rows to raw lines, as evidence of lawful collection.

Each training row derives from four lines: a device reading, a phone reading, and the customer
record providing consent for each. Lineage references them by line ID, without names or emails.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gaitkeeper.audits.checks import DataQualityError
from gaitkeeper.feeds import (
    CONSENT_COLUMN,
    CUSTOMER,
    DEVICE,
    FEEDS,
    PHONE,
    TRAINING_TABLE,
    Feed,
    Landing,
)
from gaitkeeper.functions import json_lines
from gaitkeeper.operators.frames import distinct_values, union_with_label
from gaitkeeper.operators.gates import consented
from gaitkeeper.operators.joins import join_many_to_one, skew_join
from gaitkeeper.session import run_concurrently
from gaitkeeper.sources.lakehouse import Lakehouse
from gaitkeeper.sources.scratch import materialize

LINEAGE = "training_lineage"
LINE_ORIGINS = "line_origins"
_ORIGIN_COLUMNS = ("line_id", "delivery", "file_path")


def parse_landing_with_origins(archives: Mapping[Feed, DataFrame]) -> Landing:
    """Parse the archived JSON objects once and materialize them with their origin columns."""

    def parse_feed(feed: Feed) -> DataFrame:
        parsed = json_lines.parse(archives[feed], feed.columns).filter("is_object")
        return materialize(parsed.select(*_ORIGIN_COLUMNS, "record.*"))

    return Landing(
        *run_concurrently(archives[CUSTOMER].sparkSession, parse_feed, FEEDS)
    )


def record_lineage(lakehouse: Lakehouse, landing_with_origins: Landing) -> None:
    """Write `training_lineage` for a strict build of these feeds, and `line_origins` for all lines.

    Raises DataQualityError if the lineage and the stored training table differ in row count.
    """
    expected_count = lakehouse.table(TRAINING_TABLE).size()
    origins = {
        feed.name: df.select(*_ORIGIN_COLUMNS)
        for feed, df in zip(FEEDS, landing_with_origins)
    }
    lakehouse.table(LINE_ORIGINS).replace(union_with_label("feed", origins))
    lakehouse.table(LINEAGE).replace(trace_training_rows(landing_with_origins))
    if (lineage_count := lakehouse.table(LINEAGE).size()) != expected_count:
        raise DataQualityError(
            f"the lines account for {lineage_count} training rows, not {expected_count}"
        )


def trace_training_rows(landing_with_origins: Landing) -> DataFrame:
    """Return one row per training row, with the IDs of its four source lines.

    Curation deduplicates identical customer records, so their lowest line ID is used for the
    device's consent. `device_covered` indicates whether that consent was given by the reading time.
    """
    line_id = col("line_id")
    reading_time = col(DEVICE.time)
    trusted_customers = consented(landing_with_origins.customers)
    phones = landing_with_origins.phones.select(*PHONE.keys, line_id).toDF(
        "email", DEVICE.time, "phone_line"
    )
    consents = trusted_customers.select(
        "email", CONSENT_COLUMN, line_id.alias("phone_consent_line")
    )
    phones = (
        skew_join(phones, consents, "email")
        .filter(col(CONSENT_COLUMN) <= reading_time)
        .drop(CONSENT_COLUMN)
    )
    phones = materialize(phones)

    curated_customers = join_many_to_one(
        trusted_customers, distinct_values(phones, "email"), "email", "semi"
    )
    owners = curated_customers.groupBy(*CUSTOMER.columns).agg(
        F.min(line_id).alias("device_consent_line")
    )
    owners = materialize(
        owners.select(DEVICE.sender, CONSENT_COLUMN, "device_consent_line")
    )

    # Join the readings first so that a reused serial number fans out only the matched rows.
    devices = landing_with_origins.devices.select(
        *DEVICE.keys, line_id.alias("device_line")
    )
    devices = join_many_to_one(
        devices, distinct_values(owners, DEVICE.sender), DEVICE.sender, "semi"
    )
    matched_readings = materialize(
        skew_join(devices, phones.drop("email"), DEVICE.time)
    )
    return skew_join(matched_readings, owners, DEVICE.sender).select(
        "device_line",
        "phone_line",
        "device_consent_line",
        "phone_consent_line",
        DEVICE.time,
        DEVICE.sender,
        (col(CONSENT_COLUMN) <= reading_time).alias("device_covered"),
    )
