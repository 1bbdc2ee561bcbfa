"""Predefined data quality checks and audit reports for a dataset."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gaitkeeper.audits import (
    checks,
    feed_quality,
    gate_losses,
    sketches,
    stored_zones,
    training_table,
)
from gaitkeeper.feeds import CUSTOMER, DEVICE_TRUSTED
from gaitkeeper.operators.frames import (
    report_per_sensor,
    count_table_rows,
    union_with_label,
)
from gaitkeeper.operators.gates import consented_readings
from gaitkeeper.plans.build import read_derived_tables
from gaitkeeper.plans.queries import build_scratch_lakehouse
from gaitkeeper.sources.dataset import (
    read_archives,
    read_feed,
    read_landing,
    read_privacy_requests,
)
from gaitkeeper.sources.lakehouse import Lakehouse
from gaitkeeper.sources.scratch import materialize

# The default expected row counts.
EXPECTED_ROW_COUNTS = {
    "customer_landing": 956,
    "accelerometer_landing": 81273,
    "step_trainer_landing": 28680,
    "customer_trusted": 482,
    "accelerometer_trusted": 32025,
    "customers_curated": 464,
    "step_trainer_trusted": 13920,
    "machine_learning_curated": 34437,
}


def _build_all_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_landing(spark, data_dir).tables() | read_derived_tables(
        build_scratch_lakehouse(spark, data_dir)
    )


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each landing table."""
    return count_table_rows(read_landing(spark, data_dir).tables())


def count_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and null rows for every landing column."""
    return checks.missing_values(read_landing(spark, data_dir).tables())


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all zones and check the eight tables against their expected row counts."""
    return checks.check_row_counts(
        _build_all_tables(spark, data_dir), EXPECTED_ROW_COUNTS
    )


def lakehouse_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all zones, check row counts, and check that the training table has no PII columns."""
    return checks.validate_build(
        _build_all_tables(spark, data_dir), EXPECTED_ROW_COUNTS
    )


def lakehouse_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all zones and reconcile their row counts with counts computed from the feeds."""
    expected = stored_zones.compute_expected_row_counts(read_landing(spark, data_dir))
    return checks.check_row_counts(
        read_derived_tables(build_scratch_lakehouse(spark, data_dir)), expected
    )


def check_no_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all zones and report which tables expose a `user` or `email` column."""
    return checks.check_no_pii_columns(
        read_derived_tables(build_scratch_lakehouse(spark, data_dir))
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trusted zone and check its consent column and join keys for nulls."""
    lakehouse = build_scratch_lakehouse(spark, data_dir, through=DEVICE_TRUSTED)
    return checks.check_not_null(
        {name: lakehouse.read(name) for name in checks.REQUIRED_NON_NULL_COLUMNS}
    )


def audit_key_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find serial numbers shared by multiple customer records."""
    return feed_quality.find_duplicate_keys(read_feed(spark, data_dir, CUSTOMER))


def audit_customer_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer records with an invalid birthday or out-of-order dates."""
    return feed_quality.customer_dates(read_feed(spark, data_dir, CUSTOMER))


def audit_unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users and devices that have readings but no matching customer record."""
    landing = read_landing(spark, data_dir)
    return report_per_sensor(
        landing, partial(feed_quality.unmatched_senders, customers=landing.customers)
    )


def audit_repeated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate readings by sender and timestamp, whether identical or conflicting."""
    return report_per_sensor(
        read_landing(spark, data_dir), feed_quality.repeated_readings
    )


def audit_clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phones and devices with null or out-of-range epoch millisecond timestamps."""
    return report_per_sensor(read_landing(spark, data_dir), feed_quality.clock_faults)


def audit_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw JSON keys and value types per feed and delivery."""
    archives = read_archives(spark, data_dir)
    drift = {
        feed.name: feed_quality.schema_drift(lines, feed)
        for feed, lines in archives.items()
    }
    return union_with_label("feed", drift)


def audit_cutoff_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count consenting customers' phone readings dropped by the consent cutoff."""
    customers, phones, _ = read_landing(spark, data_dir)
    return gate_losses.cutoff_loss(phones, customers)


def audit_reading_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's readings by consent filter outcome, including rejection reasons."""
    customers, phones, _ = read_landing(spark, data_dir)
    return gate_losses.reading_outcomes(phones, customers)


def audit_gate_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows lost by filtering devices on curated rather than trusted customers."""
    return gate_losses.gate_loss(read_landing(spark, data_dir))


def consent_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers at each stage of the consent funnel."""
    return gate_losses.consent_funnel(read_landing(spark, data_dir))


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct emails and serial numbers that pass the consent filters."""
    return gate_losses.gate_keys(read_landing(spark, data_dir))


def audit_alignment_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily training row counts, maximum fan-out per timestamp and unmatched readings."""
    return training_table.alignment_fanout(read_landing(spark, data_dir))


def audit_cross_owner_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training rows per device that join different owners' readings or predate consent."""
    return training_table.cross_owner_pairs(read_landing(spark, data_dir))


def audit_relink_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which devices in the training table allow re-identification of a single person."""
    return training_table.relink_risk(
        read_landing(spark, data_dir), read_privacy_requests(spark, data_dir)
    )


def compare_baseline_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training rows dropped by the consent cutoff for each device."""
    return training_table.cutoff_cost_per_device(read_landing(spark, data_dir))


def training_device_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-device summary statistics for the training table."""
    return training_table.device_profile(read_landing(spark, data_dir))


def approx_training_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training table's row count without materializing the joined rows."""
    return training_table.training_size(read_landing(spark, data_dir))


def approx_active_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and weekly active users and devices from persisted daily sketches."""
    table = Lakehouse.scratch(spark, "parquet").table(sketches.SENDER_SKETCHES_TABLE)
    table.replace(sketches.daily_sender_sketches(read_landing(spark, data_dir)))
    return sketches.active_senders(table.read())


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each sensor channel over the consented readings."""
    consented = consented_readings(read_landing(spark, data_dir))
    return report_per_sensor(consented, sketches.channel_quantiles).drop("feed")


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users and serial numbers that make up at least 1% of a landing table's non-null keys."""
    return sketches.heavy_join_keys(read_landing(spark, data_dir))
