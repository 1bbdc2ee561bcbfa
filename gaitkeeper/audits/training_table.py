"""Reports on the training table, computed from counts so that they can run before it is built."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, when

from gaitkeeper.feeds import CUSTOMER, DEVICE, PHONE, Landing
from gaitkeeper.functions.instants import MIN_TIMESTAMP, epoch_day
from gaitkeeper.operators.alignment import DeviceOwnership, join_on_timestamp
from gaitkeeper.operators.frames import distinct_rows, project, total, sum_by_key
from gaitkeeper.operators.gates import get_earliest_grants, get_consent_grants
from gaitkeeper.operators.joins import join_many_to_one, lookup
from gaitkeeper.operators.timelines import as_of_join
from gaitkeeper.plans.outline import Outline
from gaitkeeper.privacy.requests import exclude_erased_customers
from gaitkeeper.sources.scratch import materialize


def training_size(landing: Landing) -> DataFrame:
    """Return the row counts of both trusted sensor tables and of the join between them.

    Only timestamps and counts are shuffled. The result is exact, since sampling or sketching can
    miss the few skewed timestamps that produce most of the pairs.
    """
    timestamp_counts = Outline(landing).instants()
    return timestamp_counts.agg(
        total("device_rows").alias("device_rows"),
        total("phone_rows").alias("phone_rows"),
        total("pairs").alias("estimated_pairs"),
    )


def alignment_fanout(landing: Landing) -> DataFrame:
    """Report daily trusted, unmatched and paired row counts, and the max fan-out per timestamp."""
    device_rows = col("device_rows")
    phone_rows = col("phone_rows")
    timestamp_counts = Outline(landing).instants().filter(col("instant").isNotNull())
    return timestamp_counts.groupBy(epoch_day(col("instant")).alias("epoch_day")).agg(
        F.sum(device_rows).alias("device_rows"),
        F.sum(phone_rows).alias("phone_rows"),
        total(when(phone_rows == 0, device_rows)).alias("lone_device_rows"),
        total(when(device_rows == 0, phone_rows)).alias("lone_phone_rows"),
        F.sum("pairs").alias("pairs"),
        F.max("pairs").alias("max_pairs"),
    )


def cutoff_cost_per_device(landing: Landing) -> DataFrame:
    """Compare each device's training row count with and without the consent-time cutoff.

    Each reading carries its multiplicity in both builds, so only one timestamp join is needed.
    """
    builds = ("baseline", "strict")
    zones = Outline(landing)
    phone_counts = _count_phone_readings_by_build(landing).groupBy(PHONE.time)
    phone_counts = phone_counts.agg(
        *(F.sum(name).alias(f"{name}_n") for name in builds)
    )
    row_counts = (
        join_on_timestamp(
            _count_device_readings_by_build(zones), phone_counts, zones.device_tiles
        )
        .groupBy("serialnumber")
        .agg(
            *(
                F.sum(col(name) * col(f"{name}_n")).alias(f"{name}_rows")
                for name in builds
            )
        )
    )
    return row_counts.withColumn("lost_rows", col("baseline_rows") - col("strict_rows"))


def _count_phone_readings_by_build(landing: Landing) -> DataFrame:
    # The baseline build has no cutoff, so treat its grants as effective from MIN_TIMESTAMP.
    grant_counts = (
        get_consent_grants(landing.customers, PHONE)
        .select(PHONE.sender, expr(f"stack(2, {MIN_TIMESTAMP}L, 1, 0, since, 0, 1)"))
        .toDF(*PHONE.keys, "baseline", "strict")
        .groupBy(*PHONE.keys)
        .agg(F.sum("baseline").alias("baseline"), F.sum("strict").alias("strict"))
    )
    weighted = as_of_join(
        project(landing.phones, PHONE.keys), grant_counts, *PHONE.keys, F.sum
    )
    return weighted.filter(col("baseline") > 0)


def _count_device_readings_by_build(zones: Outline) -> DataFrame:
    earliest_grants = get_earliest_grants(zones.trusted_customers, PHONE)
    cutoff_flags = zones.latest_readings.join(earliest_grants, PHONE.sender).select(
        col(PHONE.sender).alias("email"),
        (col(PHONE.time) >= col("since")).alias("in_time"),
    )
    customers = join_many_to_one(zones.trusted_customers, cutoff_flags, "email")
    serial_counts = (
        distinct_rows(customers, [*CUSTOMER.columns, "in_time"])
        .groupBy(DEVICE.sender)
        .agg(count("*").alias("baseline"), count_if("in_time").alias("strict"))
    )
    return lookup(zones.landing.devices, materialize(serial_counts), DEVICE.sender)


def device_profile(landing: Landing) -> DataFrame:
    """Return each device's training row count, time range and distance statistics."""
    zones = Outline(landing)
    distance = col("distancefromobject")
    pair_count = col("pairs")
    by_timestamp = zones.paired(zones.devices).groupBy(*DEVICE.keys)
    timestamp_stats = by_timestamp.agg(
        F.sum(pair_count).alias("pairs"),
        F.min(distance).alias("least"),
        F.max(distance).alias("greatest"),
        F.sum(distance.cast("double") * pair_count).alias("distance_sum"),
        F.sum(when(distance.isNotNull(), pair_count)).alias("measured"),
    )
    return timestamp_stats.groupBy("serialnumber").agg(
        F.sum(pair_count).alias("training_rows"),
        count("*").alias("instants"),
        F.min(DEVICE.time).alias("first_time"),
        F.max(DEVICE.time).alias("last_time"),
        F.min("least").alias("min_distance"),
        F.max("greatest").alias("max_distance"),
        (F.sum("distance_sum") / F.sum("measured")).alias("mean_distance"),
    )


def cross_owner_pairs(landing: Landing) -> DataFrame:
    """Count each device's training rows that use a non-owner's phone, and those before consent."""
    zones = Outline(landing)
    curated = zones.curated_keys
    by_serial = get_consent_grants(curated, DEVICE).groupBy(DEVICE.sender)
    grant_stats = by_serial.agg(
        count("*").alias("copies"), F.min("since").alias("first_consent")
    )
    devices = lookup(project(landing.devices, DEVICE.keys), grant_stats, DEVICE.sender)
    pair_counts = zones.paired(devices).select(
        "serialnumber",
        col("pairs").alias("training_rows"),
        when(col(DEVICE.time) < col("first_consent"), col("pairs")).alias("early_rows"),
    )

    ownership = DeviceOwnership(curated)
    phone_counts = (
        ownership.route(zones.phones, PHONE, cutoff=False)
        .groupBy("hub", PHONE.time)
        .agg(F.sum("copies").alias("partners"))
    )
    same_owner_counts = join_on_timestamp(
        ownership.route(devices, DEVICE, cutoff=False),
        phone_counts,
        zones.device_tiles,
        ["hub"],
    ).select("serialnumber", (col("copies") * col("partners")).alias("own_rows"))

    cross_owner_count = (col("training_rows") - col("own_rows")).alias("foreign_rows")
    totals = sum_by_key("serialnumber", [pair_counts, same_owner_counts])
    return totals.select(
        "serialnumber", "training_rows", cross_owner_count, "early_rows"
    )


def relink_risk(landing: Landing, requests: DataFrame) -> DataFrame:
    """Report re-identification risk as the distinct emails per serial number in the training table.

    Erasure only affects the curated table, so a serial number with exactly one email in the landing
    zone remains `traceable`.
    """

    def count_distinct_emails(customers: DataFrame, alias: str) -> DataFrame:
        return customers.groupBy("serialnumber").agg(
            count_distinct("email").alias(alias)
        )

    zones = Outline(landing)
    pairs = zones.paired(zones.devices)
    counts = [
        pairs.select("serialnumber", col("pairs").alias("training_rows")),
        count_distinct_emails(
            exclude_erased_customers(zones.curated_keys, requests), "curated_emails"
        ),
        count_distinct_emails(landing.customers, "landing_emails"),
    ]
    training_devices = sum_by_key("serialnumber", counts).filter(
        col("training_rows") > 0
    )
    return training_devices.withColumn("traceable", col("landing_emails") == 1)
