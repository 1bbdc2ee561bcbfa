"""Analyze and repair duplicate serial numbers in customer records.

The shop assigns the same serial number to unrelated customers. Actual ownership can be inferred
from sensor data, because a device and its user's phone report at the same millisecond timestamps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from gaitkeeper.feeds import DEVICE, PHONE, Landing
from gaitkeeper.operators.alignment import plan_timestamp_tiles, join_on_timestamp
from gaitkeeper.operators.frames import distinct_rows, project
from gaitkeeper.operators.gates import filter_by_consent
from gaitkeeper.operators.graphs import connected_components, greedy_matching
from gaitkeeper.operators.joins import join_many_to_one, lookup
from gaitkeeper.sources.scratch import materialize

SERIAL_REPAIRS = "serial_repairs"
REPAIRED_CUSTOMERS = "customer_repaired"
MIN_SHARED_TIMESTAMPS = 3
LINK_KEYS = ["email", "serialnumber"]


def linked_groups(customers: DataFrame) -> DataFrame:
    """Group emails into connected components linked by shared serial numbers.

    Return each email with its group's smallest email, email count and serial count. Null and
    empty emails and serials are ignored.
    """
    valid_customers = customers.filter(col("email") != "")
    links = valid_customers.filter(col("serialnumber") != "").select(*LINK_KEYS)
    # Linking each owner to the serial's first owner connects them all with one edge per owner.
    first_owners = links.groupBy("serialnumber").agg(F.min("email").alias("first"))
    edges = join_many_to_one(links, first_owners, "serialnumber").select(
        "email", "first"
    )
    labels = connected_components(edges).toDF("email", "component")

    # Attribute each serial to its first owner so that it is counted once per group.
    serial_counts = (
        valid_customers.select("email", lit(0).alias("serials"))
        .union(first_owners.select("first", lit(1)))
        .groupBy("email")
        .agg(F.sum("serials").alias("serials"))
    )
    by_component = labels.join(serial_counts, "email").groupBy("component")
    group_stats = by_component.agg(
        F.min("email").alias("group_email"),
        count("*").alias("group_size"),
        F.sum("serials").alias("group_serials"),
    )
    return serial_counts.join(
        join_many_to_one(labels, group_stats, "component"), "email", "left"
    ).select(
        "email",
        coalesce("group_email", "email").alias("group_email"),
        coalesce("group_size", lit(1)).alias("group_size"),
        coalesce("group_serials", "serials").alias("group_serials"),
    )


def shared_instants(
    landing: Landing, minimum: int = MIN_SHARED_TIMESTAMPS
) -> DataFrame:
    """Return the (`email`, `serialnumber`) pairs that share at least `minimum` timestamps.

    Only consented phone readings are counted.
    """
    consented = filter_by_consent(landing.phones, landing.customers, PHONE)
    phones = project(consented, PHONE.keys).withColumnRenamed(PHONE.sender, "email")
    devices = project(landing.devices, DEVICE.keys).dropna()
    skew_tiles = plan_timestamp_tiles(landing.devices, landing.phones)
    if skew_tiles is None:
        counts = _count_cooccurrences(devices, phones, None)
    else:
        devices = materialize(devices.distinct())
        phones = materialize(phones.distinct())
        counts = _count_skewed_cooccurrences(devices, phones, skew_tiles, minimum)
    return counts.filter(col("shared_instants") >= minimum)


def _count_cooccurrences(
    devices: DataFrame, phones: DataFrame, skew_tiles: DataFrame | None
) -> DataFrame:
    cooccurrences = join_on_timestamp(devices, phones, skew_tiles).distinct()
    return cooccurrences.groupBy(*LINK_KEYS).agg(count("*").alias("shared_instants"))


def _count_skewed_cooccurrences(
    devices: DataFrame, phones: DataFrame, skew_tiles: DataFrame, minimum: int
) -> DataFrame:
    """Count co-occurrences without a join explosion on hot timestamps, e.g. from a clock reset.

    A pair with `minimum` shared timestamps still shares at least one after excluding the device's
    `minimum - 1` hottest timestamps. Candidate pairs are therefore generated without those
    timestamps, and only the candidates are checked against them.
    """
    skew_tiles = skew_tiles.select(
        col("_key").alias(DEVICE.time),
        (col("_left_parts") * col("_right_parts")).alias("crowd"),
    )
    skew_window = Window.partitionBy(DEVICE.sender).orderBy(desc("crowd"), DEVICE.time)
    ranked = devices.join(broadcast(skew_tiles), DEVICE.time).select(
        *DEVICE.keys, row_number().over(skew_window).alias("rank")
    )
    deferred_readings = ranked.filter(col("rank") < minimum).drop("rank")
    probe_readings = devices.join(
        broadcast(skew_tiles), DEVICE.time, "anti"
    ).unionByName(ranked.filter(col("rank") >= minimum).drop("rank"))
    candidates = materialize(
        _count_cooccurrences(
            probe_readings, phones, plan_timestamp_tiles(probe_readings, phones)
        )
    )
    deferred_matches = (
        lookup(candidates.select(*LINK_KEYS), deferred_readings, DEVICE.sender)
        .withColumnRenamed(DEVICE.time, PHONE.time)
        .join(phones, ["email", PHONE.time], "semi")
        .select(*LINK_KEYS, lit(1).alias("shared_instants"))
    )
    by_pair = candidates.unionByName(deferred_matches).groupBy(*LINK_KEYS)
    return by_pair.agg(F.sum("shared_instants").alias("shared_instants"))


def likely_owners(landing: Landing, minimum: int = MIN_SHARED_TIMESTAMPS) -> DataFrame:
    """Return the user sharing the most timestamps with each device, flagging pairs on record."""
    best_matches = (
        shared_instants(landing, minimum)
        .groupBy("serialnumber")
        .agg(
            min_by("email", struct(-col("shared_instants"), "email")).alias("email"),
            F.max("shared_instants").alias("shared_instants"),
        )
    )
    flagged = _with_on_record_flag(best_matches, landing.customers)
    return flagged.select("serialnumber", "email", "shared_instants", "on_record")


def infer_serial_repairs(
    landing: Landing, minimum: int = MIN_SHARED_TIMESTAMPS
) -> DataFrame:
    """Greedily match users to devices one-to-one by shared timestamps; flag new pairs `changed`."""
    matches = greedy_matching(
        shared_instants(landing, minimum), *LINK_KEYS, "shared_instants"
    )
    flagged = _with_on_record_flag(matches, landing.customers)
    return flagged.select(
        *LINK_KEYS, "shared_instants", (~col("on_record")).alias("changed")
    )


def apply_repairs(customers: DataFrame, repairs: DataFrame) -> DataFrame:
    """Update customer records with the serial numbers from `infer_serial_repairs`.

    All records of a matched email get the inferred serial. Other records keep their serial,
    unless it was matched to another email, in which case it is set to null.
    """
    inferred_serials = repairs.select("email", col("serialnumber").alias("_matched"))
    assigned_flags = repairs.select("serialnumber", lit(True).alias("_taken"))
    joined = join_many_to_one(customers, inferred_serials, "email", "left")
    joined = join_many_to_one(joined, assigned_flags, "serialnumber", "left")
    repaired_serial = coalesce(
        "_matched", when(col("_taken").isNull(), col("serialnumber"))
    )
    return joined.withColumn("serialnumber", repaired_serial).select(customers.columns)


def _with_on_record_flag(links: DataFrame, customers: DataFrame) -> DataFrame:
    recorded_links = distinct_rows(customers, LINK_KEYS).withColumn(
        "on_record", lit(True)
    )
    return links.join(recorded_links, LINK_KEYS, "left").fillna({"on_record": False})
