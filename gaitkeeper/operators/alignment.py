"""Align device readings with phone readings, by timestamp alone or by timestamp and owner."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    min_by,
    struct,
    try_subtract,
    when,
)

from gaitkeeper.feeds import (
    CONSENT_COLUMN,
    DEVICE,
    PHONE,
    TRAINING_COLUMNS,
    Landing,
    SensorFeed,
)
from gaitkeeper.functions.instants import bucket, overlapping_buckets, shift_timestamp
from gaitkeeper.operators.frames import project
from gaitkeeper.operators.joins import (
    COPIES,
    lookup,
    skew_join,
    plan_skew_tiles,
    repeat_rows,
    tiled_join,
)
from gaitkeeper.sources.scratch import materialize

NEAREST_TOLERANCE_MS = 100
OFFSET_TOLERANCE_MS = 150
MIN_OFFSET_SUPPORT = 3
# The numeric key comes first so that most sort comparisons can skip the string key.
_BIN_JOIN_KEYS = ["cell", "hub"]


def plan_timestamp_tiles(devices: DataFrame, phones: DataFrame) -> DataFrame | None:
    """Plan join tiles for skewed timestamps, or return None if there are none."""
    return plan_skew_tiles(
        devices.select(DEVICE.time).dropna(), phones.select(PHONE.time).dropna()
    )


def join_on_timestamp(
    devices: DataFrame,
    phones: DataFrame,
    tiles: DataFrame | None,
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Join device and phone readings on the exact timestamp, keeping the device's column name."""
    phones = phones.withColumnRenamed(PHONE.time, DEVICE.time)
    return tiled_join(devices, phones, DEVICE.time, tiles, also_on)


def training_rows(
    devices: DataFrame, phones: DataFrame, also_on: Sequence[str] = ()
) -> DataFrame:
    """Join each device reading to every phone reading at the same timestamp, regardless of owner.

    `also_on` lists additional join keys. An optional `copies` column gives the number of readings
    a row represents. Only the six training columns are returned, so the result is pseudonymous: it
    identifies devices, not people.
    """

    def select_join_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
        count_columns = [COPIES] if COPIES in df.columns else []
        return project(df, dict.fromkeys([*columns, *also_on, *count_columns]))

    motion = select_join_columns(
        phones, [PHONE.time, *PHONE.channels]
    ).withColumnRenamed(PHONE.time, DEVICE.time)
    pairs = skew_join(
        select_join_columns(devices, list(DEVICE.columns)), motion, DEVICE.time, also_on
    )
    return project(pairs, TRAINING_COLUMNS)


class DeviceOwnership:
    """Mapping between consenting emails and serial numbers, used to join their readings.

    Each (email, serial) link gets a `hub` join key: whichever endpoint has the higher degree. A
    reading is replicated to the hubs of its sender's links, so two readings match if and only if
    their senders are linked, and only once. This avoids replicating a serial's readings per owner
    when it appears on millions of records; the owners' readings are keyed by the serial instead.
    """

    def __init__(self, customers: DataFrame) -> None:
        records = project(customers, ["email", "serialnumber", CONSENT_COLUMN]).dropna()
        distinct_links = records.groupBy("email", "serialnumber").agg(
            F.min(CONSENT_COLUMN).alias("since")
        )
        links = distinct_links
        for endpoint, degree_column in (
            ("serialnumber", "owners"),
            ("email", "serials"),
        ):
            degrees = distinct_links.groupBy(endpoint).agg(
                count("*").alias(degree_column)
            )
            links = lookup(
                links, degrees.filter(col(degree_column) > 1), endpoint, "left"
            )
        is_email_hub = col("serials") > coalesce("owners", lit(1))
        hub = when(is_email_hub, concat(lit("e"), "email")).otherwise(
            concat(lit("s"), "serialnumber")
        )
        is_shared = col("owners").isNotNull()
        self._links = materialize(links.withColumns({"hub": hub, "shared": is_shared}))

    def route(
        self, readings: DataFrame, sensor: SensorFeed, cutoff: bool = True
    ) -> DataFrame:
        """Return each reading once per `hub` of its sender, with the earliest consent as `since`.

        `shared` is true if a serial in these links has multiple owners. With `cutoff`, readings
        earlier than `since` are dropped.
        """
        routes = self._links.groupBy(col(sensor.owner).alias(sensor.sender), "hub").agg(
            F.min("since").alias("since"), bool_or("shared").alias("shared")
        )
        cutoff_condition = readings[sensor.time] >= col("since") if cutoff else None
        return lookup(readings, routes, sensor.sender, when=cutoff_condition)


def same_owner_pairs(landing: Landing) -> DataFrame:
    """Join device and phone readings that share a timestamp and a consenting customer record.

    The result still includes `user`. Multiple matching records never duplicate a pair.
    """
    ownership = DeviceOwnership(landing.customers)
    pairs = join_on_timestamp(
        project(
            ownership.route(landing.devices, DEVICE), [*landing.devices.columns, "hub"]
        ),
        project(ownership.route(landing.phones, PHONE), [*PHONE.columns, "hub"]),
        plan_timestamp_tiles(landing.devices, landing.phones),
        also_on=["hub"],
    )
    return pairs.drop("hub")


def nearest_pairs(
    landing: Landing, tolerance_ms: int = NEAREST_TOLERANCE_MS
) -> DataFrame:
    """Join each device reading to its owner's nearest phone reading and add `offset_ms`.

    Both must be at or after consent and at most `tolerance_ms` apart. Ties go to the earlier
    reading, then to the smallest x, y and z, with nulls last.
    """
    devices, phones = _assign_time_bins(landing, tolerance_ms)
    motion = struct(
        *(
            field
            for axis in PHONE.channels
            for field in (col(axis).isNull().alias(f"no_{axis}"), col(axis))
        )
    )
    # Consent times before the tolerance window are equivalent; clamp them so rows aggregate.
    since = greatest("since", shift_timestamp(col(PHONE.time), -tolerance_ms)).alias(
        "since"
    )
    phones = phones.groupBy(*_BIN_JOIN_KEYS, PHONE.time, since).agg(
        F.min(motion).alias("motion")
    )
    devices = devices.groupBy(*_BIN_JOIN_KEYS, "since", *DEVICE.columns).agg(
        count("*").alias("copies")
    )
    offset = col(PHONE.time) - col(DEVICE.time)
    nearest = (
        _find_nearest_candidates(devices, phones, tolerance_ms)
        .groupBy(*DEVICE.columns, "copies")
        .agg(
            F.min(struct(F.abs(offset), offset.alias("offset_ms"), "motion")).alias(
                "best"
            )
        )
    )
    axes = [f"best.motion.{axis}" for axis in PHONE.channels]
    pair_counts = materialize(
        nearest.select(*DEVICE.columns, *axes, "best.offset_ms", "copies")
    )
    return repeat_rows(pair_counts, "copies")


def clock_offsets(
    landing: Landing, tolerance_ms: int = OFFSET_TOLERANCE_MS
) -> DataFrame:
    """Return each device's most frequent `offset_ms` from its owners' phones (device minus phone).

    `pairs` counts the distinct timestamp pairs within the tolerance, and `support` counts those
    with that offset. Ties go to the smallest absolute offset, then to the negative one.
    """
    devices, phones = _assign_time_bins(landing, tolerance_ms)
    phones = phones.groupBy(*_BIN_JOIN_KEYS, PHONE.time).agg(
        F.min("since").alias("since")
    )
    devices = devices.select(
        *_BIN_JOIN_KEYS, *DEVICE.keys, "since", "shared"
    ).distinct()
    offset = (col(DEVICE.time) - col(PHONE.time)).alias("offset_ms")
    # Only shared serials can match the same timestamp at two hubs; the rest skip deduplication.
    histogram = (
        _join_within_tolerance(devices, phones, tolerance_ms)
        .groupBy(
            "serialnumber", offset, when(col("shared"), col(DEVICE.time)).alias("at")
        )
        .agg(when(col("at").isNull(), count("*")).otherwise(1).alias("pairs"))
        .groupBy("serialnumber", "offset_ms")
        .agg(F.sum("pairs").alias("pairs"))
    )
    sort_key = struct(-col("pairs"), F.abs("offset_ms"), "offset_ms")
    return histogram.groupBy("serialnumber").agg(
        min_by("offset_ms", sort_key).alias("offset_ms"),
        F.max("pairs").alias("support"),
        F.sum("pairs").alias("pairs"),
    )


def correct_clocks(
    devices: DataFrame, offsets: DataFrame, min_support: int = MIN_OFFSET_SUPPORT
) -> DataFrame:
    """Subtract `offset_ms` from device timestamps to align them with the owners' phone clocks.

    `offsets` is the result of `clock_offsets`. Offsets supported by fewer than `min_support`
    timestamp pairs may be noise and are not applied.
    """
    valid_offsets = offsets.filter(
        (col("support") >= min_support) & (col("offset_ms") != 0)
    )
    with_offsets = lookup(
        devices, valid_offsets.select(DEVICE.sender, "offset_ms"), DEVICE.sender, "left"
    )
    corrected_time = try_subtract(DEVICE.time, "offset_ms")
    return with_offsets.fillna({"offset_ms": 0}).withColumn(DEVICE.time, corrected_time)


def corrected_pairs(
    landing: Landing, tolerance_ms: int = OFFSET_TOLERANCE_MS
) -> DataFrame:
    """Build same-owner training rows after estimating and correcting each device's clock offset.

    With a large enough offset, the nearest phone reading is the wrong match. Correcting the clock
    first pairs readings that were actually taken at the same time.
    """
    devices = correct_clocks(
        landing.devices, materialize(clock_offsets(landing, tolerance_ms))
    )
    pairs = same_owner_pairs(landing._replace(devices=devices))
    return project(pairs, [*TRAINING_COLUMNS, "offset_ms"])


def _assign_time_bins(
    landing: Landing, tolerance_ms: int
) -> tuple[DataFrame, DataFrame]:
    """Key the consented device and phone readings by `hub` and time bin (`cell`).

    Device readings are replicated to every bin within the tolerance, so a pair within the
    tolerance shares exactly one bin.
    """
    ownership = DeviceOwnership(landing.customers)
    bin_width = 2 * tolerance_ms + 1
    device_bins = explode(
        overlapping_buckets(col(DEVICE.time), tolerance_ms, bin_width)
    )
    devices = ownership.route(landing.devices, DEVICE).withColumn("cell", device_bins)
    phone_bin = bucket(col(PHONE.time), bin_width)
    phones = ownership.route(landing.phones, PHONE).withColumn("cell", phone_bin)
    if plan_timestamp_tiles(landing.devices, landing.phones) is not None:
        return devices, phones
    # With no skewed timestamps to pre-aggregate, the aggregation and join can share one shuffle.
    return devices.repartition(*_BIN_JOIN_KEYS), phones.repartition(*_BIN_JOIN_KEYS)


def _join_within_tolerance(
    devices: DataFrame, phones: DataFrame, tolerance_ms: int
) -> DataFrame:
    """Range join within each bin, requiring both timestamps to be at or after both consent times.

    Both inputs are already aggregated per millisecond, so bin size depends on the tolerance
    rather than on the number of readings at the hub.
    """
    device_time = col(DEVICE.time)
    phone_time = col(PHONE.time)
    return (
        devices.withColumnRenamed("since", "device_since")
        .join(phones, _BIN_JOIN_KEYS)
        .filter(F.abs(device_time - phone_time) <= tolerance_ms)
        .filter(least(device_time, phone_time) >= greatest("since", "device_since"))
    )


def _find_nearest_candidates(
    devices: DataFrame, phones: DataFrame, tolerance_ms: int
) -> DataFrame:
    """Return pairs within the tolerance whose phone reading has no closer eligible neighbour.

    For a hub that reports every millisecond, this prunes hundreds of candidates down to a few.
    """
    device_time = col(DEVICE.time)
    phone_time = col(PHONE.time)
    window = Window.partitionBy(*_BIN_JOIN_KEYS).orderBy(PHONE.time, "since")
    neighbours = {
        "next": lead(phone_time).over(window),
        "previous": lag(phone_time).over(window),
        "previous_since": lag("since").over(window),
    }
    next_time, previous_time, previous_since = map(col, neighbours)
    has_closer_neighbour = ((phone_time < next_time) & (next_time <= device_time)) | (
        (previous_time < phone_time)
        & device_time.between(previous_since, previous_time)
    )
    pairs = _join_within_tolerance(
        devices, phones.withColumns(neighbours), tolerance_ms
    )
    return pairs.filter(~has_closer_neighbour.eqNullSafe(True))
