"""Incremental consent and alignment joins that compute only the output added by a new batch.

Both are inner joins, so the delta is the new left rows joined to all right rows, plus the existing
left rows joined to the new right rows. Previous output is never recomputed.
"""

from __future__ import annotations

import operator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from gaitkeeper.feeds import DEVICE, PHONE, SensorFeed
from gaitkeeper.functions.instants import (
    DAY_MS,
    MIN_TIMESTAMP,
    MAX_TIMESTAMP,
    epoch_day,
)
from gaitkeeper.operators.alignment import training_rows
from gaitkeeper.operators.frames import union_all
from gaitkeeper.operators.gates import join_on_consent
from gaitkeeper.operators.sizes import estimate_fits_broadcast
from gaitkeeper.session import run_concurrently

MAX_LISTED_SENDERS = 1_000
MAX_LISTED_DAYS = 10_000
MAX_RANGES = 32


class Growth(NamedTuple):
    """A table's existing rows (`earlier`) and the rows added by a batch (`new`)."""

    earlier: DataFrame
    new: DataFrame

    @property
    def whole(self) -> DataFrame:
        """The full table, including the new batch."""
        return self.earlier.unionByName(self.new)


def get_newly_consented_readings(
    readings: Growth, customers: Growth, sensor: SensorFeed, cutoff: bool
) -> DataFrame:
    """Return new readings with consent, plus existing readings matched by new consenting records."""
    backfill_candidates = prune_by_senders(
        readings.earlier, sensor.sender, customers.new.select(sensor.owner)
    )
    join_inputs = [
        (readings.new, customers.whole),
        (backfill_candidates, customers.new),
    ]
    spark = readings.new.sparkSession
    return union_all(
        run_concurrently(
            spark,
            lambda pair: join_on_consent(*pair, sensor, cutoff=cutoff),
            join_inputs,
        )
    )


def build_new_training_rows(devices: Growth, phones: Growth) -> DataFrame:
    """Build the training rows in which the device reading, the phone reading or both are new."""
    old_phones = prune_by_days(
        phones.earlier, PHONE.time, devices.new.select(DEVICE.time)
    )
    old_devices = prune_by_days(
        devices.earlier, DEVICE.time, phones.new.select(PHONE.time)
    )
    join_inputs = [
        (devices.new, old_phones.unionByName(phones.new)),
        (old_devices, phones.new),
    ]
    spark = devices.new.sparkSession
    return union_all(
        run_concurrently(spark, lambda pair: training_rows(*pair), join_inputs)
    )


def prune_by_senders(
    history: DataFrame, sender_column: str, senders: DataFrame
) -> DataFrame:
    """Filter a large history table to the given senders, if there are few enough to list.

    The predicate is pushed down to Parquet statistics and dictionaries, so files sorted by sender
    can skip the rows of other senders.
    """
    if estimate_fits_broadcast(history):
        return history
    sender_rows = senders.dropna().distinct().take(MAX_LISTED_SENDERS + 1)
    if len(sender_rows) > MAX_LISTED_SENDERS:
        return history
    return history.filter(history[sender_column].isin([row[0] for row in sender_rows]))


def prune_by_days(
    history: DataFrame, time_column: str, timestamps: DataFrame
) -> DataFrame:
    """Filter a large history table to day ranges covering `timestamps`, keeping null timestamps.

    The range predicates are pushed down to Parquet statistics, so in files sorted by time, other
    days are neither read nor shuffled.
    """
    if estimate_fits_broadcast(history):
        return history
    day_rows = (
        timestamps.dropna()
        .select(epoch_day(timestamps[0]))
        .distinct()
        .take(MAX_LISTED_DAYS + 1)
    )
    if len(day_rows) > MAX_LISTED_DAYS:
        return history
    range_predicates = [
        history[time_column].between(
            max(start * DAY_MS, MIN_TIMESTAMP),
            min((end + 1) * DAY_MS - 1, MAX_TIMESTAMP),
        )
        for start, end in _compute_covering_ranges(sorted(row[0] for row in day_rows))
    ]
    return history.filter(
        reduce(operator.or_, range_predicates, history[time_column].isNull())
    )


def _compute_covering_ranges(days: list[int]) -> list[tuple[int, int]]:
    """Cover the sorted days with at most `MAX_RANGES` ranges, splitting at the widest gaps."""
    gaps = [
        (before, after) for before, after in zip(days, days[1:]) if after - before > 1
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    )
    starts = days[:1] + [after for _, after in widest_gaps]
    ends = [before for before, _ in widest_gaps] + days[-1:]
    return list(zip(starts, ends))
