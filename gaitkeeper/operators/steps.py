"""Detect steps in device readings, where the distance to the foot drops below a threshold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag

from gaitkeeper.feeds import DEVICE
from gaitkeeper.functions.instants import epoch_day, shift_timestamp
from gaitkeeper.operators.timelines import with_bounded_window_columns

REST_DISTANCE = 240
STEP_DISTANCE = 150
MAX_GAP_MS = 1_000
# Sentinel values that the distance sensor reports on failure.
FAULT_CODES = (-1, 1023)


def daily_steps(
    devices: DataFrame, step_distance: int = STEP_DISTANCE, max_gap_ms: int = MAX_GAP_MS
) -> DataFrame:
    """Count distinct timestamps (`instants`) and `steps` per device and day.

    Readings are deduplicated by device and timestamp, keeping the minimum distance; negative and
    null distances are ignored. A step is a reading below `step_distance` whose previous reading,
    at most `max_gap_ms` earlier, was at or above it.
    """
    timestamp = col(DEVICE.time)
    distance = col("distance")
    deduplicated = (
        devices.filter(col("distancefromobject") >= 0)
        .dropna(subset=DEVICE.keys)
        .groupBy(*DEVICE.keys)
        .agg(F.min("distancefromobject").alias("distance"))
    )

    def flag_steps(window: WindowSpec) -> dict[str, Column]:
        within_max_gap = lag(timestamp).over(window) >= shift_timestamp(
            timestamp, -max_gap_ms
        )
        was_at_or_above = lag(distance).over(window) >= step_distance
        return {
            "is_step": (distance < step_distance) & within_max_gap & was_at_or_above
        }

    return (
        with_bounded_window_columns(
            deduplicated, DEVICE.sender, DEVICE.time, max_gap_ms, flag_steps
        )
        .groupBy(DEVICE.sender, epoch_day(timestamp).alias("epoch_day"))
        .agg(count("*").alias("instants"), count_if("is_step").alias("steps"))
    )
