"""Mergeable time-based aggregates of readings: exercise sessions and motion windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from gaitkeeper.feeds import DEVICE, PHONE
from gaitkeeper.functions.instants import bucket, window_start
from gaitkeeper.functions.motion import has_finite_axes, magnitude
from gaitkeeper.operators.frames import run_sql

SESSION_GAP_MS = 60_000
WINDOW_MS = 10_000

SESSION_SCHEMA = (
    "serialnumber string, session_start bigint, session_end bigint, readings bigint, "
    "min_distance int"
)
# Merges partial aggregates in `changes` by user and window. They must cover disjoint readings.
MERGED_MOTION_WINDOWS = """
    SELECT changes.user, window_start, sum(readings) AS readings,
        sum(mean_magnitude * readings) / sum(readings) AS mean_magnitude,
        max(max_magnitude) AS max_magnitude
    FROM changes GROUP BY changes.user, window_start
"""


def device_sessions(devices: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessionize each device's readings, splitting on inactivity gaps longer than `gap_ms`.

    Readings in the same gap-sized time bucket always share a session, so they are pre-aggregated
    before sorting. This leaves at most one row per device and bucket, regardless of input volume.
    """
    timestamp = col(DEVICE.time)
    by_interval = devices.dropna(subset=DEVICE.keys).groupBy(
        DEVICE.sender, bucket(timestamp, gap_ms + 1).alias("interval")
    )
    partial_sessions = by_interval.agg(
        F.min(timestamp).alias("session_start"),
        F.max(timestamp).alias("session_end"),
        count("*").alias("readings"),
        F.min("distancefromobject").alias("min_distance"),
    )
    return run_sql(
        devices.sparkSession,
        build_session_merge_sql(gap_ms),
        {"changes": partial_sessions},
    )


def build_session_merge_sql(gap_ms: int = SESSION_GAP_MS) -> str:
    """Build SQL to merge a device's sessions in `changes` that overlap or are within `gap_ms`."""
    window_spec = "PARTITION BY serialnumber ORDER BY session_start"
    return f"""
        SELECT serialnumber, min(session_start) AS session_start, max(session_end) AS session_end,
            sum(readings) AS readings, min(min_distance) AS min_distance
        FROM (
            SELECT *, count_if(session_start > try_add(reached, {gap_ms:d})) OVER ({window_spec})
                AS pauses
            FROM (
                SELECT *, max(session_end) OVER (
                    {window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
                FROM changes))
        GROUP BY serialnumber, pauses
    """


def group_by_motion_window(
    phones: DataFrame, window_ms: int = WINDOW_MS
) -> GroupedData:
    """Group readings with three finite axes by `user` and `window_start`."""
    start = window_start(col(PHONE.time), window_ms).alias("window_start")
    return phones.filter(has_finite_axes()).groupBy(phones[PHONE.sender], start)


def motion_windows(phones: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Compute the reading count and the mean and maximum magnitude per user and window."""
    return group_by_motion_window(phones, window_ms).agg(
        count("*").alias("readings"),
        avg(magnitude()).alias("mean_magnitude"),
        F.max(magnitude()).alias("max_magnitude"),
    )
