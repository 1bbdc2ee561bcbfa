"""Overflow-safe epoch millisecond arithmetic, since a faulty clock may report any bigint."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    sequence,
    try_multiply,
    when,
)

DAY_MS = 86_400_000
MIN_TIMESTAMP = -(2**63)
MAX_TIMESTAMP = 2**63 - 1
# From September 2001 to May 2033.
VALID_TIMESTAMP_RANGE = (1_000_000_000_000, 2_000_000_000_000)


def bucket(timestamp: Column, width_ms: int) -> Column:
    """Return the index of the timestamp's `width_ms` bucket, which is negative before 1970."""
    if width_ms <= 0:
        raise ValueError(f"an interval must be at least 1 ms wide, not {width_ms}")
    truncated_quotient = call_function("div", timestamp, lit(width_ms))
    return truncated_quotient - (timestamp % width_ms < 0).cast("bigint")


def epoch_day(timestamp: Column) -> Column:
    """Return the timestamp's UTC date as days since 1970-01-01."""
    return bucket(timestamp, DAY_MS)


def window_start(timestamp: Column, width_ms: int) -> Column:
    """Round the timestamp down to a multiple of `width_ms`, clamped to the bigint range."""
    start = try_multiply(bucket(timestamp, width_ms), lit(width_ms))
    return coalesce(start, when(timestamp.isNotNull(), MIN_TIMESTAMP))


def shift_timestamp(timestamp: Column, offset_ms: int) -> Column:
    """Add `offset_ms` to the timestamp, clamping the result to the bigint range."""
    bound = MAX_TIMESTAMP if offset_ms > 0 else MIN_TIMESTAMP
    overflows = (
        timestamp > bound - offset_ms
        if offset_ms > 0
        else timestamp < bound - offset_ms
    )
    return when(overflows, bound).otherwise(timestamp + offset_ms)


def overlapping_buckets(timestamp: Column, radius_ms: int, width_ms: int) -> Column:
    """Return an array of the indices of buckets that overlap `timestamp` +/- `radius_ms`."""
    return sequence(
        bucket(shift_timestamp(timestamp, -radius_ms), width_ms),
        bucket(shift_timestamp(timestamp, radius_ms), width_ms),
    )
