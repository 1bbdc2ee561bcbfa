"""Sketch-based approximate aggregations that avoid shuffling the raw readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from gaitkeeper.feeds import DEVICE, PHONE, Landing, SensorFeed
from gaitkeeper.functions.instants import epoch_day
from gaitkeeper.functions.motion import is_finite
from gaitkeeper.operators.frames import report_per_sensor, project, union_with_label

SENDER_SKETCHES_TABLE = "daily_sender_sketches"
# 2^14 registers give a standard error of 0.8%, using 16 KB per feed and day.
HLL_PRECISION = 14
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4_000
PERCENTILES = (1, 25, 50, 75, 99)
HEAVY_HITTER_THRESHOLD = 0.01


def daily_sender_sketches(landing: Landing) -> DataFrame:
    """Return the exact reading count and a HyperLogLog sketch of senders per feed and day."""

    def build_sketches(readings: DataFrame, sensor: SensorFeed) -> DataFrame:
        sender = readings[sensor.sender]
        timestamp = readings[sensor.time]
        # Hash first, because the sketch ignores empty strings.
        sketch = hll_sketch_agg(xxhash64(sender), HLL_PRECISION)
        return (
            readings.filter(sender.isNotNull() & timestamp.isNotNull())
            .groupBy(epoch_day(timestamp).alias("epoch_day"))
            .agg(count("*").alias("readings"), sketch.alias("sketch"))
        )

    return report_per_sensor(landing, build_sketches)


def active_senders(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct senders per day and per trailing `days`-day window from daily sketches."""
    is_current = col("age") == 0
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy("feed", (col("epoch_day") + col("age")).alias("epoch_day"))
        .agg(
            F.sum(when(is_current, col("readings"))).alias("readings"),
            hll_sketch_estimate(hll_union_agg(when(is_current, col("sketch")))).alias(
                "senders"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias(f"senders_{days}d"),
        )
        .filter(col("readings").isNotNull())
    )


def channel_quantiles(
    readings: DataFrame, sensor: SensorFeed, percents: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return approximate percentiles and the count `n` of each channel's finite values."""

    def summarize(channel: str) -> Column:
        raw_value = readings[channel].cast("double")
        value = when(is_finite(raw_value), raw_value)
        estimates = percentile_approx(
            value, [p / 100 for p in percents], QUANTILE_ACCURACY
        )
        return struct(
            lit(channel).alias("channel"),
            count(value).alias("n"),
            estimates.alias("estimates"),
        )

    percent = get(lit(list(percents)), "position").alias("percent")
    return (
        readings.agg(array(*map(summarize, sensor.channels)).alias("channels"))
        .select(inline("channels"))
        .select("*", posexplode("estimates").alias("position", "estimate"))
        .select("channel", percent, "n", "estimate")
    )


def heavy_keys(
    df: DataFrame, key: str, share: float = HEAVY_HITTER_THRESHOLD
) -> DataFrame:
    """Return row counts for heavy hitters: values in at least `share` of the `n` non-null rows.

    A frequent-items pass yields at most 2 / `share` candidates, with no false negatives.
    A second scan counts only those, so the cost is independent of key cardinality.
    """
    values = project(df, [key]).toDF("key_value").filter(col("key_value").isNotNull())
    candidates = values.freqItems(["key_value"], share / 2).first()[0]
    candidate = when(col("key_value").isin(candidates), col("key_value"))
    counts = values.groupBy(candidate.alias("key_value")).agg(
        count("*").alias("estimated_rows")
    )
    return (
        counts.agg(
            collect_list(struct("*")).alias("keys"), F.sum("estimated_rows").alias("n")
        )
        .select(inline("keys"), "n")
        .filter(
            col("key_value").isNotNull() & (col("estimated_rows") / col("n") >= share)
        )
    )


def heavy_join_keys(
    landing: Landing, share: float = HEAVY_HITTER_THRESHOLD
) -> DataFrame:
    """Find heavy hitters by `table_name`: users in the phone feed, serial numbers in the others."""
    heavy_hitters = {
        name: heavy_keys(
            df, PHONE.sender if name == PHONE.landing else DEVICE.sender, share
        )
        for name, df in landing.tables().items()
    }
    return union_with_label("table_name", heavy_hitters)
