"""Anomaly detection for stuck, noisy or miscalibrated sensors.

The baseline is estimated from the fleet itself using medians and interdecile ranges, which are
robust to a minority of faulty sensors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from gaitkeeper.feeds import PHONE, SensorFeed
from gaitkeeper.functions.instants import shift_timestamp
from gaitkeeper.functions.motion import is_finite, magnitude
from gaitkeeper.operators.joins import join_many_to_one
from gaitkeeper.operators.ranks import with_exclusive_prefix_sum
from gaitkeeper.operators.steps import MAX_GAP_MS, STEP_DISTANCE
from gaitkeeper.operators.timelines import with_bounded_window_columns
from gaitkeeper.sources.scratch import materialize

ANOMALY_THRESHOLD = 4.0
# Scores shrink towards zero for small samples, and are halved at this many distinct timestamps.
SHRINKAGE_PRIOR_COUNT = 10
_QUANTILE_ACCURACY = 1_000
# Between its 10th and 90th percentile, a normal distribution spans this many standard deviations.
_NORMAL_INTERDECILE_RANGE = 2.563


@dataclass(frozen=True)
class FaultIndicator:
    """The `fault` that a metric indicates, and a floor for its fleet-wide standard deviation.

    The floor is needed because a healthy fleet can have zero variance, e.g. if no sensor is stuck.
    """

    fault: str
    least_spread: float
    either_way: bool = False


# Ordered by priority: the level of a stuck or noisy sensor is no evidence of miscalibration.
FAULT_INDICATORS = {
    "stuck_share": FaultIndicator("stuck", 0.03),
    "spike_share": FaultIndicator("noisy", 0.015),
    "jitter": FaultIndicator("noisy", 0.02),
    "level": FaultIndicator("miscalibrated", 0.02, either_way=True),
}


def rank_faulty(
    readings: DataFrame, sensor: SensorFeed, fleet: DataFrame | None = None
) -> DataFrame:
    """Return one row per `sender` with its metrics, anomaly `score` and `rank` (1 is the worst).

    The score is the largest robust z-score of any metric against the fleet median, shrunk for
    small samples. `fault` is null if no metric reaches the threshold. `jitter` and `level` are
    relative to the fleet's median reading. The baseline defaults to `readings`; if many of those
    senders are faulty, reference readings must be passed as `fleet`.
    """
    baseline_df = _extract_signal(readings if fleet is None else fleet, sensor)
    value = col("value")
    deciles = baseline_df.filter(is_finite(value)).agg(_deciles(value)).first()[0] or (
        0,
        0,
        0,
    )
    metrics_df = materialize(
        _compute_sender_metrics(_extract_signal(readings, sensor), sensor, deciles)
    )
    baseline_metrics_df = (
        metrics_df
        if fleet is None
        else _compute_sender_metrics(baseline_df, sensor, deciles)
    )
    metric_deciles = baseline_metrics_df.select(
        [_deciles(col(name)).alias(name) for name in FAULT_INDICATORS]
    ).first()

    shrinkage_factor = col("instants") / (col("instants") + SHRINKAGE_PRIOR_COUNT)
    scores, fault_labels = [], []
    for name, indicator in FAULT_INDICATORS.items():
        p10, median, p90 = metric_deciles[name] or (0.0, 0.0, 0.0)
        z_score = (col(name) - median) / max(
            (p90 - p10) / _NORMAL_INTERDECILE_RANGE, indicator.least_spread
        )
        scores.append(
            shrinkage_factor * (F.abs(z_score) if indicator.either_way else z_score)
        )
        fault_labels.append(when(scores[-1] >= ANOMALY_THRESHOLD, indicator.fault))

    max_score = greatest(*scores, lit(0.0))
    scored_df = metrics_df.withColumns(
        {"score": max_score, "fault": coalesce(*fault_labels)}
    )
    return _with_rank(scored_df).select(
        "sender", "rank", "score", "fault", "instants", *FAULT_INDICATORS
    )


def _deciles(value: Column) -> Column:
    return percentile_approx(value, [0.1, 0.5, 0.9], _QUANTILE_ACCURACY)


def _extract_signal(readings: DataFrame, sensor: SensorFeed) -> DataFrame:
    value = magnitude() if sensor is PHONE else col("distancefromobject").cast("double")
    signal_df = readings.select(*sensor.keys, value).toDF("sender", "time", "value")
    return signal_df.dropna(subset=["sender", "time"])


def _compute_sender_metrics(
    signal_df: DataFrame, sensor: SensorFeed, deciles: Sequence[float]
) -> DataFrame:
    """Compute each sender's repeated-value rate, spike rate, jitter and resting level."""
    time, value = col("time"), col("value")
    p10, median, p90 = deciles
    margin = max(3 * (p90 - p10), abs(median))
    in_range = value.isNotNull() & value.between(max(p10 - margin, 0.0), p90 + margin)
    # The foot is usually away from the device, and only that resting distance reflects calibration.
    at_rest = in_range if sensor is PHONE else in_range & (value >= STEP_DISTANCE)

    def build_lag_columns(window_spec: WindowSpec) -> dict[str, Column]:
        in_burst = lag(time).over(window_spec) >= shift_timestamp(time, -MAX_GAP_MS)
        valid_value = when(in_range, value)
        return {
            "repeats": when(in_burst, value == lag(value).over(window_spec)),
            "jump": when(
                in_burst, F.abs(valid_value - lag(valid_value).over(window_spec))
            ),
        }

    deduplicated_df = signal_df.groupBy("sender", "time").agg(
        F.max(value).alias("value")
    )
    return (
        with_bounded_window_columns(
            deduplicated_df, "sender", "time", MAX_GAP_MS, build_lag_columns
        )
        .groupBy("sender")
        .agg(
            count("*").alias("instants"),
            avg(col("repeats").cast("double")).alias("stuck_share"),
            avg((~in_range).cast("double")).alias("spike_share"),
            try_divide(avg("jump"), lit(median)).alias("jitter"),
            try_divide(avg(when(at_rest, value)), lit(median)).alias("level"),
        )
    )


def _with_rank(scored_df: DataFrame) -> DataFrame:
    keyed_df = scored_df.withColumn("order", -col("score"))
    prefix_counts_df = with_exclusive_prefix_sum(
        keyed_df.groupBy("order").count(), "order", "count"
    )
    return join_many_to_one(
        keyed_df,
        prefix_counts_df.select("order", (col("before") + 1).alias("rank")),
        "order",
    )
