"""Detect the start and end of each step from phone motion alone, for exercise without a device.

Features include the two readings before and after each reading, which capture the swing of a step
better than a single reading. Labels come only from the user's own device, never another user's.
"""

from __future__ import annotations

import logging
from itertools import product

from pyspark.sql import Column, DataFrame, GroupedData, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    tanh,
    when,
)

from gaitkeeper.feeds import DEVICE, PHONE, Landing
from gaitkeeper.functions.instants import shift_timestamp
from gaitkeeper.functions.motion import has_finite_axes
from gaitkeeper.learning.examples import (
    STEP_THRESHOLD,
    TrainingResult,
    compute_detection_metrics,
    is_held_out,
)
from gaitkeeper.learning.formulas import Model, fit_classifier
from gaitkeeper.operators.alignment import same_owner_pairs
from gaitkeeper.operators.frames import union_all
from gaitkeeper.operators.gates import filter_by_consent
from gaitkeeper.operators.steps import FAULT_CODES, STEP_DISTANCE
from gaitkeeper.operators.timelines import (
    with_running_aggregates,
    with_bounded_window_columns,
)
from gaitkeeper.sources.files import require_path_absent
from gaitkeeper.sources.scratch import materialize

logger = logging.getLogger(__name__)

STEP_EVENTS = "step_events"
CONTEXT_MS = 600
_NEIGHBOUR_OFFSETS = {"before2": -2, "before1": -1, "after1": 1, "after2": 2}
_FEATURES = [
    *PHONE.channels,
    *map("_".join, product(PHONE.channels, _NEIGHBOUR_OFFSETS)),
]


def train_step_events(
    landing: Landing, model_path: str, step_distance: int = STEP_DISTANCE
) -> TrainingResult:
    """Fit and save the model, then detect step events in all consented phone readings.

    Returns the events of `detect_step_events` plus `confirmed`: whether the user's device recorded
    a step during the event, or null if it was not recording. Metrics are computed on held-out days,
    both per reading and per step (`event_precision` and `event_recall`).
    """
    require_path_absent(landing.phones.sparkSession, model_path)
    distance = col("distancefromobject")
    labels_df = (
        same_owner_pairs(landing)
        .filter((distance >= 0) & ~distance.isin(*FAULT_CODES))
        .select(PHONE.sender, DEVICE.time, distance < step_distance)
        .toDF(*PHONE.keys, "label")
    )
    consented_df = filter_by_consent(landing.phones, landing.customers, PHONE)
    features_df = materialize(_build_context_features(consented_df, labels_df))

    has_label = col("label").isNotNull()
    in_holdout = is_held_out(col(PHONE.time))
    training_df = features_df.filter(has_label & ~in_holdout).select(
        *_FEATURES, col("label").cast("double")
    )
    model = _fit(training_df)
    model.save(model_path)

    scored_df = model.transform(features_df).select(
        *PHONE.keys, "previous", "label", "score"
    )
    events = materialize(
        _extract_events(scored_df, bool_or("label").alias("confirmed"))
    )
    metrics = _compute_metrics(scored_df.filter(has_label & in_holdout), events)
    logger.info("step events on held-out days: %s", metrics)
    return TrainingResult(events, metrics)


def detect_step_events(model: Model, phones: DataFrame) -> DataFrame:
    """Return one row per step: `user`, `step_start`, `step_end`, `readings` and `confidence`."""
    return _extract_events(model.transform(_build_context_features(phones)))


def _build_context_features(phones: DataFrame, *label_dfs: DataFrame) -> DataFrame:
    """Build lag/lead features, the `previous` timestamp and any `label` per user and timestamp."""
    timestamp = col(PHONE.time)
    valid_df = phones.filter(has_finite_axes()).dropna(subset=PHONE.keys)
    tanh_means = [avg(tanh(axis)).cast("float").alias(axis) for axis in PHONE.channels]
    aggregated_df = (
        union_all([valid_df.withColumn("label", lit(None).cast("boolean")), *label_dfs])
        .groupBy(*PHONE.keys)
        .agg(*tanh_means, bool_or("label").alias("label"))
        .dropna(subset=PHONE.channels)
    )

    def build_neighbour_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            f"{name}_{suffix}": lead(name, offset).over(window)
            for suffix, offset in _NEIGHBOUR_OFFSETS.items()
            for name in (PHONE.time, *PHONE.channels)
        }

    def get_neighbour_in_range(name: str, suffix: str) -> Column:
        neighbour_ts = col(f"{PHONE.time}_{suffix}")
        in_range = neighbour_ts.between(
            shift_timestamp(timestamp, -CONTEXT_MS),
            shift_timestamp(timestamp, CONTEXT_MS),
        )
        return when(in_range, col(f"{name}_{suffix}"))

    # At the edge of a burst, fill missing neighbours with the current reading.
    context_cols = [
        coalesce(get_neighbour_in_range(axis, suffix), axis).alias(f"{axis}_{suffix}")
        for suffix, axis in product(_NEIGHBOUR_OFFSETS, PHONE.channels)
    ]
    return with_bounded_window_columns(
        aggregated_df, *PHONE.keys, CONTEXT_MS, build_neighbour_columns
    ).select(
        *aggregated_df.columns,
        *context_cols,
        get_neighbour_in_range(PHONE.time, "before1").alias("previous"),
    )


def _fit(training_df: DataFrame) -> Model:
    # Add one neutral pseudo-count per label so that fitting works even without paired readings.
    prior_df = training_df.sparkSession.range(2, numPartitions=1).select(
        *(lit(0.0).alias(name) for name in _FEATURES),
        col("id").cast("double").alias("label"),
    )
    return fit_classifier(
        training_df.unionByName(prior_df).withColumn("weight", lit(1.0)), _FEATURES
    )


def _extract_events(scored_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    return _group_consecutive_runs(
        scored_df.filter(col("score") >= STEP_THRESHOLD)
    ).agg(
        F.max(PHONE.time).alias("step_end"),
        count("*").alias("readings"),
        F.max("score").alias("confidence"),
        *extra_aggs,
    )


def _group_consecutive_runs(readings: DataFrame) -> GroupedData:
    """Group consecutive readings into runs (gaps and islands), keyed by `user` and `step_start`."""

    def mark_run_starts(window: WindowSpec) -> dict[str, Column]:
        is_consecutive = lag(PHONE.time).over(window) == col("previous")
        return {"step_start": when(is_consecutive, None).otherwise(col(PHONE.time))}

    marked_df = with_bounded_window_columns(
        readings, *PHONE.keys, CONTEXT_MS, mark_run_starts
    )
    return with_running_aggregates(
        marked_df, *PHONE.keys, ["step_start"], F.max
    ).groupBy(PHONE.sender, "step_start")


def _compute_metrics(
    held_out_df: DataFrame, events: DataFrame
) -> dict[str, float | None]:
    true_steps = _group_consecutive_runs(held_out_df.filter("label")).agg(
        F.max("score").alias("best")
    )
    predicted_steps = events.filter(is_held_out(col("step_start")))
    return {
        **compute_detection_metrics(held_out_df),
        "event_precision": _fraction_matching(predicted_steps, col("confirmed")),
        "event_recall": _fraction_matching(true_steps, col("best") >= STEP_THRESHOLD),
    }


def _fraction_matching(df: DataFrame, condition: Column) -> float | None:
    return df.agg(avg(condition.cast("double"))).first()[0]
