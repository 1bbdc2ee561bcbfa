"""Step detector: predicts from one phone reading the probability that the foot is near the device.

The baseline model uses a single axis. It is monotonic in the axis with the best training AUC,
unless a fitted curve has a higher AUC on left-out readings than every raw axis. The full model
combines all three axes, and replaces the baseline only if its AUC on the validation days is higher
by more than one standard error.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from gaitkeeper.feeds import PHONE
from gaitkeeper.functions.motion import has_finite_axes
from gaitkeeper.learning.curves import StepCurve, fit_step_curves
from gaitkeeper.learning.examples import (
    STEP_THRESHOLD,
    TrainingResult,
    compute_detection_metrics,
    compute_roc_aucs,
    aggregate_training_readings,
    get_valid_examples,
)
from gaitkeeper.learning.formulas import Model, fit_classifier, formula_model, number
from gaitkeeper.operators.steps import FAULT_CODES, STEP_DISTANCE
from gaitkeeper.sources.files import require_path_absent

logger = logging.getLogger(__name__)

# Bound each axis with tanh so that outliers cannot dominate the fit. The absolute and squared
# terms capture a swing regardless of the phone's orientation.
_FEATURES = [
    term.format(axis)
    for axis in PHONE.channels
    for term in ("tanh({})", "abs(tanh({}))", "pow(tanh({}), 2)")
]


def train_step_detector(
    training_df: DataFrame, model_path: str, step_distance: int = STEP_DISTANCE
) -> TrainingResult:
    """Fit and save the detector. `label` is true where the distance is below `step_distance`.

    Returns the valid training rows (excluding sensor faults) with their `score`, and the
    held-out AUC, precision and recall. `model_path` must not already exist.
    """
    require_path_absent(training_df.sparkSession, model_path)
    distance = col("distancefromobject")
    examples = get_valid_examples(
        training_df.filter(~distance.isin(*FAULT_CODES))
    ).select(
        *training_df.columns, (distance < step_distance).alias("label"), "held_out"
    )
    model = _select_best_model(
        aggregate_training_readings(examples, col("label"), prior=0.5)
    )
    model.save(model_path)
    scored_df = model.transform(examples)
    metrics = compute_detection_metrics(scored_df.filter("held_out"))
    logger.info("step detector on held-out days: %s", metrics)
    return TrainingResult(scored_df, metrics)


def _select_best_model(readings: DataFrame) -> Model:
    positive_rate = col("target")
    weight = col("copies")
    label_counts = readings.withColumns(
        {"steps": weight * positive_rate, "others": weight * (1 - positive_rate)}
    )
    aucs = compute_roc_aucs(label_counts, {axis: col(axis) for axis in PHONE.channels})
    axis = max(PHONE.channels, key=lambda name: abs(aucs[name] - 0.5))
    sign = 1 if aucs[axis] >= 0.5 else -1

    curves = fit_step_curves(readings)
    best_curve = max(curves.values(), key=StepCurve.likelihood)
    prefer_curve = all(
        best_curve.auc() > curve.straight_auc() for curve in curves.values()
    )

    full_model = _fit(readings.filter(~col("validates")), _FEATURES)
    curve_expr = best_curve.formula()
    models = {"full": full_model, "bent": formula_model("score", curve_expr)}
    scores = {
        "straight": sign * col(axis),
        "bent": expr(curve_expr),
        "full": col("score"),
    }
    validation_df = full_model.transform(label_counts.filter("validates"))
    best_name = _select_by_auc(
        validation_df, scores, holder="bent" if prefer_curve else "straight"
    )
    if best_name in models:
        return models[best_name]
    # atan bounds outliers and is strictly monotonic, so distinct values keep distinct scores.
    q1, median, q3 = np.quantile(curves[axis].knots, [0.25, 0.5, 0.75], method="lower")
    scaled_expr = f"({axis} - {number(median)}) / {number(sign * ((q3 - q1) or 1))}"
    return _fit(readings, [f"atan({scaled_expr})"], rising=True)


def _fit(readings: DataFrame, features: list[str], rising: bool = False) -> Model:
    weighted_labels = "stack(2, 1D, target, 0D, 1 - target) AS (label, weight)"
    return fit_classifier(
        readings.selectExpr(*PHONE.channels, weighted_labels), features, rising
    )


def _select_by_auc(
    label_counts: DataFrame, scores: Mapping[str, Column], holder: str
) -> str:
    """Return the name of the score with the best AUC, falling back to the baseline `holder`.

    The baseline is kept unless the improvement exceeds one standard error. The variance of an AUC
    `a` is at most `a * (1 - a)` divided by the effective sample size of the minority class.
    """
    aucs = compute_roc_aucs(label_counts, scores)
    if not aucs:
        return holder
    effective_sizes = (
        F.sum(name) ** 2 / F.sum(col(name) ** 2) for name in ("steps", "others")
    )
    variance = (
        aucs[holder]
        * (1 - aucs[holder])
        / min(label_counts.agg(*effective_sizes).first())
    )
    best_name = max(scores, key=aucs.get)
    return best_name if (aucs[best_name] - aucs[holder]) ** 2 > variance else holder


def detect_steps(model: Model, phones: DataFrame) -> DataFrame:
    """Add `score` and `is_step` to the readings. Both are null unless all three axes are finite."""
    scored_df = model.transform(phones).withColumn(
        "score", when(has_finite_axes(), col("score"))
    )
    return scored_df.withColumn("is_step", col("score") >= STEP_THRESHOLD)
