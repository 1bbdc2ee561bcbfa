"""Regression model that predicts the device's distance measurement from one phone reading.

Two candidates are compared. The baseline is a least-squares linear fit to the training rows, but
distance drops sharply as the foot lifts and sensor spikes skew a linear fit. The alternative is an
additive model with one piecewise linear curve per axis and knots at quantiles of the readings. It
is selected only if it performs significantly better on the validation days.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, sqrt

from gaitkeeper.feeds import PHONE
from gaitkeeper.learning.curves import (
    OVERFLOW_GUARD,
    compute_axis_knots,
    piecewise_basis_sql,
)
from gaitkeeper.learning.examples import (
    TrainingResult,
    aggregate_training_readings,
    get_valid_examples,
)
from gaitkeeper.learning.formulas import (
    Model,
    formula_model,
    linear_combination_sql,
    clamp_sql,
)
from gaitkeeper.operators.steps import FAULT_CODES, REST_DISTANCE
from gaitkeeper.sources.files import require_path_absent

logger = logging.getLogger(__name__)

# Prior scale of each segment's deviation from the linear fit.
CURVATURE_PRIOR_SCALE = 20.0
STANDARD_ERRORS = 2
_MIN_PENALTY = 1e-9


def train_distance_model(training_df: DataFrame, model_path: str) -> TrainingResult:
    """Fit a model that adds a `predicted` distance column and save it to a new path.

    Returns the valid training rows with their predictions, and the holdout `rmse`.
    """
    require_path_absent(training_df.sparkSession, model_path)
    examples_df = get_valid_examples(training_df)
    distance = col("distancefromobject").cast("double")
    model = _select_best_model(
        aggregate_training_readings(examples_df, distance, prior=REST_DISTANCE)
    )
    model.save(model_path)
    predictions_df = model.transform(examples_df)
    rmse = sqrt(avg(F.pow(col("predicted") - distance, 2))).alias("rmse")
    metrics = predictions_df.filter("held_out").agg(rmse).first().asDict()
    logger.info("distance model on held-out days: %s", metrics)
    return TrainingResult(predictions_df, metrics)


def _select_best_model(readings_df: DataFrame) -> Model:
    # Clamp predictions so that a spike cannot produce a distance outside the device's range.
    max_distance = max(*FAULT_CODES, 2 * readings_df.agg(F.max("target")).first()[0])
    linear_sql, piecewise_sql = (
        clamp_sql(formula, 0, max_distance)
        for formula in (
            _fit_linear(readings_df),
            _fit_piecewise_linear(readings_df.filter(~col("validates"))),
        )
    )
    gain_sql = f"copies * (pow({linear_sql} - target, 2) - pow({piecewise_sql} - target, 2)) AS gain"
    is_significant = f"sum(gain) > {STANDARD_ERRORS} * sqrt(sum(gain * gain))"
    use_piecewise = (
        readings_df.filter("validates")
        .selectExpr(gain_sql)
        .selectExpr(is_significant)
        .first()[0]
    )
    return formula_model("predicted", piecewise_sql if use_piecewise else linear_sql)


def _fit_linear(readings_df: DataFrame) -> str:
    clamped_axes = [
        clamp_sql(axis, -OVERFLOW_GUARD, OVERFLOW_GUARD) for axis in PHONE.channels
    ]
    model = _fit_regression(readings_df, clamped_axes, _MIN_PENALTY, weightCol="copies")
    return linear_combination_sql(model.intercept, model.coefficients, clamped_axes)


def _fit_piecewise_linear(readings_df: DataFrame) -> str:
    """Fit a linear model, then a ridge regression of its residuals on the piecewise basis.

    The penalty is in distance units, so segments with few readings stay close to the linear fit.
    The curves are constant beyond the outer knots, where the spikes fall.
    """
    knots = compute_axis_knots(readings_df)
    clamped_axes = [
        clamp_sql(axis, axis_knots[0], axis_knots[-1])
        for axis, axis_knots in knots.items()
    ]
    linear_model = _fit_regression(readings_df, clamped_axes, _MIN_PENALTY)
    linear_sql = linear_combination_sql(
        linear_model.intercept, linear_model.coefficients, clamped_axes
    )
    mse = linear_model.summary.meanSquaredError
    basis_terms = [
        term
        for axis, axis_knots in knots.items()
        for term in piecewise_basis_sql(axis, axis_knots)
    ]
    if not basis_terms:
        return linear_sql
    # Spark divides the penalty by the standard deviation of the label.
    penalty = (
        mse
        / linear_model.summary.numInstances
        / CURVATURE_PRIOR_SCALE**2
        * math.sqrt(mse)
    )
    residuals_df = readings_df.withColumn("target", expr(f"target - ({linear_sql})"))
    ridge_model = _fit_regression(
        residuals_df, basis_terms, max(penalty, _MIN_PENALTY), standardization=False
    )
    return f"{linear_sql} + {linear_combination_sql(ridge_model.intercept, ridge_model.coefficients, basis_terms)}"


def _fit_regression(
    readings_df: DataFrame, terms: Sequence[str], penalty: float, **options: object
) -> LinearRegressionModel:
    regression = LinearRegression(
        labelCol="target", solver="normal", regParam=penalty, **options
    )
    features = array_to_vector(expr(f"array({', '.join(terms)})"))
    return regression.fit(readings_df.withColumn("features", features))
