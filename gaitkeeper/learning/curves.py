"""Per-axis piecewise linear curves with knots at quantiles of the readings."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx

from gaitkeeper.feeds import PHONE
from gaitkeeper.learning.formulas import linear_combination_sql, number, clamp_sql

KNOT_QUANTILES = np.linspace(0.005, 0.995, 21).tolist()
# Values are clamped to this magnitude to keep sums of squares finite.
OVERFLOW_GUARD = 1e100
# Pseudo-count that smooths each knot's step rate towards the overall rate.
PRIOR_READINGS = 4


def compute_axis_knots(readings_df: DataFrame) -> dict[str, np.ndarray]:
    """Return the sorted, distinct values at `KNOT_QUANTILES` for each axis."""
    quantiles_df = readings_df.agg(
        *(percentile_approx(axis, KNOT_QUANTILES) for axis in PHONE.channels)
    )
    clamped_quantiles = np.clip(quantiles_df.first(), -OVERFLOW_GUARD, OVERFLOW_GUARD)
    return dict(zip(PHONE.channels, map(np.unique, clamped_quantiles)))


def piecewise_basis_sql(axis: str, knots: np.ndarray) -> list[str]:
    """Build one SQL basis function per segment, rising linearly from 0 to 1 between its knots."""
    return [
        clamp_sql(f"({axis} - {number(low)}) / {number(high - low)}", 0, 1)
        for low, high in pairwise(knots)
    ]


class StepCurve(NamedTuple):
    """Step (`steps`) and non-step (`others`) counts for one axis, binned by nearest knot."""

    axis: str
    knots: np.ndarray
    steps: np.ndarray
    others: np.ndarray

    def formula(self) -> str:
        """Build SQL for the step probability, linearly interpolated between knots."""
        rates = self._shares(self.steps, self.others)
        probability_sql = linear_combination_sql(
            rates[0], np.diff(rates), piecewise_basis_sql(self.axis, self.knots)
        )
        return clamp_sql(probability_sql, 0, 1)

    def likelihood(self) -> float:
        """Return the leave-one-out log-likelihood of the labels."""
        positive_scores, negative_scores = self._left_out()
        return self.steps @ np.log(positive_scores) + self.others @ np.log(
            1 - negative_scores
        )

    def auc(self) -> float:
        """Return the leave-one-out ROC AUC."""
        return self._auc(*self._left_out())

    def straight_auc(self) -> float:
        """Return the ROC AUC of scoring by the axis value or its negation, whichever is higher."""
        return abs(self._auc(self.knots, self.knots) - 0.5) + 0.5

    def _shares(self, positives: np.ndarray, negatives: np.ndarray) -> np.ndarray:
        base_rate = self.steps.sum() / (self.steps + self.others).sum()
        return (positives + PRIOR_READINGS * base_rate) / (
            positives + negatives + PRIOR_READINGS
        )

    def _left_out(self) -> tuple[np.ndarray, np.ndarray]:
        loo_positives, loo_negatives = (
            np.maximum(n - 1, 0) for n in (self.steps, self.others)
        )
        return self._shares(loo_positives, self.others), self._shares(
            self.steps, loo_negatives
        )

    def _auc(self, positive_scores: np.ndarray, negative_scores: np.ndarray) -> float:
        concordance = (1 + np.sign(positive_scores[:, None] - negative_scores)) / 2
        return (
            self.steps
            @ concordance
            @ self.others
            / (self.steps.sum() * self.others.sum())
        )


def fit_step_curves(readings_df: DataFrame) -> dict[str, StepCurve]:
    """Fit one curve per axis to the `target` column, which holds each reading's step rate."""
    knots = compute_axis_knots(readings_df)
    bin_exprs = [
        f"int(rint({' + '.join(['0', *piecewise_basis_sql(a, knots[a])])})) AS {a}"
        for a in knots
    ]
    binned_df = readings_df.selectExpr("target", *bin_exprs).unpivot(
        "target", None, "axis", "knot"
    )
    counts_df = binned_df.groupBy("axis", "knot").agg(
        F.sum("target"), F.sum(1 - col("target"))
    )
    curves = {
        axis: StepCurve(axis, axis_knots, *np.zeros((2, len(axis_knots))))
        for axis, axis_knots in knots.items()
    }
    for axis, knot_index, positives, negatives in counts_df.collect():
        curves[axis].steps[knot_index], curves[axis].others[knot_index] = (
            positives,
            negatives,
        )
    return curves
