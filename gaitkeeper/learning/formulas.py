"""Linear models fitted with Spark ML and exported as a single SQL expression.

A Spark ML model builds a vector and calls a UDF for every row it scores. A SQL expression runs in
the scan's generated code, which is several times faster in both batch and streaming jobs. It is
saved as a plain `SQLTransformer`, so any Spark application can load it without this package.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from gaitkeeper.sources.scratch import cached

Model = SQLTransformer

_MIN_SLOPE = 1e-3


def number(value: float) -> str:
    """Format a value as a SQL double without losing precision."""
    return f"double('{float(value)!r}')"


def clamp_sql(value_sql: str, low: float, high: float) -> str:
    """Build SQL that clamps an expression to the range [`low`, `high`]."""
    return f"least(greatest({value_sql}, {number(low)}), {number(high)})"


def linear_combination_sql(
    intercept: float, weights: Iterable[float], terms: Iterable[str]
) -> str:
    """Build SQL for the intercept plus a weighted sum of terms."""
    products = [f"{number(weight)} * ({term})" for weight, term in zip(weights, terms)]
    return " + ".join([number(intercept), *products])


def formula_model(output_col: str, formula: str) -> Model:
    """Create a model whose `transform` adds the formula's result as `output_col`."""
    return Model(statement=f"SELECT *, {formula} AS {output_col} FROM __THIS__")


def fit_classifier(
    examples_df: DataFrame, features: Sequence[str], increasing: bool = False
) -> Model:
    """Fit a logistic regression of `label` on SQL feature expressions, weighted by `weight`.

    The model adds the predicted probability as `score`. If `increasing`, all coefficients are
    constrained to be positive.
    """
    vector = array_to_vector(
        array(*(expr(feature).cast("double") for feature in features))
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=1e-3, maxIter=30, tol=1e-4
    )
    if increasing:
        lower_bounds = Matrices.dense(1, len(features), [_MIN_SLOPE] * len(features))
        regression.setLowerBoundsOnCoefficients(lower_bounds)
    # Cache the input, since fitting would otherwise run its plan three times, including shuffles.
    with cached(examples_df):
        model = regression.fit(
            examples_df.select(vector.alias("features"), "label", "weight")
        )
    log_odds = linear_combination_sql(model.intercept, model.coefficients, features)
    return formula_model("score", f"1 / (1 + exp(-({log_odds})))")
