"""Column expressions for phone acceleration, measured in g along the x, y and z axes."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hypot


def is_finite(value: Column) -> Column:
    """Check that a value is not null, NaN or infinite. Spark orders NaN above infinity."""
    return value.isNotNull() & (F.abs(value) < math.inf)


def has_finite_axes() -> Column:
    """Check that x, y and z are all finite."""
    return is_finite(col("x")) & is_finite(col("y")) & is_finite(col("z"))


def magnitude() -> Column:
    """Return the Euclidean norm of the acceleration, about 1 g at rest in any orientation."""
    return hypot(hypot("x", "y"), "z")
