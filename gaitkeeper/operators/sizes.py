"""Estimate and measure DataFrame sizes to check that a broadcast is safe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length

# Approximate ratio of in-memory size to compressed file size. The session's broadcast threshold
# is meant for optimizer estimates, which are based on compressed file sizes.
MEMORY_PER_FILE_BYTE = 8
_BYTES_PER_FIELD = 16


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate. Runs no job, but is inflated after a filter or join."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def measure_size_bytes(rows: DataFrame) -> int:
    """Measure the in-memory size of rows with numeric and string columns. Triggers a Spark job."""
    length_exprs = [
        F.sum(octet_length(rows[name]))
        for name, dtype in rows.dtypes
        if dtype == "string"
    ]
    row_count, *string_bytes = rows.agg(count("*"), *length_exprs).first()
    return row_count * len(rows.columns) * _BYTES_PER_FIELD + sum(
        filter(None, string_bytes)
    )


def estimate_fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast threshold."""
    return estimated_bytes(rows) <= _get_broadcast_threshold(rows.sparkSession)


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether `rows` can be broadcast, checking its estimated size, then its measured size."""
    max_bytes = _get_broadcast_threshold(rows.sparkSession) * MEMORY_PER_FILE_BYTE
    return estimate_fits_broadcast(rows) or (
        max_bytes > 0 and measure_size_bytes(rows) <= max_bytes
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
