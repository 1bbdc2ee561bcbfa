"""Distributed prefix sums that avoid sorting a whole group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, zeroifnull

from gaitkeeper.sources.scratch import materialize


def with_exclusive_prefix_sum(
    df: DataFrame, order_col: str, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add `before`, the sum of `value_col` over the group's preceding rows by `order_col`.

    The grouping columns `by` must have low cardinality, and `order_col` must be unique within each
    group. Rows are range-partitioned, and each partition's running sum is offset by the total of
    the preceding partitions.
    """

    def sum_preceding(partition_by: Sequence[str], order_by: str) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(order_by)
        return zeroifnull(
            F.sum(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    range_keys = [*by, "_range"]
    partitioned = df.repartitionByRange(*by, order_col).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned)
    totals = partitioned.groupBy(range_keys).agg(F.sum(value_col).alias(value_col))
    offsets = totals.select(*range_keys, sum_preceding(by, "_range").alias("_start"))
    prefix_sum = (col("_start") + sum_preceding(range_keys, order_col)).alias("before")
    return partitioned.join(broadcast(offsets), range_keys).select(
        *df.columns, prefix_sum
    )
