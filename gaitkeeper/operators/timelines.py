"""Skew-resistant time-series window operations that spread each key across tasks.

Time is split into buckets of about 17 minutes. Callers first aggregate to one row per key and
millisecond, so a window partition holds at most about a million rows, even for a hot key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc,
    desc_nulls_first,
    explode,
    lead,
)

from gaitkeeper.functions.instants import bucket, overlapping_buckets
from gaitkeeper.operators.joins import lookup
from gaitkeeper.sources.scratch import materialize

TIME_BUCKET_MS = 2**20
MAX_RANGE_JOIN_ROWS_PER_KEY = 128
# Less skewed keys beyond this limit fall back to the range join, which gives the same result.
MAX_MERGED_KEYS = 1_000

AggregateFn = Callable[[str], Column]


def with_bounded_window_columns(
    df: DataFrame,
    key: str,
    time_col: str,
    max_offset_ms: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window columns computed from rows with the same key at most `max_offset_ms` away.

    Rows near a bucket boundary are replicated into the adjacent bucket. The window passed to
    `build_columns` is ordered by time and may include more distant rows, which it must ignore.
    """
    bucket_ms = max(TIME_BUCKET_MS, 16 * max_offset_ms)
    return (
        df.withColumn(
            "_slice",
            explode(overlapping_buckets(df[time_col], max_offset_ms, bucket_ms)),
        )
        .withColumns(
            dict(build_columns(Window.partitionBy(key, "_slice").orderBy(time_col)))
        )
        .filter(col("_slice") == bucket(col(time_col), bucket_ms))
        .drop("_slice")
    )


def with_running_aggregates(
    df: DataFrame,
    key: str,
    time_col: str,
    value_cols: Sequence[str],
    agg_fn: AggregateFn,
    *,
    inclusive: bool = True,
    backwards: bool = False,
) -> DataFrame:
    """Replace each of `value_cols` with its running sum, minimum or maximum per key over time.

    Each time bucket is aggregated independently, seeded by an extra row holding the aggregate of
    all preceding buckets. Timestamps must be non-null, and unique per key unless `inclusive`.
    """

    def build_running_exprs(
        *partition_by: str, order_by: str, inclusive: bool
    ) -> dict[str, Column]:
        order = desc_nulls_first(order_by) if backwards else asc_nulls_first(order_by)
        window = Window.partitionBy(*partition_by).orderBy(order)
        frame = (
            window if inclusive else window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return {name: agg_fn(name).over(frame) for name in value_cols}

    bucketed = df.withColumn("_slice", bucket(df[time_col], TIME_BUCKET_MS))
    bucket_aggs = bucketed.groupBy(key, "_slice").agg(
        *_build_agg_exprs(value_cols, agg_fn)
    )
    seed_rows = bucket_aggs.withColumns(
        build_running_exprs(key, order_by="_slice", inclusive=False)
    )
    return (
        bucketed.unionByName(
            seed_rows.dropna(how="all", subset=value_cols), allowMissingColumns=True
        )
        .withColumns(
            build_running_exprs(key, "_slice", order_by=time_col, inclusive=inclusive)
        )
        .filter(col(time_col).isNotNull())
        .drop("_slice")
    )


def as_of_join(
    left: DataFrame, right: DataFrame, key: str, time_col: str, agg_fn: AggregateFn
) -> DataFrame:
    """Join each left row to the aggregate of its key's right rows at or before its timestamp.

    `right` must have one row per `key` and `time_col` and no nulls; its other columns are
    aggregated. Unmatched left rows get nulls. Keys with few right rows use a range join, which
    avoids sorting the left side. The rare hot keys use a union and running aggregate instead, so
    the cost never grows with the product of the two sides.
    """
    value_cols = [name for name in right.columns if name not in (key, time_col)]
    hot_key_counts = (
        right.groupBy(key).count().filter(col("count") > MAX_RANGE_JOIN_ROWS_PER_KEY)
    )
    hot_keys = [
        row[key] for row in hot_key_counts.orderBy(desc("count")).take(MAX_MERGED_KEYS)
    ]
    if not hot_keys:
        return _as_of_range_join(left, right, key, time_col, value_cols, agg_fn)

    is_hot_key = col(key).isin(hot_keys)
    is_regular_key = col(key).isNull() | ~is_hot_key
    join_args = (key, time_col, value_cols, agg_fn)
    hot_rows = _as_of_union_join(
        materialize(left.filter(is_hot_key)), right.filter(is_hot_key), *join_args
    )
    return _as_of_range_join(
        left.filter(is_regular_key), right.filter(is_regular_key), *join_args
    ).unionByName(hot_rows)


def _build_agg_exprs(value_cols: Sequence[str], agg_fn: AggregateFn) -> list[Column]:
    return [agg_fn(name).alias(name) for name in value_cols]


def _as_of_range_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time_col: str,
    value_cols: Sequence[str],
    agg_fn: AggregateFn,
) -> DataFrame:
    window = Window.partitionBy(key).orderBy(time_col)
    intervals = right.select(
        key,
        col(time_col).alias("_from"),
        lead(time_col).over(window).alias("_to"),
        *(agg_fn(name).over(window).alias(name) for name in value_cols),
    )
    timestamp = col(time_col)
    in_interval = (timestamp >= col("_from")) & (
        col("_to").isNull() | (timestamp < col("_to"))
    )
    return lookup(left, intervals, key, "left", when=in_interval).drop("_from", "_to")


def _as_of_union_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time_col: str,
    value_cols: Sequence[str],
    agg_fn: AggregateFn,
) -> DataFrame:
    timeline = (
        left.select(key, time_col)
        .dropna()
        .unionByName(right, allowMissingColumns=True)
        .groupBy(key, time_col)
        .agg(*_build_agg_exprs(value_cols, agg_fn))
    )
    joined = left.join(
        with_running_aggregates(timeline, key, time_col, value_cols, agg_fn),
        [key, time_col],
    )
    return joined.unionByName(
        left.filter(left[time_col].isNull()), allowMissingColumns=True
    )
