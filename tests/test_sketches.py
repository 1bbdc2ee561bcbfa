"""Tests that sketches stay within error bounds on inputs large enough to force approximation."""

import pytest
from pyspark.sql.functions import col, expr, when

from gaitkeeper.audits import sketches
from gaitkeeper.feeds import DEVICE
from gaitkeeper.functions.instants import DAY_MS
from tests.support import row_multiset, make_landing


def test_stored_daily_sketches_estimate_rolling_distinct_counts(spark, lakehouse):
    # Day d has 50,000 consecutive sender IDs starting at 10,000 * d, except day 2, which has none.
    day = expr("id div 50000")
    phones = (
        spark.range(250_000)
        .filter(day != 2)
        .select(
            (col("id") % 50_000 + day * 10_000).cast("string").alias("user"),
            (day * DAY_MS).alias("timestamp"),
        )
    )
    table = lakehouse.table(sketches.SENDER_SKETCHES_TABLE)
    table.replace(
        sketches.daily_sender_sketches(make_landing(spark)._replace(phones=phones))
    )
    rows = sketches.active_senders(table.read(), days=3).collect()
    assert all(
        row.readings == 50_000 == pytest.approx(row.senders, rel=0.05) for row in rows
    )
    assert {row.epoch_day: row.senders_3d for row in rows} == pytest.approx(
        {0: 50_000, 1: 60_000, 3: 70_000, 4: 60_000}, rel=0.05
    )


def test_quantile_rank_error_is_within_tolerance(spark):
    n = 400_009
    readings = spark.range(n, numPartitions=16).selectExpr(
        f"id * 7919 % {n} AS distancefromobject"
    )
    rows = sketches.channel_quantiles(readings, DEVICE).collect()
    assert [row.percent for row in rows] == list(sketches.PERCENTILES)
    assert all(
        row.n == n and abs(row.estimate - n * row.percent / 100) <= n / 1000
        for row in rows
    )


def test_finds_heavy_hitters_among_many_rare_keys(spark):
    key = (
        when(col("id") % 100 == 0, "spread thin")
        .when(col("id") >= 197_000, "")
        .when(col("id") % 250 == 1, "too light")
        .otherwise(col("id").cast("string"))
    )
    df = spark.range(200_000, numPartitions=16).select(key.alias("user"))
    assert row_multiset(sketches.heavy_keys(df, "user")) == row_multiset(
        [("spread thin", 2_000, 200_000), ("", 2_970, 200_000)]
    )
