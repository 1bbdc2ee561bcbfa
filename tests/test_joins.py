"""Tests that join and timeline operators match plain Spark equivalents and handle data skew."""

import random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    spark_partition_id,
    when,
    zeroifnull,
)

from gaitkeeper.feeds import CONSENT_COLUMN, CUSTOMER, DEVICE, PHONE, Landing
from gaitkeeper.functions import instants
from gaitkeeper.operators import alignment, gates, increments, joins, ranks, timelines
from gaitkeeper.plans.outline import Outline
from gaitkeeper.sources.dataset import read_landing
from tests.support import row_multiset, executed_plan, frame

JOIN_TYPES = ["inner", "left", "semi", "anti"]
READINGS = [(1, 1), (1, 5), (1, 5), (2, None), (3, 1), (None, 9)]
CONSENTS = [(1, 0), (1, 5), (2, 0), (None, 0)]


def make_skewed_df(spark, num_rows, hot_key=0):
    """Build a 16-partition DataFrame of `id` and `key` with the hot key on a third of the rows."""
    key = when(col("id") % 3 == 0, lit(hot_key).cast("bigint")).otherwise(col("id"))
    return spark.range(num_rows, numPartitions=16).withColumn("key", key)


def largest_partition_share(df):
    # Hash every column to prevent column pruning, since Spark detects skew by shuffle bytes.
    partition_stats = df.groupBy(spark_partition_id()).agg(
        count("*"), F.max(F.hash(*df.columns))
    )
    sizes = [row[1] for row in partition_stats.collect()]
    return max(sizes) / sum(sizes)


def fingerprint(df):
    return df.agg(count("*"), F.sum(F.hash(*sorted(df.columns)))).first()


@pytest.fixture(scope="module")
def wide_spark(spark):
    """Return a session with AQE and auto-broadcast disabled, so partition sizes expose skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_lookup_matches_plain_join(either_spark, how):
    df = frame(either_spark, "key int, t int", READINGS)
    lookup_df = frame(either_spark, "key int, since int", CONSENTS)
    condition = col("t") >= col("since")
    expected = df.join(lookup_df, [df.key == lookup_df.key, condition], how).drop(
        lookup_df.key
    )
    assert row_multiset(
        joins.lookup(df, lookup_df, "key", how, when=condition)
    ) == row_multiset(expected)


def test_lookup_broadcasts_only_tables_with_small_estimated_or_measured_size(spark):
    def is_broadcast(df, lookup_df):
        joined = joins.lookup(df, lookup_df, "key", "left")
        return "_salt" not in joined._jdf.queryExecution().executedPlan().toString()

    skewed_df = make_skewed_df(spark, 10**8)
    large_df = spark.range(10**7).toDF("key")
    assert is_broadcast(skewed_df, spark.range(10).toDF("key"))
    assert is_broadcast(skewed_df, large_df.filter("key % 1000 = 0"))
    assert not is_broadcast(skewed_df, large_df)
    plan = (
        joins.lookup(skewed_df, large_df, "key")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Broadcast" not in plan


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_small_batch_lookup_does_not_shuffle_large_table(spark, how):
    batch_df = frame(spark, "key bigint", [(1,), (1,), (-1,), (None,)])
    large_df = spark.range(10**7)
    joined = joins.lookup(batch_df, large_df.toDF("key"), "key", how)
    assert row_multiset(joined) == row_multiset(
        batch_df.join(spark.range(2).toDF("key"), "key", how)
    )
    assert "SortMergeJoin" not in executed_plan(joined)


def test_lookup_does_not_resolve_missing_user_column_to_current_user(spark):
    with pytest.raises(AnalysisException):
        joins.lookup(spark.range(1), frame(spark, "user string", []), "user")


def test_lookup_distributes_hot_key_across_partitions(wide_spark):
    joined = joins.lookup(
        make_skewed_df(wide_spark, 30_000), wide_spark.range(30_000).toDF("key"), "key"
    )
    assert largest_partition_share(joined) < 0.12


@pytest.mark.parametrize(
    "join", [joins.lookup, joins.fan_out], ids=lambda join: join.__name__
)
def test_aqe_splits_partitions_still_skewed_after_salting(spark, monkeypatch, join):
    monkeypatch.setattr(joins, "SALTS", 2)
    monkeypatch.setattr(joins, "COPIES_IN_PLACE", 2)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
    )
    lookup_df = session.range(-5, 300_000).selectExpr("if(id < 0, 1, id) AS key")
    assert (
        largest_partition_share(
            join(make_skewed_df(session, 300_000), lookup_df, "key")
        )
        < 0.05
    )


@pytest.mark.parametrize("in_place", [1, 100])
def test_fan_out_matches_plain_join(either_spark, monkeypatch, in_place):
    monkeypatch.setattr(joins, "COPIES_IN_PLACE", in_place)
    monkeypatch.setattr(joins, "COPIES_PER_PIECE", 3)
    df = frame(either_spark, "key int, t int", READINGS)
    lookup_df = frame(
        either_spark, "key int, since int", CONSENTS + [(1, 2)] * 10 + [(None, 1)] * 5
    )
    condition = col("t") >= col("since")
    expected = df.join(lookup_df, "key").filter(condition).drop("since")
    assert row_multiset(joins.fan_out(df, lookup_df, "key", condition)) == row_multiset(
        expected
    )


def test_fan_out_distributes_row_copies_and_scans_input_once(wide_spark, tmp_path):
    wide_spark.range(-50_000, 2).toDF("key").write.json(f"{tmp_path}/rows")
    df = wide_spark.read.json(f"{tmp_path}/rows")
    joined = joins.fan_out(df, make_skewed_df(wide_spark, 90_000).select("key"), "key")
    assert row_multiset(joined.groupBy("key").count()) == row_multiset(
        [(0, 30_000), (1, 1)]
    )
    assert (
        largest_partition_share(joined) < 0.15
        and executed_plan(joined).count("FileScan json") == 1
    )


def test_aqe_does_not_coalesce_fan_out_partitions(spark):
    df = spark.range(100_000, numPartitions=1).selectExpr("if(id < 100, 0, id) AS key")
    assert (
        largest_partition_share(
            joins.fan_out(df, make_skewed_df(spark, 90_000).select("key"), "key")
        )
        < 0.35
    )


@pytest.mark.parametrize(
    ("how", "hot"), [*((how, 0) for how in JOIN_TYPES), ("left", None)]
)
def test_join_many_to_one_distributes_hot_key_across_partitions(
    wide_spark, monkeypatch, how, hot
):
    monkeypatch.setattr(joins, "ROWS_PER_TILE", 1_000)
    df = make_skewed_df(wide_spark, 90_000, hot)
    lookup_df = wide_spark.range(0, 90_000, 2).select(
        col("id").alias("key"), lit(1).alias("v")
    )
    joined = joins.join_many_to_one(df, lookup_df, "key", how)
    assert joined.columns[:2] == df.columns
    assert fingerprint(joined) == fingerprint(df.join(lookup_df, "key", how))
    assert largest_partition_share(joined) < 0.12


def test_tiled_join_distributes_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "PAIRS_PER_TILE", 20_000)
    left = make_skewed_df(spark, 4_500)
    right = make_skewed_df(spark, 3_000).withColumnRenamed("id", "other")
    tiles = joins.plan_skew_tiles(left.select("key"), right.select("key"))
    pairs = joins.tiled_join(left, right, "key", tiles)
    assert fingerprint(pairs) == fingerprint(left.join(right, "key"))
    assert largest_partition_share(pairs) < 0.35


@pytest.mark.parametrize("how", ["stored", "outlined", "incremental"])
def test_training_join_distributes_duplicate_readings_across_partitions(
    spark, monkeypatch, how
):
    monkeypatch.setattr(joins, "PAIRS_PER_TILE", 20_000)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    # 10,000 customers share one serial number. Its only reading joins 100 phone readings by time.
    users = session.range(10_000, numPartitions=1).selectExpr(
        "string(id) AS email", "id"
    )
    customers = users.selectExpr(
        "email", "'A' AS serialnumber", f"0L AS {CONSENT_COLUMN}"
    )
    phones = users.selectExpr("email", "if(id < 100, 7, id)", "double(id)", "0D", "1D")
    landing = Landing(
        frame(session, CUSTOMER, []).unionByName(customers, allowMissingColumns=True),
        phones.toDF(*PHONE.columns),
        frame(session, DEVICE, [(7, "A", 90)]),
    )
    duplicate_readings = users.selectExpr("7L", "'A'", "90").toDF(*DEVICE.columns)
    if how == "stored":
        pairs = alignment.training_rows(duplicate_readings, landing.phones)
    elif how == "outlined":
        pairs = Outline(landing).training_rows()
    else:
        table_increments = (
            increments.Growth(df.limit(0), df)
            for df in (duplicate_readings, landing.phones)
        )
        pairs = increments.build_new_training_rows(*table_increments)
    expected = [(7, "A", 90, float(n), 0.0, 1.0, 10_000) for n in range(100)]
    assert row_multiset(pairs.groupBy(pairs.columns).count()) == row_multiset(expected)
    assert largest_partition_share(pairs) < 0.2


def test_salted_consent_join_allows_timestamp_filter_pushdown(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    customers, phones, _ = read_landing(session, sample_dir)
    plan = executed_plan(
        gates.join_on_consent(phones, customers, PHONE).filter("timestamp > 12345")
    )
    assert "_salt" in plan and "GreaterThan(timestamp,12345)" in plan


def test_salting_replicates_lookup_rows_only_for_hot_keys(wide_spark):
    df = make_skewed_df(wide_spark, 30_000)
    lookup_df = wide_spark.range(30_000).toDF("key")
    _, replicated = joins._salt_hot_keys(
        df, lookup_df, "key", joins._find_hot_keys(df, "key")
    )
    assert (
        replicated.filter("key = 0").count() == joins.SALTS
        and replicated.count() < 31_000
    )


def test_exclusive_prefix_sum_matches_plain_window(wide_spark):
    df = wide_spark.range(3_000).selectExpr(
        "id % 2 AS side", "hash(id) AS at", "id % 7 AS n"
    )
    window = (
        Window.partitionBy("side")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = df.withColumn("before", zeroifnull(F.sum("n").over(window)))
    assert row_multiset(
        ranks.with_exclusive_prefix_sum(df, "at", "n", by=["side"])
    ) == row_multiset(expected)


def test_uniform_keys_need_no_skew_tiles(spark):
    assert joins.plan_skew_tiles(spark.range(500_000), spark.range(500_000)) is None


def test_repeat_rows_produces_exact_counts_and_balanced_partitions(spark):
    threshold = joins.COPIES_IN_PLACE
    counts = [0, 1, 2, threshold, threshold + 1, 2 * threshold, 200 * threshold + 7]
    df = frame(spark, "n bigint, copies bigint", zip(counts, counts))
    repeated = joins.repeat_rows(df, "copies")
    assert row_multiset(repeated.groupBy("n").count()) == row_multiset(
        zip(counts[1:], counts[1:])
    )
    assert largest_partition_share(repeated) < 0.25


def random_timeline(spark, rows_per_key, seed):
    rng = random.Random(seed)
    boundary_times = [
        bucket * timelines.TIME_BUCKET_MS + offset
        for bucket in range(-3, 5)
        for offset in range(-20, 20)
    ]
    rows = [
        (key, t, rng.randint(1, 9))
        for key, n in enumerate(rows_per_key)
        for t in rng.sample(boundary_times, n)
    ]
    return frame(spark, "key int, t bigint, v bigint", rows), rows


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("backwards", [True, False])
def test_running_aggregates_match_plain_window(spark, inclusive, backwards):
    df, _ = random_timeline(spark, [1, 4, 150], seed=1)
    window = Window.partitionBy("key").orderBy(desc("t") if backwards else "t")
    running_sum = F.sum("v").over(
        window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    actual = timelines.with_running_aggregates(
        df, "key", "t", ["v"], F.sum, inclusive=inclusive, backwards=backwards
    )
    assert row_multiset(actual) == row_multiset(df.withColumn("v", running_sum))


def test_bounded_window_includes_rows_from_adjacent_time_buckets(spark):
    df, _ = random_timeline(spark, [1, 200], seed=2)

    def build_window_columns(window):
        return {"around": F.sum("v").over(window.rangeBetween(-7, 7))}

    expected = df.withColumns(
        build_window_columns(Window.partitionBy("key").orderBy("t"))
    )
    assert row_multiset(
        timelines.with_bounded_window_columns(df, "key", "t", 7, build_window_columns)
    ) == row_multiset(expected)


@pytest.mark.parametrize("most_marks", [5, timelines.MAX_RANGE_JOIN_ROWS_PER_KEY + 1])
def test_as_of_join_matches_brute_force(either_spark, most_marks):
    right_df, right_rows = random_timeline(either_spark, [0, 3, most_marks], seed=3)
    _, left_rows = random_timeline(either_spark, [50, 50, 150], seed=4)
    left_rows = [row[:2] for row in left_rows + left_rows[::7]] + [
        (2, None),
        (1, None),
        (None, 0),
    ]
    expected = [
        (
            key,
            t,
            sum(
                v
                for k, right_t, v in right_rows
                if k == key and t is not None and right_t <= t
            )
            or None,
        )
        for key, t in left_rows
    ]
    left_df = frame(either_spark, "key int, t bigint", left_rows)
    assert row_multiset(
        timelines.as_of_join(left_df, right_df, "key", "t", F.sum)
    ) == row_multiset(expected)


def test_history_is_pruned_to_batch_days(shuffling_spark):
    day = instants.DAY_MS
    times = [
        None,
        instants.MIN_TIMESTAMP,
        instants.MAX_TIMESTAMP,
        *range(-5 * day, 500 * day, day // 2),
    ]
    history = frame(shuffling_spark, "t bigint", zip(times))

    def get_retained_times(batch_times):
        batch_df = frame(shuffling_spark, "u bigint", zip(batch_times))
        return {
            row.t for row in increments.prune_by_days(history, "t", batch_df).collect()
        }

    assert get_retained_times([]) == {None}
    assert get_retained_times([None, -1, instants.MAX_TIMESTAMP]) == {
        None,
        -day,
        -day // 2,
        instants.MAX_TIMESTAMP,
    }
    assert set(times[1::9]) < get_retained_times(times[1::9]) < set(times)


def test_timestamp_arithmetic_clamps_instead_of_overflowing(spark):
    times = [
        instants.MIN_TIMESTAMP,
        -10_001,
        -10_000,
        -1,
        0,
        9_999,
        2**53 + 1,
        instants.MAX_TIMESTAMP,
    ]
    t = col("t")
    df = frame(spark, "t bigint", zip(times)).select(
        instants.bucket(t, 10_000),
        instants.window_start(t, 10_000),
        instants.shift_timestamp(t, -5),
        instants.shift_timestamp(t, 5),
    )

    def clamp(value):
        return min(max(value, instants.MIN_TIMESTAMP), instants.MAX_TIMESTAMP)

    assert df.collect() == [
        (n // 10_000, clamp(n - n % 10_000), clamp(n - 5), clamp(n + 5)) for n in times
    ]
