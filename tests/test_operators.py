"""Tests for consent, alignment and graph operators: brute-force comparisons and query plans."""

import random
from collections import Counter
from itertools import product
from unittest import mock

import pytest
from pyspark.errors import AnalysisException

from gaitkeeper.feeds import CONSENT_COLUMN, DEVICE, PHONE
from gaitkeeper.operators import (
    alignment,
    frames,
    gates,
    graphs,
    joins,
    queries,
    serials,
    steps,
)
from gaitkeeper.operators.timelines import TIME_BUCKET_MS
from tests.datasets import CUSTOMERS, DEVICES, PHONES
from tests.support import row_multiset, customer, executed_plan, frame, make_landing


def test_consent_cutoff_is_inclusive_and_join_keys_match_exactly(either_spark):
    customers, phones, _ = make_landing(
        either_spark, CUSTOMERS + CUSTOMERS[3:4], PHONES
    )

    def collect_sorted_x(df):
        return sorted(row.x for row in df.collect())

    assert collect_sorted_x(gates.join_on_consent(phones, customers, PHONE)) == [
        2,
        3,
        3,
        7,
        7,
    ]
    assert collect_sorted_x(gates.filter_by_consent(phones, customers, PHONE)) == [
        2,
        3,
        3,
        7,
    ]
    assert collect_sorted_x(
        gates.filter_by_consent(phones, customers, PHONE, cutoff=False)
    ) == [1, 2, 3, 3, 4, 6, 7]
    assert collect_sorted_x(
        gates.join_on_consent(
            phones, customers, PHONE, consent="sharewithpublicasofdate"
        )
    ) == [5]


def test_alignment_supports_additional_join_keys(spark):
    _, phones, devices = make_landing(spark, phones=PHONES, devices=DEVICES)
    aligned = alignment.training_rows(
        devices.selectExpr("*", "lower(serialnumber) AS site"),
        phones.selectExpr("*", "left(`user`, 1) AS site"),
        also_on=["site"],
    )
    assert row_multiset(aligned.select("distancefromobject", "x")) == row_multiset(
        [(10, 2), (11, 3), (11, 3), (20, 5), (30, 6), (41, 7)]
    )


def test_routing_does_not_duplicate_readings_for_high_fan_out_keys(spark):
    records = [customer(f"owner{n}", "reused", 0) for n in range(50)]
    records += [customer("shop", f"demo{n}", 0) for n in range(50)]
    customers, phones, devices = make_landing(
        spark, records, [("shop", 1)], [(1, "reused")]
    )
    ownership = alignment.DeviceOwnership(customers)
    assert (
        ownership.route(phones, PHONE).count()
        == ownership.route(devices, DEVICE).count()
        == 1
    )


@pytest.mark.parametrize("seed", range(4))
def test_nearest_pairs_and_clock_offsets_match_brute_force(spark, seed):
    rng, tolerance = random.Random(seed), 4
    links = [
        (rng.choice("abcd"), rng.choice("ABCD"), rng.randint(-20, 20)) for _ in range(9)
    ]
    phones = [(rng.choice("abcd"), rng.randint(-30, 30), float(n)) for n in range(70)]
    devices = [(rng.randint(-30, 30), rng.choice("ABCD"), n % 2) for n in range(150)]
    landing = make_landing(spark, [customer(*link) for link in links], phones, devices)

    expected_pairs, within_tolerance = [], set()
    for device_time, serial, distance in devices:
        candidates = {
            (abs(phone_time - device_time), phone_time - device_time, x)
            for (user, phone_time, x), (email, owned_serial, consent_time) in product(
                phones, links
            )
            if (email, owned_serial) == (user, serial)
            and consent_time <= min(phone_time, device_time)
            and abs(phone_time - device_time) <= tolerance
        }
        within_tolerance |= {
            (serial, -delta_ms, device_time) for _, delta_ms, _ in candidates
        }
        if candidates:
            _, delta_ms, x = min(candidates)
            expected_pairs.append(
                (device_time, serial, distance, x, None, None, delta_ms)
            )
    assert row_multiset(alignment.nearest_pairs(landing, tolerance)) == row_multiset(
        expected_pairs
    )

    expected_offsets = []
    for serial in {pair[0] for pair in within_tolerance}:
        counts = Counter(
            offset
            for pair_serial, offset, _ in within_tolerance
            if pair_serial == serial
        )
        negated_count, _, best_offset = min(
            (-n, abs(offset), offset) for offset, n in counts.items()
        )
        expected_offsets.append((serial, best_offset, -negated_count, counts.total()))
    assert row_multiset(alignment.clock_offsets(landing, tolerance)) == row_multiset(
        expected_offsets
    )


def test_nearest_pairs_applies_consent_cutoff_before_choosing_nearest(spark):
    records = [customer("new", "A", 105), customer("old", "A", 0)]
    landing = make_landing(
        spark, records, [("new", 110, 1.0), ("old", 120, 2.0)], [(100, "A", 7)]
    )
    assert alignment.nearest_pairs(landing).select("x", "offset_ms").collect() == [
        (2.0, 20)
    ]


def test_daily_steps_respects_threshold_and_max_gap_across_time_buckets(spark):
    readings = [
        (TIME_BUCKET_MS - 5, "A", 100),
        (TIME_BUCKET_MS + 5, "A", 99),
        (TIME_BUCKET_MS + 6, "A", -1),
    ]
    devices = frame(spark, DEVICE, readings)
    assert steps.daily_steps(devices, 100, max_gap_ms=10).collect() == [("A", 0, 2, 1)]
    assert steps.daily_steps(devices, 100, max_gap_ms=9).collect() == [("A", 0, 2, 0)]


def test_skew_handling_preserves_shared_timestamp_counts(spark, monkeypatch):
    monkeypatch.setattr(joins, "PROBE_RATE", 1.0)
    monkeypatch.setattr(joins, "PAIRS_PER_TILE", 30)
    rng = random.Random(0)

    def sample_timestamps():
        return set(
            rng.sample(range(4), rng.randint(1, 4)) + rng.sample(range(10, 25), 3)
        )

    users = {f"u{n}": sample_timestamps() for n in range(15)}
    devices = {f"d{n}": sample_timestamps() for n in range(15)}
    landing = make_landing(
        spark,
        [customer(user, None, 0) for user in users],
        [(user, time) for user, times in users.items() for time in times],
        [(time, serial) for serial, times in devices.items() for time in times],
    )
    assert alignment.plan_timestamp_tiles(landing.devices, landing.phones) is not None
    shared_counts = [
        (u, d, len(users[u] & devices[d])) for u, d in product(users, devices)
    ]
    assert row_multiset(serials.shared_instants(landing)) == row_multiset(
        row for row in shared_counts if row[2] >= 3
    )


def test_connected_components_of_chains_stars_and_cycles(spark):
    edges = [(n, n + 1) for n in range(60)] + [(100, n) for n in range(101, 130)]
    edges += [(200, 201), (201, 202), (202, 200), (201, 200), (300, 300)]
    labels = graphs.connected_components(frame(spark, "a int, b int", edges))
    groups = {}
    for node, component in sorted(labels.collect()):
        groups.setdefault(component, []).append(node)
    assert list(groups.values()) == [
        list(range(61)),
        list(range(100, 130)),
        [200, 201, 202],
    ]


@pytest.mark.parametrize("edges_per_task", [7, 10_000])
def test_greedy_matching_equals_sequential_implementation(spark, edges_per_task):
    rng = random.Random(0)
    edges = [
        (a, b, rng.randint(1, 3))
        for a, b in product(range(12), repeat=2)
        if rng.random() < 0.5
    ]
    expected = []
    for edge in sorted(edges, key=lambda edge: (-edge[2], edge)):
        if all(edge[0] != a and edge[1] != b for a, b, _ in expected):
            expected.append(edge)
    edges_df = frame(spark, "a int, b int, w bigint", edges)
    assert row_multiset(
        graphs.greedy_matching(edges_df, "a", "b", "w", edges_per_task)
    ) == row_multiset(expected)


def test_greedy_matching_converges_quickly_on_dense_components_with_tied_weights(spark):
    components = [range(start, start + 20) for start in range(0, 1_000, 20)]
    edges = [edge for nodes in components for edge in product(nodes, nodes, [3])]
    edges_df = frame(spark, "a int, b int, w bigint", edges)
    with mock.patch.object(
        graphs, "_take_in_turn", wraps=graphs._take_in_turn
    ) as pass_spy:
        matched = graphs.greedy_matching(edges_df, "a", "b", "w", edges_per_task=2_000)
    assert (
        row_multiset(matched) == row_multiset((n, n, 3) for n in range(1_000))
        and pass_spy.call_count <= 3
    )


def test_greedy_matching_distributes_small_components_and_defers_large_shrinking_component(
    spark, monkeypatch
):
    components = [range(start, start + 3) for start in range(0, 90, 3)] + [
        range(100, 105)
    ]
    edges = [edge for nodes in components for edge in product(nodes, nodes, [3])]
    original_pass = graphs._take_in_turn
    partitions_by_pass = []

    def record_pass(*args):
        selected_edges = original_pass(*args)
        partitions_by_pass.append(
            dict(selected_edges.selectExpr("a", "spark_partition_id()").collect())
        )
        return selected_edges

    monkeypatch.setattr(graphs, "_take_in_turn", record_pass)
    edges_df = frame(spark, "a int, b int, w bigint", edges)
    matched = graphs.greedy_matching(edges_df, "a", "b", "w", edges_per_task=15)
    assert row_multiset(matched) == row_multiset(
        (n, n, 3) for nodes in components for n in nodes
    )
    assert max(partitions_by_pass[0]) < 100
    graphs.greedy_matching(edges_df, "a", "b", "w")
    assert len(set(partitions_by_pass[-1].values())) > 4


def test_run_sql_binds_table_names_without_changing_session_state(spark):
    spark.range(1).createOrReplaceTempView("readings")
    phones = frame(spark, PHONE, PHONES[:2]).cache()
    query = """
        WITH late AS (SELECT * FROM readings WHERE timestamp > 999) -- braces {stay} as they are
        SELECT user, timestamp FROM late ORDER BY 1;
    """
    assert frames.run_sql(spark, query, {"readings": phones}).collect() == [
        PHONES[1][:2]
    ]
    assert spark.table("readings").columns == ["id"] and phones.storageLevel.useMemory


def test_projections_reject_missing_and_ambiguous_columns(spark):
    with pytest.raises(AnalysisException):
        frames.project(spark.range(1), ["user"])
    with pytest.raises(ValueError, match="differ only in case"):
        frames.lowercase_column_names(spark.range(1).selectExpr("id", "id AS ID"))


def test_training_plan_stays_in_jvm_and_uses_only_equi_joins(either_spark, sample_dir):
    plan = executed_plan(queries.join_time_align(either_spark, sample_dir))
    for slow_operator in (
        "Python",
        "CartesianProduct",
        "NestedLoop",
        "SinglePartition",
    ):
        assert slow_operator not in plan


def test_phone_consent_join_prunes_customer_columns_and_avoids_shuffle(
    spark, sample_dir
):
    plan = executed_plan(queries.join_consent_cutoff(spark, sample_dir))
    assert f"ReadSchema: struct<email:string,{CONSENT_COLUMN}:bigint>" in plan
    assert f"IsNotNull({CONSENT_COLUMN})" in plan and "hashpartitioning" not in plan
