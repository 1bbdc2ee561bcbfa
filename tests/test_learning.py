"""Tests for the models, using synthetic signals with known ground truth."""

import math
import random
from itertools import product

import numpy as np
import pytest

from gaitkeeper.feeds import DEVICE, PHONE
from gaitkeeper.functions.instants import DAY_MS
from gaitkeeper.learning import clusters, distance, faults, step_detector, step_events
from gaitkeeper.learning.examples import (
    compute_detection_metrics,
    aggregate_training_readings,
    get_valid_examples,
)
from gaitkeeper.learning.formulas import Model
from gaitkeeper.operators.joins import repeat_rows
from tests.support import row_multiset, customer, frame, make_landing

TRAINING_SCHEMA = (
    "sensorreadingtime bigint, serialnumber string, distancefromobject int, "
    "x double, y double, z double"
)


def walk(rng, start, num_readings, noise=1.0):
    """Yield (time, distance, x, y, z) rows 200 ms apart; indices 3 and 4 of every six are a step."""
    for n in range(num_readings):
        is_step = n % 6 in (3, 4)
        x, y, z = (
            rng.gauss(mean, 0.04 * noise) for mean in (0, 0, -0.6 if is_step else -1)
        )
        yield start + 200 * n, max(
            int(rng.gauss(90 if is_step else 240, 8 * noise)), 0
        ), x, y, z


def make_training_table(spark, held_out_distance=None):
    rng = random.Random(0)
    rows = [
        (
            time,
            "A",
            held_out_distance if held_out_distance and day % 5 == 0 else measured,
            *motion,
        )
        for day in range(10)
        for time, measured, *motion in walk(rng, day * DAY_MS, 60)
    ]
    return frame(
        spark,
        TRAINING_SCHEMA,
        [*rows, (DAY_MS, "A", -1, 0.0, 0.0, 0.0), (1, "A", 9, math.nan)],
    )


def test_detection_metrics_match_their_definitions(spark):
    rng = random.Random(0)
    rows = [(rng.randint(0, 8) / 8, int(rng.random() < 0.4)) for _ in range(200)]
    positives, negatives = (
        [score for score, label in rows if label == target] for target in (1, 0)
    )
    concordance = [(a > b) + (a == b) / 2 for a, b in product(positives, negatives)]
    predicted_positives = [label for score, label in rows if score >= 0.5]
    scored = frame(spark, "score double, label int", rows).selectExpr(
        "score", "label = 1 AS label"
    )
    assert compute_detection_metrics(scored) == pytest.approx(
        {
            "auc": sum(concordance) / len(concordance),
            "precision": sum(predicted_positives) / len(predicted_positives),
            "recall": sum(predicted_positives) / len(positives),
        }
    )


def test_step_detector_generalizes_to_held_out_days(spark, tmp_path):
    trained = step_detector.train_step_detector(
        make_training_table(spark), f"{tmp_path}/m", 170
    )
    assert min(trained.quality.values()) > 0.98
    assert trained.rows.where("label = (distancefromobject < 170)").count() == 600


def make_ten_day_table(spark, make_reading):
    """Build a training table of 600 rows per day; `make_reading(n)` returns (distance, x, y, z)."""
    rows = [
        (day * DAY_MS + n, "A", *make_reading(n))
        for day in range(10)
        for n in range(600)
    ]
    return frame(spark, TRAINING_SCHEMA, rows)


def test_step_detector_learns_predictive_axis_from_one_training_day(spark, tmp_path):
    two_days_df = make_training_table(spark).where(f"sensorreadingtime < {2 * DAY_MS}")
    assert (
        step_detector.train_step_detector(two_days_df, f"{tmp_path}/m").quality["auc"]
        == 1
    )


def test_many_rare_readings_do_not_outweigh_frequent_readings(spark, tmp_path):
    rng = random.Random(0)

    def make_reading(n):
        if rng.random() < 0.97:
            return (90, 0.0, 0.0, -0.6) if n % 2 else (240, 0.0, 0.0, -1.0)
        x_offset = rng.randint(1, 40) / 50
        return (90, x_offset, 0.0, -0.8) if n % 2 else (240, -x_offset, 0.0, -0.8)

    trained = step_detector.train_step_detector(
        make_ten_day_table(spark, make_reading), f"{tmp_path}/m"
    )
    assert trained.quality["auc"] > 0.99


def test_step_detector_learns_nonlinear_decision_boundary(spark, tmp_path):
    rng = random.Random(0)

    def make_reading(n):
        x_offset = rng.choice([-0.5, 0.5]) * (n % 2)
        return 90 if n % 2 else 240, rng.gauss(x_offset, 0.05), rng.gauss(0, 0.05), -1.0

    trained = step_detector.train_step_detector(
        make_ten_day_table(spark, make_reading), f"{tmp_path}/m"
    )
    assert trained.quality["auc"] > 0.99


@pytest.mark.parametrize("unit", [1, 9.81])
def test_distance_model_fits_linear_relationship_over_full_range(spark, tmp_path, unit):
    rng = random.Random(0)

    def make_reading(n):
        z = rng.uniform(-2.5, 0.5)
        return round(rng.gauss(200 + 60 * (z + 1), 8)), 0.0, 0.0, z * unit

    trained = distance.train_distance_model(
        make_ten_day_table(spark, make_reading), f"{tmp_path}/m"
    )
    pdf = trained.rows.toPandas()
    train = pdf[~pdf.held_out]
    test = pdf[pdf.held_out]
    baseline = np.polyval(np.polyfit(train.z, train.distancefromobject, 1), test.z)
    assert trained.quality["rmse"] <= 1.01 * np.sqrt(
        np.mean((baseline - test.distancefromobject) ** 2)
    )


def test_distance_model_excludes_held_out_days_from_training(spark, tmp_path):
    clean = distance.train_distance_model(make_training_table(spark), f"{tmp_path}/a")
    corrupted = distance.train_distance_model(
        make_training_table(spark, 1023), f"{tmp_path}/b"
    )
    assert clean.quality["rmse"] < 15 and corrupted.quality["rmse"] > 700
    phones = frame(
        spark, PHONE, [("a", 1, 0.0, 0.0, -0.6), ("a", 2, 1e300, -1e300, 0.0)]
    )
    clean_predictions, corrupted_predictions = (
        [row.predicted for row in model.transform(phones).collect()]
        for model in (Model.load(f"{tmp_path}/{name}") for name in "ab")
    )
    assert clean_predictions == pytest.approx(corrupted_predictions)
    assert clean_predictions[0] == pytest.approx(90, abs=10) and math.isfinite(
        clean_predictions[1]
    )


def test_duplicate_training_rows_do_not_affect_aggregates(spark):
    examples = get_valid_examples(make_training_table(spark))
    duplicates = examples.where(f"sensorreadingtime = {DAY_MS}").selectExpr(
        "*", "9999 AS copies"
    )
    expected, actual = (
        aggregate_training_readings(df, df.distancefromobject, 0).selectExpr(
            "count(*)", "avg(target)"
        )
        for df in (examples, examples.union(repeat_rows(duplicates, "copies")))
    )
    assert actual.first() == pytest.approx(expected.first())
    assert expected.first()[0] == 481


def test_distance_model_does_not_overfit_single_outlier(spark, tmp_path):
    outlier_df = frame(spark, TRAINING_SCHEMA, [(DAY_MS, "A", 1023, 1.2, 0.0, -1.0)])
    trained = distance.train_distance_model(
        make_training_table(spark).union(outlier_df), f"{tmp_path}/m"
    )
    assert 200 < trained.rows.where("x = 1.2").first().predicted < 600


@pytest.mark.parametrize(
    "points", [[0.0] * 500 + [1e-9, 2e-9, 5.0], [1.0, 1.0, 2.0], [1, 2, 3, 1e300]]
)
def test_cluster_motion_uses_as_many_clusters_as_possible(spark, lakehouse, points):
    readings = [("a", 10_000 * n, float(x), 0.0, 0.0) for n, x in enumerate(points)]
    centroids = lakehouse.table("centres")
    windows = clusters.cluster_motion(frame(spark, PHONE, readings), centroids)
    assignments = windows.select("abs_x", "cluster").distinct().collect()
    assert sorted(row.cluster for row in assignments) == list(range(len(set(points))))
    assert row_multiset(centroids.read().select("abs_x", "cluster")) == row_multiset(
        assignments
    )


def test_detects_steps_for_user_without_device(spark, tmp_path):
    rng = random.Random(0)
    paired = [row for day in range(10) for row in walk(rng, day * DAY_MS, 60)]
    # This walk crosses a time bucket boundary in the middle of a step.
    start = 2**20 - 700
    phone_only = [("alone", time, *motion) for time, _, *motion in walk(rng, start, 30)]
    landing = make_landing(
        spark,
        [customer("paired", "A", 0), customer("alone", None, 0), customer("private")],
        [("paired", time, *motion) for time, _, *motion in paired]
        + [*phone_only, ("private", 1, 0.0, 0.0, -0.6)],
        [(time, "A", measured) for time, measured, *_ in paired],
    )
    trained = step_events.train_step_events(landing, f"{tmp_path}/m")
    assert min(trained.quality.values()) > 0.95

    expected = row_multiset(
        ("alone", start + 600 + 1200 * n, start + 800 + 1200 * n, 2) for n in range(5)
    )
    columns = ["user", "step_start", "step_end", "readings"]
    assert (
        row_multiset(trained.rows.where("confirmed IS NULL").select(columns))
        == expected
    )
    detected = step_events.detect_step_events(
        Model.load(f"{tmp_path}/m"), frame(spark, PHONE, phone_only)
    )
    assert row_multiset(detected.select(columns)) == expected


@pytest.mark.parametrize("sensor", [PHONE, DEVICE], ids=lambda sensor: sensor.name)
def test_injected_faults_are_ranked_first_and_classified(spark, sensor):
    rng = random.Random(0)
    signals = {f"healthy{n}": list(walk(rng, 0, 60)) for n in range(40)}
    signals["noisy"] = list(walk(rng, 0, 60, noise=12))
    signals["stuck"] = [(time, 238, 0.01, 0.02, -0.87) for time, *_ in walk(rng, 0, 60)]
    signals["miscalibrated"] = [
        (time, measured + 50, x, y, z - 0.3)
        for time, measured, x, y, z in walk(rng, 0, 60)
    ]
    rows = [
        (sender, time, *motion) if sensor is PHONE else (time, sender, measured)
        for sender, signal in signals.items()
        for time, measured, *motion in signal
    ]
    faulty_df = faults.rank_faulty(frame(spark, sensor, rows), sensor).where(
        "fault IS NOT NULL"
    )
    assert row_multiset(
        faulty_df.selectExpr("sender", "fault", "rank <= 3")
    ) == row_multiset(
        (name, name, True) for name in ("noisy", "stuck", "miscalibrated")
    )


def test_extreme_faults_are_ranked_by_severity_against_reference_fleet(spark):
    # The reference sensors share one wide-ranging signal, so large amplitudes are plausible
    # but any deviation from the fleet gets an extreme score.
    reference_rows = [
        (name, 200 * n, 0.0, 0.0, 0.1 + 5 * (n >= 160))
        for name in "xyz"
        for n in range(200)
    ]
    amplitudes = {"bad": 4, "worse": 9}.items()
    noisy_rows = [
        (name, 200 * n, 0.0, 0.0, 0.1 + n % 2 * amplitude)
        for name, amplitude in amplitudes
        for n in range(99)
    ]
    ranked = faults.rank_faulty(
        frame(spark, PHONE, noisy_rows), PHONE, frame(spark, PHONE, reference_rows)
    )
    assert dict(ranked.where("score > 100").select("sender", "rank").collect()) == {
        "worse": 1,
        "bad": 2,
    }
