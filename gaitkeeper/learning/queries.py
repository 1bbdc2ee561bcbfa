"""Model training entry points for a dataset. Models are saved in the shared scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaitkeeper.feeds import PHONE, SensorFeed
from gaitkeeper.learning.clusters import CLUSTER_CENTRES, cluster_motion
from gaitkeeper.learning.distance import train_distance_model
from gaitkeeper.learning.faults import rank_faulty
from gaitkeeper.learning.step_detector import train_step_detector
from gaitkeeper.learning.step_events import train_step_events
from gaitkeeper.operators.frames import report_per_sensor
from gaitkeeper.operators.gates import filter_by_consent, consented_readings
from gaitkeeper.plans.outline import Outline
from gaitkeeper.sources.dataset import read_landing, read_service_landing
from gaitkeeper.sources.lakehouse import Lakehouse
from gaitkeeper.sources.scratch import materialize, new_scratch_path


def _build_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(Outline(read_landing(spark, data_dir)).training_rows())


def learn_step_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the step detector and return the training rows with their step probability."""
    return train_step_detector(
        _build_training_table(spark, data_dir), new_scratch_path(spark, "model")
    ).rows


def learn_distance_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the distance model on phone motion and return the training rows with predictions."""
    return train_distance_model(
        _build_training_table(spark, data_dir), new_scratch_path(spark, "model")
    ).rows


def learn_motion_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ten-second windows of consented phone motion into four clusters."""
    customers, phones, _ = read_landing(spark, data_dir)
    centres_table = Lakehouse.scratch(spark, "parquet").table(CLUSTER_CENTRES)
    return cluster_motion(filter_by_consent(phones, customers, PHONE), centres_table)


def learn_step_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the start and end of each step in consented phone motion, with or without a device."""
    return train_step_events(
        read_landing(spark, data_dir), new_scratch_path(spark, "model")
    ).rows


def learn_faulty_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank phones and devices by evidence of faults in their consented readings."""
    return report_per_sensor(
        consented_readings(read_landing(spark, data_dir)), rank_faulty
    )


def rank_serviced_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the phones and devices sent to the service desk, using the fleet as the baseline."""
    fleet_readings = consented_readings(read_landing(spark, data_dir)).sensors()

    def rank_against_fleet(readings: DataFrame, sensor: SensorFeed) -> DataFrame:
        return rank_faulty(readings, sensor, fleet_readings[sensor])

    return report_per_sensor(
        consented_readings(read_service_landing(spark, data_dir)), rank_against_fleet
    )
