"""Reports on the rows that the consent filters retain, duplicate and drop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from gaitkeeper.feeds import CONSENT_COLUMN, DEVICE, PHONE, Landing
from gaitkeeper.operators.frames import distinct_values, project, total, union_all
from gaitkeeper.operators.gates import with_consent_match_count
from gaitkeeper.operators.joins import join_many_to_one
from gaitkeeper.plans.outline import Outline
from gaitkeeper.sources.scratch import materialize


def reading_outcomes(phones: DataFrame, customers: DataFrame) -> DataFrame:
    """Count landing `readings` and the resulting `trusted_rows` per user and outcome."""
    return _classify_readings(phones, customers).drop("matched")


def cutoff_loss(phones: DataFrame, customers: DataFrame) -> DataFrame:
    """Count trusted phone rows before and after the consent cutoff, and the rows dropped."""
    row_counts = _classify_readings(phones, customers).agg(
        total("matched").alias("matched"), total("trusted_rows").alias("kept")
    )
    return row_counts.withColumn("dropped", col("matched") - col("kept"))


def _classify_readings(phones: DataFrame, customers: DataFrame) -> DataFrame:
    grouped = with_consent_match_count(
        project(phones, PHONE.keys), customers, PHONE
    ).groupBy(
        PHONE.sender,
        col(PHONE.time).isNull().alias("timeless"),
        (col("copies") > 0).alias("admitted"),
    )
    reading_counts = grouped.agg(
        F.count("*").alias("readings"), F.sum("copies").alias("copies")
    )
    consent_counts = customers.groupBy(col("email").alias(PHONE.sender)).agg(
        F.count(CONSENT_COLUMN).alias("consents")
    )
    outcome = (
        when(col(PHONE.sender).isNull(), "no_user")
        .when(col("consents").isNull(), "unknown_user")
        .when(col("consents") == 0, "no_consent")
        .when(col("timeless"), "no_timestamp")
        .when(~col("admitted"), "before_consent")
        .otherwise("kept")
    )
    return (
        reading_counts.join(consent_counts, PHONE.sender, "left")
        .groupBy(PHONE.sender, outcome.alias("outcome"))
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("copies").alias("trusted_rows"),
            total(col("readings") * col("consents")).alias("matched"),
        )
    )


def gate_loss(landing: Landing) -> DataFrame:
    """Count customers, device readings and training rows lost by filtering on curated customers."""
    zones = Outline(landing)
    dropped = materialize(
        zones.dropped_customers.select("serialnumber", CONSENT_COLUMN)
    )
    readings = zones.devices_of(dropped)
    losses = union_all(
        [
            dropped.select(lit(1).alias("lost_customers")),
            readings.select(col("copies").alias("lost_device_readings")),
            zones.paired(readings).select(col("pairs").alias("lost_training_rows")),
        ]
    )
    return losses.agg(*(total(name).alias(name) for name in losses.columns))


def consent_funnel(landing: Landing) -> DataFrame:
    """Count distinct emails and drop-off per stage, from sign-up to trusted device readings."""
    active_devices = distinct_values(landing.devices, DEVICE.sender).withColumn(
        "in_use", lit(True)
    )
    customers = landing.customers.select(
        "email", "serialnumber", CONSENT_COLUMN
    ).dropna(subset=["email"])
    latest_readings = Outline(landing).latest_readings.toDF("email", "latest")
    email_summary = (
        join_many_to_one(customers, active_devices, "serialnumber", "left")
        .groupBy("email")
        .agg(
            F.min(CONSENT_COLUMN).alias("since"),
            bool_or(col("in_use") & col(CONSENT_COLUMN).isNotNull()).alias(
                "has_device"
            ),
        )
        .join(latest_readings.withColumn("sends", lit(True)), "email", "left")
    )
    has_consent = col("since").isNotNull()
    is_curated = col("latest") >= col("since")
    stages = {
        "registered": lit(True),
        "consented": has_consent,
        "has_readings": has_consent & col("sends"),
        "curated": is_curated,
        "has_device": is_curated & col("has_device"),
    }
    counts = [count_if(condition) for condition in stages.values()]
    stage_stats = [
        struct(
            lit(index).alias("stage_no"),
            lit(stage).alias("stage"),
            count.alias("customers"),
            (previous - count).alias("lost"),
        )
        for index, (stage, count, previous) in enumerate(
            zip(stages, counts, counts[:1] + counts), 1
        )
    ]
    return email_summary.agg(array(*stage_stats).alias("stages")).select(
        inline("stages")
    )


def gate_keys(landing: Landing) -> DataFrame:
    """Return the consent filter keys: emails with trusted readings and curated serial numbers."""
    curated = Outline(landing).curated_customers
    keys = curated.unpivot([], ["email", "serialnumber"], "key_kind", "key_value")
    return keys.dropna().distinct()
