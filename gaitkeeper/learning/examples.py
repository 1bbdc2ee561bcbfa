"""Shared helpers for supervised models: example filtering, holdout split and evaluation metrics."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, pmod, try_divide, when

from gaitkeeper.feeds import DEVICE, PHONE
from gaitkeeper.functions.instants import epoch_day
from gaitkeeper.functions.motion import has_finite_axes
from gaitkeeper.operators.ranks import with_exclusive_prefix_sum
from gaitkeeper.sources.scratch import materialize

HOLDOUT_INTERVAL_DAYS = 5
STEP_THRESHOLD = 0.5


class TrainingResult(NamedTuple):
    """A model's output (`rows`) and its holdout metrics (`quality`)."""

    rows: DataFrame
    quality: dict[str, float | None]


def is_held_out(timestamp: Column) -> Column:
    """Flag every fifth day as holdout. Splitting by day keeps a burst's readings in one set."""
    return epoch_day(timestamp) % HOLDOUT_INTERVAL_DAYS == 0


def get_valid_examples(training_df: DataFrame) -> DataFrame:
    """Return rows with a non-negative distance and finite axes, adding a `held_out` flag."""
    valid_df = training_df.filter((col("distancefromobject") >= 0) & has_finite_axes())
    return valid_df.withColumn("held_out", is_held_out(col(DEVICE.time)))


def aggregate_training_readings(
    examples_df: DataFrame, target: Column, prior: float
) -> DataFrame:
    """Aggregate non-holdout rows by phone reading into a mean `target` and a count, `copies`.

    Each reading is one observation, even if a reused serial duplicates it, and readings do not
    grow quadratically as joined pairs do. `validates` flags one day in five for validation. A
    pseudo-observation of a phone at rest, with target `prior`, allows fitting on an empty table.
    """
    by_reading = examples_df.filter(~col("held_out")).groupBy(
        DEVICE.time, *PHONE.channels
    )
    mean_target = avg(target.cast("double")).alias("target")
    observed_df = by_reading.agg(mean_target, count("*").alias("copies"))
    is_validation = (
        pmod(epoch_day(col(DEVICE.time)), HOLDOUT_INTERVAL_DAYS)
        == HOLDOUT_INTERVAL_DAYS // 2
    )
    prior_df = examples_df.sparkSession.range(1, numPartitions=1).select(
        *map(lit, (0.0, 0.0, -1.0, float(prior), 1, False))
    )
    return materialize(
        observed_df.withColumn("validates", is_validation)
        .drop(DEVICE.time)
        .union(prior_df)
    )


def compute_roc_aucs(
    counts_df: DataFrame, scores: Mapping[str, Column]
) -> dict[str, float]:
    """Compute each score's exact ROC AUC from positive (`steps`) and negative (`others`) counts.

    Null scores are ignored. A score is omitted if its remaining rows do not include both classes.
    """
    positives = col("steps")
    negatives = col("others")
    scored_df = counts_df.select(
        positives, negatives, *(score.alias(name) for name, score in scores.items())
    )
    score_counts_df = (
        scored_df.unpivot(["steps", "others"], None, "name", "score")
        .filter(col("score").isNotNull())
        .groupBy("name", "score")
        .agg(*(F.sum(name).cast("double").alias(name) for name in ("steps", "others")))
    )
    u_statistic = F.sum(positives * (col("before") + negatives / 2))
    by_name = with_exclusive_prefix_sum(
        score_counts_df, "score", "others", by=["name"]
    ).groupBy("name")
    aucs_df = by_name.agg(
        try_divide(u_statistic, F.sum(positives) * F.sum(negatives)).alias("auc")
    )
    return dict(aucs_df.dropna().collect())


def compute_detection_metrics(scored_df: DataFrame) -> dict[str, float | None]:
    """Compute the exact ROC `auc`, `precision` and `recall` of `score` against the boolean `label`.

    Undefined metrics are returned as None.
    """
    label_counts = count_if("label").alias("steps"), count_if(~col("label")).alias(
        "others"
    )
    counts_df = materialize(scored_df.groupBy("score").agg(*label_counts))
    positives = col("steps")
    is_predicted_step = col("score") >= STEP_THRESHOLD
    true_positives = F.sum(when(is_predicted_step, positives).otherwise(0))
    metrics_df = counts_df.agg(
        try_divide(
            true_positives, F.sum(when(is_predicted_step, positives + col("others")))
        ).alias("precision"),
        try_divide(true_positives, F.sum(positives)).alias("recall"),
    )
    return (
        {"auc": None}
        | compute_roc_aucs(counts_df, {"auc": col("score")})
        | metrics_df.first().asDict()
    )
