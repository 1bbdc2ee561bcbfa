"""Step detection on streaming phone readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gaitkeeper.feeds import PHONE
from gaitkeeper.learning.formulas import Model
from gaitkeeper.learning.step_detector import detect_steps
from gaitkeeper.operators.gates import filter_by_consent
from gaitkeeper.sources.lakehouse import Lakehouse
from gaitkeeper.streaming.runtime import start

SCORED_READINGS = "accelerometer_scored"


def score_phones(
    lakehouse: Lakehouse,
    phones: DataFrame,
    customers: DataFrame,
    model_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Score consented readings with the saved step model and append to `accelerometer_scored`."""
    model = Model.load(model_path)
    scored_log = lakehouse.batch_log(
        SCORED_READINGS, f"{PHONE.schema}, score double, is_step boolean"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_log.write(
            batch_id, detect_steps(model, filter_by_consent(batch_df, customers, PHONE))
        )

    return start(phones, scored_log, process_batch, every)
