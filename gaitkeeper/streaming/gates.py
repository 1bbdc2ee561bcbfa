"""Consent filtering and time alignment for streaming feeds."""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from gaitkeeper.feeds import (
    CUSTOMER,
    DEVICE,
    DEVICE_TRUSTED,
    PHONE,
    PHONE_TRUSTED,
    TRAINING_TABLE,
    TRAINING_SCHEMA,
    SensorFeed,
)
from gaitkeeper.operators.gates import join_on_consent, get_earliest_grants
from gaitkeeper.operators.increments import (
    Growth,
    build_new_training_rows,
    prune_by_senders,
)
from gaitkeeper.operators.joins import lookup
from gaitkeeper.session import run_concurrently
from gaitkeeper.sources.lakehouse import Lakehouse
from gaitkeeper.sources.scratch import cached
from gaitkeeper.streaming.runtime import union_feed_streams, select_feed_rows, start

DEVICE_CONSENTS = "step_trainer_consents"
DEVICE_HELD = "step_trainer_held"


def gate_phones(
    lakehouse: Lakehouse,
    phones: DataFrame,
    customers: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Append phone readings to `accelerometer_trusted`, applying the batch job's consent rules.

    `customers` is a complete, static table.
    """
    trusted_log = lakehouse.batch_log(PHONE_TRUSTED, PHONE.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        trusted_log.write(batch_id, join_on_consent(batch_df, customers, PHONE))

    return start(phones, trusted_log, process_batch, every)


def gate_devices(
    lakehouse: Lakehouse,
    devices: DataFrame,
    customers: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Append each device reading to `step_trainer_trusted` once a customer's consent covers it.

    Both inputs are streams. Readings not yet covered are buffered in `step_trainer_held`. A serial
    number's earliest consent time can only decrease, and `step_trainer_consents` logs each change
    as the newly covered span [`since`, `until`). Spans never overlap, so a held reading is
    released at most once and does not need to be marked as released.
    Both logs are sorted by serial number, and compaction removes their obsolete rows.
    """
    trusted_log = lakehouse.batch_log(DEVICE_TRUSTED, DEVICE.schema)
    held_log = lakehouse.batch_log(DEVICE_HELD, DEVICE.schema)
    consent_log = lakehouse.batch_log(
        DEVICE_CONSENTS, "serialnumber string, since bigint, until bigint"
    )
    since, until = col("since"), col("until")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def drop_released_readings(held_df: DataFrame) -> DataFrame:
            return _sort_by_serial(
                _join_consent_spans(held_df, consent_log.before(batch_id), "anti")
            )

        consent_log.compact_before(
            batch_id, lambda df: _sort_by_serial(_merge_consent_spans(df))
        )
        held_log.compact_before(batch_id, drop_released_readings)
        with cached(batch_df):
            prior_spans_df = prune_by_senders(
                consent_log.before(batch_id),
                DEVICE.sender,
                batch_df.select(DEVICE.sender),
            )
            prior_grants_df = _merge_consent_spans(prior_spans_df).select(
                DEVICE.sender, since.alias("until")
            )
            batch_grants_df = get_earliest_grants(
                select_feed_rows(batch_df, CUSTOMER), DEVICE
            )
            joined_df = batch_grants_df.join(prior_grants_df, DEVICE.sender, "left")
            changed_grants_df = joined_df.filter(until.isNull() | (since < until))
            new_spans_df = consent_log.write(
                batch_id, _sort_by_serial(changed_grants_df)
            )

            spans_df = prior_spans_df.union(new_spans_df)
            incoming_df = select_feed_rows(batch_df, DEVICE).dropna(subset=DEVICE.keys)
            held_log.write(
                batch_id,
                _sort_by_serial(_join_consent_spans(incoming_df, spans_df, "anti")),
            )
            released_df = _get_released_readings(
                held_log.before(batch_id), new_spans_df
            )
            trusted_log.write(
                batch_id,
                _join_consent_spans(incoming_df, spans_df, "semi").unionByName(
                    released_df
                ),
            )

    return start(
        union_feed_streams({DEVICE: devices, CUSTOMER: customers}),
        trusted_log,
        process_batch,
        every,
    )


def _merge_consent_spans(spans_df: DataFrame) -> DataFrame:
    """Merge each serial number's consent spans into a single open-ended span."""
    null_until = lit(None).cast("bigint").alias("until")
    return spans_df.groupBy(DEVICE.sender).agg(
        F.min("since").alias("since"), null_until
    )


def _join_consent_spans(
    readings_df: DataFrame, spans_df: DataFrame, how: str
) -> DataFrame:
    has_consent = col(DEVICE.time) >= col("since")
    return lookup(
        readings_df,
        _merge_consent_spans(spans_df),
        DEVICE.sender,
        how,
        when=has_consent,
    )


def _sort_by_serial(df: DataFrame) -> DataFrame:
    return df.sortWithinPartitions(DEVICE.sender)


def _get_released_readings(held_df: DataFrame, new_spans_df: DataFrame) -> DataFrame:
    """Return held readings within the new spans, pruning the scan by serial number and time."""
    event_time = col(DEVICE.time)
    since = col("since")
    until = col("until")
    min_since = new_spans_df.agg(F.min(since)).first()[0]
    recent_df = held_df.filter(event_time >= lit(min_since))
    candidates_df = prune_by_senders(
        recent_df, DEVICE.sender, new_spans_df.select(DEVICE.sender)
    )
    in_span = (event_time >= since) & (until.isNull() | (event_time < until))
    return lookup(candidates_df, new_spans_df, DEVICE.sender, "semi", when=in_span)


def align_feeds(
    lakehouse: Lakehouse,
    devices: DataFrame,
    phones: DataFrame,
    trusted_customers: DataFrame,
    curated_customers: DataFrame,
    every: str | None = None,
    cache_batches: bool = False,
) -> StreamingQuery:
    """Filter both sensor streams by consent and incrementally join them into the training table.

    Both customer tables are complete and static. Consented readings are stored in the two trusted
    tables, sorted by time, so they can be joined regardless of arrival order. Each consent filter
    scans the whole batch, so set `cache_batches` for JSON; Parquet is faster to reread than cache.
    """
    customers_by_sensor = {PHONE: trusted_customers, DEVICE: curated_customers}
    trusted_logs = {
        PHONE: lakehouse.batch_log(PHONE_TRUSTED, PHONE.schema),
        DEVICE: lakehouse.batch_log(DEVICE_TRUSTED, DEVICE.schema),
    }
    training_log = lakehouse.batch_log(TRAINING_TABLE, TRAINING_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def append_trusted_readings(sensor: SensorFeed) -> Growth:
            trusted_log = trusted_logs[sensor]
            incoming_df = select_feed_rows(batch_df, sensor)
            consented_df = join_on_consent(
                incoming_df, customers_by_sensor[sensor], sensor, cutoff=sensor is PHONE
            )
            written_df = trusted_log.write(
                batch_id, consented_df.sortWithinPartitions(sensor.time)
            )
            return Growth(trusted_log.before(batch_id), written_df)

        with cached(batch_df) if cache_batches else nullcontext():
            increments = run_concurrently(
                lakehouse.spark, append_trusted_readings, [DEVICE, PHONE]
            )
        training_log.write(batch_id, build_new_training_rows(*increments))

    return start(
        union_feed_streams({DEVICE: devices, PHONE: phones}),
        training_log,
        process_batch,
        every,
    )
