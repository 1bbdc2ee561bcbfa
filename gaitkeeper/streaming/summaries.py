"""Incrementally maintained summary tables: current consent, motion windows and sessions.

Each micro-batch is aggregated independently and appended, so its cost does not depend on history
size or on how late its rows are. Partial aggregates for the same key are merged on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gaitkeeper.feeds import DEVICE, PHONE
from gaitkeeper.operators import sessions
from gaitkeeper.operators.gates import filter_by_consent
from gaitkeeper.privacy.records import MERGED_CONSENT_STATES, consent_state
from gaitkeeper.sources.lakehouse import Lakehouse
from gaitkeeper.streaming.runtime import start

CONSENT_STATE = "consent_state"
MOTION_WINDOWS = "motion_windows"
DEVICE_SESSIONS = "device_sessions"


def track_consent(
    lakehouse: Lakehouse, customers: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert each email's current consent into `consent_state` as its records arrive."""
    schema = consent_state(customers).schema
    table = lakehouse.merged_table(CONSENT_STATE, schema, MERGED_CONSENT_STATES)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(batch_id, consent_state(batch_df))

    return start(customers, table, process_batch, every)


def track_motion(
    lakehouse: Lakehouse,
    phones: DataFrame,
    customers: DataFrame,
    window_ms: int = sessions.WINDOW_MS,
    every: str | None = None,
) -> StreamingQuery:
    """Aggregate consented readings, including late ones, into `motion_windows` by event time."""
    schema = sessions.motion_windows(phones, window_ms).schema
    table = lakehouse.merged_table(
        MOTION_WINDOWS, schema, sessions.MERGED_MOTION_WINDOWS
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(
            batch_id,
            sessions.motion_windows(
                filter_by_consent(batch_df, customers, PHONE), window_ms
            ),
        )

    return start(phones, table, process_batch, every)


def track_sessions(
    lakehouse: Lakehouse,
    devices: DataFrame,
    customers: DataFrame,
    gap_ms: int = sessions.SESSION_GAP_MS,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize consented readings into `device_sessions`; late data may merge two sessions."""
    merge_sql = sessions.build_session_merge_sql(gap_ms)
    table = lakehouse.merged_table(DEVICE_SESSIONS, sessions.SESSION_SCHEMA, merge_sql)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(
            batch_id,
            sessions.device_sessions(
                filter_by_consent(batch_df, customers, DEVICE), gap_ms
            ),
        )

    return start(devices, table, process_batch, every)
