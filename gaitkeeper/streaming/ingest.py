"""Streaming ingestion of raw sensor files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import StreamingQuery

from gaitkeeper.feeds import SensorFeed
from gaitkeeper.functions import json_lines
from gaitkeeper.operators.frames import project
from gaitkeeper.operators.increments import prune_by_days
from gaitkeeper.sources.lakehouse import Lakehouse
from gaitkeeper.sources.scratch import cached
from gaitkeeper.streaming.runtime import start


def ingested_table_name(sensor: SensorFeed) -> str:
    """Return the table name for a sensor's parsed, deduplicated readings."""
    return f"{sensor.name}_ingested"


def malformed_table_name(sensor: SensorFeed) -> str:
    """Return the table name for a sensor's malformed lines."""
    return f"{sensor.name}_malformed"


def ingest_files(
    lakehouse: Lakehouse, lines: DataFrame, sensor: SensorFeed, every: str | None = None
) -> StreamingQuery:
    """Append readings to `<sensor>_ingested`, dropping duplicates however late they arrive.

    Non-blank lines that are not JSON objects go to `<sensor>_malformed` with their file path.
    """
    ingested_log = lakehouse.batch_log(ingested_table_name(sensor), sensor.schema)
    malformed_log = lakehouse.batch_log(
        malformed_table_name(sensor), "file_path string, line string"
    )
    malformed_record = when(~col("is_object"), struct("file_path", "line"))
    parsed_df = json_lines.parse(lines, sensor.columns).select(
        malformed_record.alias("malformed"), "record.*"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            is_valid = col("malformed").isNull()
            malformed_log.write(
                batch_id, batch_df.filter(~is_valid).select("malformed.*")
            )
            incoming_df = project(batch_df.filter(is_valid), sensor.columns)
            existing_df = prune_by_days(
                ingested_log.before(batch_id),
                sensor.time,
                incoming_df.select(sensor.time),
            )
            ingested_log.write(
                batch_id,
                incoming_df.subtract(existing_df).sortWithinPartitions(sensor.time),
            )

    return start(parsed_df, ingested_log, process_batch, every)
