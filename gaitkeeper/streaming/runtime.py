"""Helpers for reading feeds as streams and starting `foreachBatch` queries."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from gaitkeeper.feeds import Feed
from gaitkeeper.functions import json_lines
from gaitkeeper.operators.frames import project, union_with_label
from gaitkeeper.sources import files
from gaitkeeper.sources.batched import MergeOnReadTable
from gaitkeeper.sources.tables import Table

FILES_PER_BATCH = 10_000


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    return spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )


def read_lines_stream(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Recursively stream a directory's text files as `file_path` and `line` columns.

    Hidden data files, which Spark would skip, raise an error at startup but go undetected later.
    """
    files.require_no_hidden_data_files(spark, folder)
    lines = _create_stream_reader(spark, files_per_batch).text(folder)
    return lines.select("_metadata.file_path", col("value").alias("line"))


def watch_json(
    spark: SparkSession, folder: str, feed: Feed, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream a feed from a directory tree of JSON Lines files, using its declared schema."""
    return json_lines.parse_rows(
        read_lines_stream(spark, folder, files_per_batch), feed.columns
    )


def watch_parquet(
    spark: SparkSession, path: str, feed: Feed, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream a feed from a Parquet directory or a single file, using its declared schema."""
    # The file source treats a plain path as a directory; a glob can also match a single file.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(feed.schema)
        .parquet(f"{parent}{separator}{{{name}}}")
    )


def union_feed_streams(streams: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union several feeds into one stream so that a single checkpoint tracks them all."""
    return union_with_label(
        "feed", {feed.name: project(df, feed.columns) for feed, df in streams.items()}
    )


def select_feed_rows(batch_df: DataFrame, feed: Feed) -> DataFrame:
    """Select one feed's rows from a micro-batch of unioned feeds."""
    return project(batch_df.filter(col("feed") == feed.name), feed.columns)


def start(
    stream_df: DataFrame,
    output_table: Table | MergeOnReadTable,
    process_batch: Callable[[DataFrame, int], object],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a `foreachBatch` query. With no `trigger_interval`, process available input and stop.

    The checkpoint is stored under the output table's location because the two share batch IDs.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{output_table.location}/_checkpoint")
        .trigger(**trigger)
        .start()
    )
