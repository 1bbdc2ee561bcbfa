"""Readers for a dataset: a folder with one `<name>.parquet` file or folder per table.

Each feed is stored both as typed rows (`<feed>_landing`) and as a raw line archive (`<feed>_lines`).
A dataset also contains service desk readings (`<sensor>_service`) and `privacy_requests`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaitkeeper.feeds import (
    CUSTOMER,
    DEVICE,
    FEEDS,
    PHONE,
    PRIVACY_REQUESTS,
    Feed,
    Landing,
)
from gaitkeeper.session import run_concurrently
from gaitkeeper.sources.archive import unpack

ARCHIVE_SCHEMA = "line_id bigint, delivery int, file_path string, line string"


def get_feed_path(data_dir: str, feed: Feed) -> str:
    """Return the Parquet path of the feed's landing table."""
    return f"{data_dir}/{feed.landing}.parquet"


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read the feed's landing table using its declared schema."""
    return spark.read.schema(feed.schema).parquet(get_feed_path(data_dir, feed))


def read_landing(spark: SparkSession, data_dir: str) -> Landing:
    """Read the landing tables of all three feeds."""
    return Landing(*(read_feed(spark, data_dir, feed) for feed in FEEDS))


def read_service_landing(spark: SparkSession, data_dir: str) -> Landing:
    """Read all customers and the readings submitted for sensor diagnostics."""
    phone_df, device_df = (
        spark.read.schema(sensor.schema).parquet(
            f"{data_dir}/{sensor.name}_service.parquet"
        )
        for sensor in (PHONE, DEVICE)
    )
    return Landing(read_feed(spark, data_dir, CUSTOMER), phone_df, device_df)


def read_privacy_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read customer privacy requests."""
    return spark.read.schema(PRIVACY_REQUESTS.schema).parquet(
        f"{data_dir}/{PRIVACY_REQUESTS.name}.parquet"
    )


def read_archive(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read the feed's raw lines with their line ID, delivery number and source file path."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/{feed.name}_lines.parquet"
    )


def read_archives(spark: SparkSession, data_dir: str) -> dict[Feed, DataFrame]:
    """Read the raw line archives of all three feeds."""
    return {feed: read_archive(spark, data_dir, feed) for feed in FEEDS}


def unpack_feed(spark: SparkSession, data_dir: str, feed: Feed) -> str:
    """Unpack the feed's archive into a new folder tree of JSON Lines files and return its root."""
    return unpack(read_archive(spark, data_dir, feed))


def unpack_feeds(spark: SparkSession, data_dir: str) -> dict[Feed, str]:
    """Unpack all three archives and return each feed's folder."""
    folders = run_concurrently(
        spark, lambda feed: unpack_feed(spark, data_dir, feed), FEEDS
    )
    return dict(zip(FEEDS, folders))
