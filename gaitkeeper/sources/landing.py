"""Register external landing tables without moving or modifying the source files."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if

from gaitkeeper.feeds import CONSENT_COLUMN, FEEDS, Feed, Landing
from gaitkeeper.functions import json_lines
from gaitkeeper.functions.quoting import identifier, literal
from gaitkeeper.session import run_concurrently
from gaitkeeper.sources import files
from gaitkeeper.sources.lakehouse import Lakehouse

logger = logging.getLogger(__name__)

_LANDING_METADATA_FILE = "_landing.json"


def declare_landing(lakehouse: Lakehouse, feed: Feed, folder: str) -> DataFrame:
    """Register `<feed>_landing` over a folder tree of JSON Lines files if needed, and read it.

    Creates an external text table, `<feed>_landing_raw`, and a typed view over it. Any Spark SQL
    client can query the view without this package.
    """
    spark = lakehouse.spark
    if not files.exists(spark, folder):
        # Spark would treat a missing folder as an empty table, and the next build would empty every zone.
        raise FileNotFoundError(f"there is no folder {folder} for the {feed.name} feed")
    files.require_no_hidden_data_files(spark, folder)
    raw_table = identifier(lakehouse.database, f"{feed.landing}_raw")
    view_name = identifier(lakehouse.database, feed.landing)
    view_sql = json_lines.parse_rows_sql(
        f"SELECT value AS line FROM {raw_table}", feed.columns
    )
    location = files.qualify_path(spark, folder)
    comment = f"Raw lines under {location}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {raw_table} (value STRING) USING text COMMENT {literal(comment)} "
        f"OPTIONS (recursiveFileLookup 'true') LOCATION {literal(location)}"
    )
    if (existing_comment := spark.catalog.getTable(raw_table).description) != comment:
        raise FileExistsError(
            f"{raw_table} is already declared over other files: {existing_comment}"
        )
    spark.sql(f"CREATE VIEW IF NOT EXISTS {view_name} AS {view_sql}")
    spark.catalog.refreshTable(raw_table)
    return spark.table(view_name)


def declare_feeds(lakehouse: Lakehouse, folders: Mapping[Feed, str]) -> Landing:
    """Register all three landing tables and save their locations for `read_declared`."""
    spark = lakehouse.spark
    tables = run_concurrently(
        spark, lambda feed: declare_landing(lakehouse, feed, folders[feed]), FEEDS
    )
    locations = {feed.name: files.qualify_path(spark, folders[feed]) for feed in FEEDS}
    files.write_json_document(
        spark, f"{lakehouse.root}/{_LANDING_METADATA_FILE}", locations
    )
    return Landing(*tables)


def read_declared(lakehouse: Lakehouse, feed: Feed) -> DataFrame:
    """Read a feed's landing table, re-registering it in case the catalog is new or files were added."""
    folder = get_declared_folder(lakehouse, feed)
    return (
        declare_landing(lakehouse, feed, folder)
        if folder
        else lakehouse.read(feed.landing)
    )


def get_declared_folder(lakehouse: Lakehouse, feed: Feed) -> str | None:
    """Return the feed's source folder as saved by `declare_feeds`, or None if not registered."""
    folders = files.read_json_document(
        lakehouse.spark, f"{lakehouse.root}/{_LANDING_METADATA_FILE}"
    )
    return folders[feed.name] if folders else None


def report_landing(feed: Feed, df: DataFrame) -> dict[str, int]:
    """Log and return a landing table's row count and, for customers, the count without consent."""
    counts = [count("*").alias("rows")]
    if CONSENT_COLUMN in feed.columns:
        counts.append(count_if(df[CONSENT_COLUMN].isNull()).alias("without_consent"))
    report = df.agg(*counts).first().asDict()
    logger.info("%s: %s", feed.landing, report)
    return report
