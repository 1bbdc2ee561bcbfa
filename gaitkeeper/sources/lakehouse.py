"""Lakehouse layout: one catalog database with tables stored in zone folders under a common root."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gaitkeeper.functions.quoting import identifier, literal
from gaitkeeper.sources import files
from gaitkeeper.sources.batched import BatchLog, MergeOnReadTable
from gaitkeeper.sources.scratch import SCRATCH_DATABASE_PREFIX, new_scratch_path
from gaitkeeper.sources.tables import Table

ZONES = ("landing", "trusted", "curated")
FORMATS = ("json", "parquet")


class Lakehouse:
    """Provides access to the tables of a database, creating the database if it does not exist.

    Tables are stored at `<root>/<zone>/<name>` unless overridden in `locations`. The zone is the
    table name's suffix. Tables with no zone suffix, such as logs and summaries, go under `support`.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        root: str,
        format: str = "json",
        locations: Mapping[str, str] | None = None,
    ) -> None:
        if format not in FORMATS:
            raise ValueError(f"format must be one of {FORMATS}, not {format}")
        self.spark = spark
        self.database = database
        self.root = files.qualify_path(spark, root)
        self.format = format
        self._locations = {
            name: files.qualify_path(spark, path)
            for name, path in (locations or {}).items()
        }
        # Use a separate database location so that dropping the database does not delete zone data.
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {identifier(database)} "
            f"LOCATION {literal(f'{self.root}/_database')}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession, format: str = "json") -> Lakehouse:
        """Create an empty lakehouse in the cluster's shared scratch folder."""
        database = SCRATCH_DATABASE_PREFIX + uuid.uuid4().hex
        return cls(spark, database, new_scratch_path(spark, "lakehouse"), format)

    def location(self, name: str) -> str:
        """Return a table's storage location."""
        suffix = name.rpartition("_")[2]
        zone = suffix if suffix in ZONES else "support"
        return self._locations.get(name, f"{self.root}/{zone}/{name}")

    def read(self, name: str) -> DataFrame:
        """Read a table, failing if it is missing or incompletely written."""
        view_metadata = files.read_json_document(self.spark, self._view_record(name))
        if view_metadata is None:
            return self.table(name).read()
        log = BatchLog(*self._address(f"{name}_changes"))
        return self._merged(name, log, view_metadata["statement"]).rows()

    def has(self, name: str) -> bool:
        """Return whether a write to the table has ever started, even if it did not complete."""
        return self.table(name).exists() or files.exists(
            self.spark, self._view_record(name)
        )

    def table(self, name: str, partition_by: Sequence[str] = ()) -> Table:
        """Return a handle for reading or writing a table, which need not exist yet."""
        return Table(*self._address(name), partition_by=partition_by)

    def batch_log(self, name: str, schema: StructType | str) -> BatchLog:
        """Return a batch log, creating an empty one if it does not exist."""
        log = BatchLog(*self._address(name))
        log.create_if_absent(schema)
        return log

    def merged_table(
        self, name: str, schema: StructType | str, merge_sql: str
    ) -> MergeOnReadTable:
        """Return a merge-on-read table over `<name>_changes`, creating an empty one if needed."""
        log = self.batch_log(f"{name}_changes", schema)
        files.write_json_document(
            self.spark, self._view_record(name), {"statement": merge_sql}
        )
        return self._merged(name, log, merge_sql)

    def _merged(self, name: str, log: BatchLog, merge_sql: str) -> MergeOnReadTable:
        return MergeOnReadTable(
            identifier(self.database, name), self.location(name), log, merge_sql
        )

    def _view_record(self, name: str) -> str:
        return f"{self.location(name)}/{MergeOnReadTable.RECORD}"

    def _address(self, name: str) -> tuple[SparkSession, str, str, str, str]:
        return self.spark, self.database, name, self.location(name), self.format
