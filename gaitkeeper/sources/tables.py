"""Catalog tables that support overwrite, append, and rewrite from their own data.

A table's location contains the data files in `data/` and a metadata file, `_table.json`, that
records the schema and whether the last write finished. The metadata lets a new session restore a
lost catalog entry and marks the location as owned by a table: a non-empty directory without it is
never written to. Concurrent writers are not supported.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from gaitkeeper.functions.quoting import identifier, literal
from gaitkeeper.sources import files

# Snappy-compressed JSON is not splittable, so cap the rows per file to bound read task size.
_WRITE_OPTIONS = {"compression": "snappy", "maxRecordsPerFile": "2000000"}


class TableNotReady(RuntimeError):
    """The table does not exist, or the job that writes it has not finished."""


class SchemaConflict(ValueError):
    """The incoming schema or partitioning is incompatible with the target table."""


@dataclass(frozen=True)
class TableMetadata:
    """Table metadata persisted in `_table.json`.

    `staged` is set while new data is committed but still in the staging directory, and `redefined`
    if the catalog entry must be recreated. `size` is the row count, if one write produced all rows.
    """

    schema: dict
    format: str
    partition_by: list[str]
    finished: bool = True
    staged: bool = False
    redefined: bool = False
    size: int | None = None

    @property
    def columns(self) -> StructType:
        """The table schema, including partition columns."""
        return StructType.fromJson(self.schema)


class Table:
    """An external catalog table. `format` and `partition_by` apply when it is (re)created."""

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        name: str,
        location: str,
        format: str = "json",
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.name = identifier(database, name)
        self.location = location
        self.format = format
        self.partition_by = list(partition_by)
        self.data_path = f"{location}/data"
        self._staged_path = f"{location}/{files.STAGING_DIR}"
        self._note_path = f"{location}/_table.json"

    def exists(self) -> bool:
        """Return whether the table has metadata or a catalog entry, even from a partial write."""
        return self._read_note() is not None or self.spark.catalog.tableExists(
            self.name
        )

    def is_ready(self) -> bool:
        """Return whether the table exists and its last write finished."""
        metadata = self._read_note()
        return (
            metadata.finished if metadata else self.spark.catalog.tableExists(self.name)
        )

    def read(self) -> DataFrame:
        """Read the table from the catalog, or from staging if a rewrite is pending."""
        metadata = self._read_note()
        if metadata is None:
            if not self.spark.catalog.tableExists(self.name):
                raise TableNotReady(f"{self.name} does not exist")
        elif not metadata.finished:
            raise TableNotReady(f"the job that writes {self.name} has not finished")
        else:
            self._register(metadata)
        self.spark.catalog.refreshTable(self.name)
        return (
            self._read_staged(metadata)
            if metadata and metadata.staged
            else self.spark.table(self.name)
        )

    def size(self) -> int:
        """Return the row count recorded at write time, falling back to a table scan."""
        metadata = self._read_note()
        return (
            self.read().count()
            if metadata is None or metadata.size is None
            else metadata.size
        )

    def replace(self, rows: DataFrame) -> None:
        """Create or replace the table's data files and catalog entry.

        A new table is not ready until the write finishes. A table that is already ready keeps its
        data until the new data is fully staged, so a failed rerun causes no data loss.
        """
        old_metadata = self._read_own_note()
        catalog = self.spark.catalog
        if (
            catalog.tableExists(self.name)
            and catalog.getTable(self.name).tableType != "EXTERNAL"
        ):
            raise FileExistsError(
                f"{self.name} is a view or a managed table made elsewhere"
            )
        metadata = self._note_for(rows.schema)
        if old_metadata and old_metadata.finished:
            self.recover()
            self._swap(rows, old_metadata, metadata)
        else:
            row_count = self._fill(rows, self._write_note(metadata, finished=False))
            self._point_to(
                self.data_path, dataclasses.replace(metadata, redefined=True)
            )
            self._write_note(metadata, finished=True, size=row_count)

    def append(self, rows: DataFrame) -> None:
        """Append rows, creating the table or evolving its schema as needed.

        Existing files are not rewritten and return null for new columns. Columns missing from the
        input are filled with null. New partitions are registered. Column type changes are rejected.
        """
        metadata = self._widen(self._prepare_to_grow(rows.schema), rows.schema)
        input_columns = {name.lower() for name in rows.columns}
        aligned_columns = [
            (
                rows[identifier(field.name)]
                if field.name.lower() in input_columns
                else lit(None).cast(field.dataType).alias(field.name)
            )
            for field in self.spark.table(self.name).schema
        ]
        self._clustered(rows.select(aligned_columns), metadata).write.insertInto(
            self.name
        )

    def rewrite(self, rows: DataFrame) -> None:
        """Overwrite the table with rows of the same schema, which may be derived from it.

        The new rows are staged and then committed atomically, so an interruption leaves either
        the old table or the new one. When this returns, no file contains the old rows.
        """
        metadata = self._prepare(rows.schema)
        self._swap(rows.to(metadata.columns), metadata, metadata)

    def create_if_absent(self, schema: StructType | str) -> None:
        """Register the table, creating it empty if needed, and finish any interrupted rewrite."""
        self._prepare(StructType.fromDDL(schema) if isinstance(schema, str) else schema)

    def recover(self) -> None:
        """Finish an interrupted rewrite. Call it before reading rows for another rewrite."""
        metadata = self._read_note()
        if metadata and metadata.staged:
            self._register(metadata)
            self._install(self._read_staged(metadata), metadata)

    def _prepare(self, schema: StructType) -> TableMetadata:
        metadata = self._read_own_note()
        if metadata is None:
            if self.spark.catalog.tableExists(self.name):
                raise FileExistsError(f"{self.name} exists, but not at {self.location}")
            metadata = self._write_note(self._note_for(schema))
            files.make_folder(self.spark, self.data_path)
        if not metadata.finished:
            raise TableNotReady(f"the job that writes {self.name} has not finished")
        if self.partition_by and self.partition_by != metadata.partition_by:
            raise SchemaConflict(
                f"{self.name} is not partitioned by {self.partition_by}"
            )
        self._register(metadata)
        return (
            self._install(self._read_staged(metadata), metadata)
            if metadata.staged
            else metadata
        )

    def _prepare_to_grow(self, schema: StructType) -> TableMetadata:
        metadata = self._prepare(schema)
        return (
            metadata if metadata.size is None else self._write_note(metadata, size=None)
        )

    def _swap(self, rows: DataFrame, old: TableMetadata, new: TableMetadata) -> None:
        same_schema_and_format = (old.schema, old.format) == (new.schema, new.format)
        redefined = not same_schema_and_format or bool(
            old.partition_by or new.partition_by
        )
        with files.staged_copy(rows, self.location, new.format) as staged_df:
            committed_metadata = self._write_note(
                new, staged=True, redefined=redefined, size=None
            )
            self._install(staged_df, committed_metadata)

    def _install(self, staged_df: DataFrame, metadata: TableMetadata) -> TableMetadata:
        """Copy staged rows to the data directory, pointing the catalog at staging meanwhile."""
        self._point_to(
            self._staged_path, dataclasses.replace(metadata, partition_by=[])
        )
        row_count = self._fill(staged_df, metadata)
        self._point_to(self.data_path, metadata)
        return self._write_note(metadata, staged=False, redefined=False, size=row_count)

    def _fill(self, rows: DataFrame, metadata: TableMetadata) -> int:
        observation = Observation()
        observed_df = self._clustered(rows, metadata).observe(
            observation, count("*").alias("rows")
        )
        self._overwriter(observed_df, metadata).partitionBy(
            *metadata.partition_by
        ).save(self.data_path)
        return observation.get["rows"]

    def _read_staged(self, metadata: TableMetadata) -> DataFrame:
        return self.spark.read.load(
            self._staged_path, metadata.format, metadata.columns
        )

    def _point_to(self, path: str, metadata: TableMetadata) -> None:
        if metadata.redefined:
            # Dropping an external table does not delete its files.
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
            self._register(metadata, path)
        else:
            self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION {literal(path)}")

    def _widen(
        self, metadata: TableMetadata, input_schema: StructType
    ) -> TableMetadata:
        table_types = {
            field.name.lower(): field.dataType.simpleString()
            for field in metadata.columns
        }
        for field in input_schema:
            input_type = field.dataType.simpleString()
            if table_types.get(field.name.lower(), input_type) != input_type:
                raise SchemaConflict(
                    f"{self.name}.{field.name} is {table_types[field.name.lower()]}, not {input_type}"
                )
        new_fields = [
            field
            for field in input_schema.toNullable()
            if field.name.lower() not in table_types
        ]
        if new_fields:
            merged_schema = StructType([*metadata.columns, *new_fields])
            metadata = self._write_note(metadata, schema=merged_schema.jsonValue())
        catalog_columns = {name.lower() for name in self.spark.table(self.name).columns}
        missing_fields = [
            field
            for field in metadata.columns
            if field.name.lower() not in catalog_columns
        ]
        if missing_fields:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({StructType(missing_fields).toDDL()})"
            )
        return metadata

    def _register(self, metadata: TableMetadata, path: str | None = None) -> None:
        if self.spark.catalog.tableExists(self.name):
            return
        options = ", ".join(
            f"{key} {literal(value)}" for key, value in _WRITE_OPTIONS.items()
        )
        partition_keys = ", ".join(map(identifier, metadata.partition_by))
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({metadata.columns.toDDL()}) "
            f"USING {metadata.format} OPTIONS ({options}) LOCATION {literal(path or self.data_path)}"
            + (f" PARTITIONED BY ({partition_keys})" if partition_keys else "")
        )
        if partition_keys and files.exists(self.spark, self.data_path):
            self.spark.catalog.recoverPartitions(self.name)

    @staticmethod
    def _clustered(rows: DataFrame, metadata: TableMetadata) -> DataFrame:
        """Rebalance by partition key to avoid small files while splitting skewed partitions."""
        return (
            rows.hint("rebalance", *metadata.partition_by)
            if metadata.partition_by
            else rows
        )

    @staticmethod
    def _overwriter(rows: DataFrame, metadata: TableMetadata) -> DataFrameWriter:
        # Force static overwrite: a session in dynamic mode would keep partitions with no new rows.
        writer = rows.write.options(**_WRITE_OPTIONS, partitionOverwriteMode="static")
        return writer.format(metadata.format).mode("overwrite")

    def _note_for(self, schema: StructType) -> TableMetadata:
        missing_keys = {key.lower() for key in self.partition_by} - {
            n.lower() for n in schema.names
        }
        if missing_keys:
            raise SchemaConflict(
                f"the rows for {self.name} lack partition keys {sorted(missing_keys)}"
            )
        return TableMetadata(
            schema.toNullable().jsonValue(), self.format, self.partition_by
        )

    def _read_note(self) -> TableMetadata | None:
        document = files.read_json_document(self.spark, self._note_path)
        field_names = {field.name for field in dataclasses.fields(TableMetadata)}
        return (
            TableMetadata(
                **{key: document[key] for key in field_names & document.keys()}
            )
            if document
            else None
        )

    def _read_own_note(self) -> TableMetadata | None:
        """Read the metadata, verifying that the location belongs to this table or is unused."""
        metadata = self._read_note()
        if metadata is None:
            for entry in files.children(self.spark, self.location):
                if not entry.startswith("_table.json"):
                    raise FileExistsError(
                        f"{self.location} holds files that are not a table's"
                    )
        return metadata

    def _write_note(self, metadata: TableMetadata, **changes: object) -> TableMetadata:
        metadata = dataclasses.replace(metadata, **changes)
        files.write_json_document(
            self.spark, self._note_path, dataclasses.asdict(metadata)
        )
        return metadata
