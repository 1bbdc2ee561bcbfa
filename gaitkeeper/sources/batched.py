"""Tables with idempotent writes keyed by batch ID."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StructField, StructType

from gaitkeeper.functions.quoting import identifier
from gaitkeeper.operators.frames import run_sql
from gaitkeeper.sources import files
from gaitkeeper.sources.tables import TableMetadata, Table

BATCH_COLUMN = "batch"
COMPACT_EVERY = 16
COMPACT_AT_GROWTH = 2


class BatchLog(Table):
    """A log table partitioned by batch ID. Replaying a batch overwrites its partition."""

    def __init__(self, *args, **kwargs) -> None:
        super().__init__(*args, **kwargs, partition_by=[BATCH_COLUMN])

    def write(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Overwrite the batch's partition and return the rows read back from storage."""
        metadata = self._prepare_to_grow(rows.schema)
        data_schema = StructType(
            [field for field in metadata.columns if field.name != BATCH_COLUMN]
        )
        partition_path = f"{self.data_path}/{BATCH_COLUMN}={batch_id:d}"
        self._overwriter(rows.to(data_schema), metadata).save(partition_path)
        self.spark.sql(
            f"ALTER TABLE {self.name} ADD IF NOT EXISTS PARTITION ({BATCH_COLUMN} = {batch_id:d})"
        )
        return self.spark.read.load(partition_path, metadata.format, data_schema)

    def before(self, batch_id: int) -> DataFrame:
        """Return the rows of all batches before `batch_id`."""
        return self.read().filter(col(BATCH_COLUMN) < batch_id).drop(BATCH_COLUMN)

    def rows(self) -> DataFrame:
        """Return the rows of all batches."""
        return self.read().drop(BATCH_COLUMN)

    def compact_before(
        self, batch_id: int, compact_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Periodically compact earlier batches into one by applying `compact_fn` to their rows.

        Call this before writing the batch. It only runs once the log has doubled in size since the
        last compaction, which limits write amplification to a small constant factor.
        """
        if batch_id == 0 or batch_id % COMPACT_EVERY:
            return
        self.recover()
        partition_specs = [
            name.partition("=") for name in files.children(self.spark, self.data_path)
        ]
        batch_ids = [
            int(value) for key, _, value in partition_specs if key == BATCH_COLUMN
        ]
        if len(batch_ids) < 2:
            return
        base_size = files.size(
            self.spark, f"{self.data_path}/{BATCH_COLUMN}={min(batch_ids)}"
        )
        if files.size(self.spark, self.data_path) >= COMPACT_AT_GROWTH * base_size:
            self.rewrite(
                compact_fn(self.before(batch_id)).withColumn(
                    BATCH_COLUMN, lit(batch_id - 1)
                )
            )

    def _note_for(self, schema: StructType) -> TableMetadata:
        return super()._note_for(
            StructType([*schema, StructField(BATCH_COLUMN, LongType())])
        )


class MergeOnReadTable:
    """A mutable table where each batch writes only its changes, which are merged at read time.

    Changes are written to a log and exposed through a catalog view. The view runs a SQL `statement`
    over `changes`, whose result must itself be mergeable with later changes. Periodic compaction
    keeps the log within about twice the size of the table.
    """

    RECORD = "_view.json"

    def __init__(self, name: str, location: str, log: BatchLog, statement: str) -> None:
        self.name = name
        self.location = location
        self.log = log
        self._statement = statement
        columns = ", ".join(map(identifier, log.rows().columns))
        view_sql = f"WITH changes AS (SELECT {columns} FROM {log.name}) ({statement})"
        log.spark.sql(f"CREATE VIEW IF NOT EXISTS {name} AS {view_sql}")

    def rows(self) -> DataFrame:
        """Return the current snapshot by merging the change log."""
        return self._merge(self.log.rows())

    def write(self, batch_id: int, changes: DataFrame) -> None:
        """Write a batch's changes to the log. Replaying a batch overwrites them."""
        self.log.compact_before(batch_id, self._merge)
        self.log.write(batch_id, changes)

    def _merge(self, changes: DataFrame) -> DataFrame:
        return run_sql(changes.sparkSession, self._statement, {"changes": changes})
