"""Directories of seekable Zstandard files that executors write and read in parallel.

`data/` holds the files. `index/` is a Parquet table that maps each record's keys to its `file`,
`frame`, `offset` in the frame and `length`. The index also serves as the commit manifest: each task
attempt writes unique file names, and readers see only files from attempts that Spark committed. No
renames are needed, and a lost executor leaves at worst an orphaned file.

The directory must be on a file system accessible to both Spark and `pyarrow.fs`.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, count, groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaitkeeper.llm.seekable import CorruptFileError, SeekableReader, SeekableWriter
from gaitkeeper.operators.joins import get_shuffle_partitions
from gaitkeeper.sources import files
from gaitkeeper.tasks import Batches, map_batches

FRAME_BYTES = 256 << 10
FILE_BYTES = 1 << 30
_FRAMES_PER_READ = 16
_ROWS_PER_BATCH = 512

IndexEntry = dict[str, Any]


def write_bundles(
    df: DataFrame,
    encode: Callable[[Batches], Iterator[tuple[Sequence[Any], bytes]]],
    key_schema: str,
    bundle_dir: str,
    suffix: str,
    frame_bytes: int = FRAME_BYTES,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write the (keys, record) pairs that `encode` yields for each partition to a new directory.

    `key_schema` is the DDL schema of the keys. Sorting the file names preserves row order.
    """
    spark = df.sparkSession
    files.require_path_absent(spark, bundle_dir)
    data_dir = files.qualify_path(spark, f"{bundle_dir}/data")
    files.make_folder(spark, data_dir)
    schema = f"{key_schema}, file string, frame long, offset long, length long"
    arrow_schema = _arrow_schema(schema)

    def write_partition(
        records: Iterator[tuple[Sequence[Any], bytes]],
    ) -> Iterator[tuple]:
        fs, path = files.resolve_arrow_path(data_dir)
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex
        for file_number, first_record in zip(count(), records):
            file_name = f"{partition_id:07d}-{file_number:05d}-{attempt_id}{suffix}"
            with fs.open_output_stream(f"{path}/{file_name}", compression=None) as file:
                writer = SeekableWriter(file, frame_bytes)
                for key, record in chain([first_record], records):
                    yield *key, file_name, *writer.add(record), len(record)
                    if file.tell() >= file_bytes:
                        break
                writer.finish()

    index_df = map_batches(
        df,
        lambda batches: _to_record_batches(
            write_partition(encode(batches)), arrow_schema
        ),
        schema,
    )
    index_df.write.parquet(f"{bundle_dir}/index")


def read_index(
    spark: SparkSession, bundle_dir: str, keys_df: DataFrame | None = None
) -> DataFrame:
    """Read the index, optionally filtered by a null-safe semi join on all columns of `keys_df`."""
    index_df = spark.read.parquet(f"{bundle_dir}/index")
    if keys_df is None:
        return index_df
    keys_df = keys_df.distinct()
    aliases = [f"wanted_{name}" for name in keys_df.columns]
    join_conditions = [
        col(name).eqNullSafe(col(alias))
        for name, alias in zip(keys_df.columns, aliases)
    ]
    return index_df.join(keys_df.toDF(*aliases), join_conditions, "semi")


def read_records(
    index_df: DataFrame,
    bundle_dir: str,
    decode: Callable[[IndexEntry, bytes], tuple],
    schema: str,
) -> DataFrame:
    """Return one row, `decode(entry, record)`, per index entry, decompressing only their frames.

    Each entry also gets its record's `position` in the decompressed file, from the seek table.
    """
    data_dir = files.qualify_path(index_df.sparkSession, f"{bundle_dir}/data")
    arrow_schema = _arrow_schema(schema)

    def read_partition(batches: Batches) -> Iterator[tuple]:
        fs, path = files.resolve_arrow_path(data_dir)
        entries = chain.from_iterable(batch.to_pylist() for batch in batches)
        for file_name, file_entries in groupby(entries, itemgetter("file")):
            try:
                with fs.open_input_file(f"{path}/{file_name}") as file:
                    for entry, record in _iter_records(
                        SeekableReader(file), file_entries
                    ):
                        yield decode(entry, record)
            except CorruptFileError as error:
                raise CorruptFileError(f"{file_name}: {error}") from error

    # Fix the partition count to prevent coalescing: entries are far smaller than their records.
    frame_bucket = floor(col("frame") / _FRAMES_PER_READ)
    partitioned_df = index_df.repartition(
        get_shuffle_partitions(index_df), "file", frame_bucket
    )
    sorted_df = partitioned_df.sortWithinPartitions("file", "frame", "offset")
    return map_batches(
        sorted_df,
        lambda batches: _to_record_batches(read_partition(batches), arrow_schema),
        schema,
    )


def _iter_records(
    reader: SeekableReader, entries: Iterable[IndexEntry]
) -> Iterator[tuple[IndexEntry, bytes]]:
    for frame, frame_entries in groupby(entries, itemgetter("frame")):
        content = reader.frame(frame)
        for entry in frame_entries:
            start = entry["offset"]
            entry["position"] = reader.starts[frame] + start
            yield entry, content[start : start + entry["length"]]


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batches(rows: Iterator[tuple], schema: pa.Schema) -> Batches:
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema)
