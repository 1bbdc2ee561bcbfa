"""File utilities missing from the DataFrame API, for any file system configured in Spark."""

from __future__ import annotations

import functools
import json
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

import pyarrow.fs
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

STAGING_DIR = "_staged"
_SWAP_SUFFIX = ".next"
# Auxiliary files created by writers and file managers, plus partition folders, which Spark does read.
_IGNORABLE_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_(spark_|common_)?metadata|\..*\.crc|\.spark-staging-.*|\.DS_Store|_.*=.*"
)


class HiddenDataError(RuntimeError):
    """Raised when a folder contains hidden data files that Spark would silently skip."""


@functools.cache
def _get_hadoop_class(jvm: Any, name: str) -> Any:
    return getattr(jvm, f"org.apache.hadoop.fs.{name}")


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = _get_hadoop_class(spark._jvm, "Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Fail fast if an output path already exists, to avoid wasted computation."""
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def children(spark: SparkSession, folder: str) -> Iterator[str]:
    """Names of the entries directly in a folder; none if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if fs.exists(hadoop_path):
        statuses = fs.listStatusIterator(hadoop_path)
        while statuses.hasNext():
            yield statuses.next().getPath().getName()


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def require_no_hidden_data_files(
    spark: SparkSession, folder: str, pattern: str | None = None
) -> None:
    """Raise `HiddenDataError` if a folder contains data that Spark would silently skip.

    Spark skips names starting with an underscore or a dot. Empty files, checksums and commit markers
    do not count as data. With a `pattern`, only matching top-level files are checked.
    """
    fs, root = _resolve_hadoop_path(spark, folder)
    path_cls = _get_hadoop_class(spark._jvm, "Path")
    glob_prefix = (
        re.sub(r"[][{}*?\\]", r"\\\g<0>", root.toString())
        if fs.exists(root)
        else folder
    )
    glob_filter = _get_hadoop_class(spark._jvm, "GlobFilter")(pattern or "*")

    def is_hidden_data(status: Any) -> bool:
        entry_path = status.getPath()
        if _IGNORABLE_FILE_PATTERN.fullmatch(
            entry_path.getName()
        ) or not glob_filter.accept(entry_path):
            return False
        return (
            not (pattern and status.isDirectory())
            and size(spark, entry_path.toString()) > 0
        )

    while fs.globStatus(path_cls(f"{glob_prefix}/*")):
        for status in fs.globStatus(path_cls(f"{glob_prefix}/[_.]*")):
            if is_hidden_data(status):
                hidden_path = status.getPath().toString()
                raise HiddenDataError(
                    f"Spark would skip {hidden_path}; drop its leading underscore or dot"
                )
        if pattern:
            return
        glob_prefix += "/*"


def resolve_arrow_path(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Convert a `qualify_path` result to a PyArrow file system and path for use in Python tasks."""
    if folder.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), folder.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def write_json_document(
    spark: SparkSession, path: str, document: dict[str, Any]
) -> None:
    """Write a small JSON document so that readers see a complete version, either old or new.

    Object stores have no atomic rename, so a swap file is written first. While the primary file is
    missing or partially written, readers fall back to the swap file and it is not overwritten.
    """
    is_primary_valid = _try_read_json(spark, path) is not None
    for target in (path + _SWAP_SUFFIX, path) if is_primary_valid else (path,):
        write_bytes(spark, target, json.dumps(document).encode())


def read_json_document(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a document written by `write_json_document`, or return None if no valid copy exists."""
    document = _try_read_json(spark, path)
    return _try_read_json(spark, path + _SWAP_SUFFIX) if document is None else document


def _try_read_json(spark: SparkSession, path: str) -> dict[str, Any] | None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    try:
        with closing(fs.open(hadoop_path)) as stream:
            return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() in (
            "ChecksumException",
            "EOFException",
        ):
            return None
        raise


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named temporary folder and delete it on exit."""
    fs, temp_path = _resolve_hadoop_path(
        spark, f"{parent}/gaitkeeper-{uuid.uuid4().hex}"
    )
    fs.mkdirs(temp_path)
    try:
        yield fs.makeQualified(temp_path).toString()
    finally:
        fs.delete(temp_path, True)


@contextmanager
def staged_copy(rows: DataFrame, parent: str, format: str) -> Iterator[DataFrame]:
    """Stage the rows in the `STAGING_DIR` subfolder, yield the copy and delete it on success.

    The copy is retained on failure so that a later run can recover from it. The path is fixed so
    that the next copy overwrites it and subsequently erased rows do not remain in staging.
    """
    spark = rows.sparkSession
    fs, staging_path = _resolve_hadoop_path(spark, f"{parent}/{STAGING_DIR}")
    rows.write.save(
        staging_path.toString(), format, mode="overwrite", compression="snappy"
    )
    yield spark.read.load(staging_path.toString(), format, rows.schema)
    fs.delete(staging_path, True)
