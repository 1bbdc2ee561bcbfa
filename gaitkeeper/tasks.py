"""Helpers for running this package's Python code on Spark executors."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from gaitkeeper.sources import files
from gaitkeeper.sources.scratch import get_shared_folder

Batches = Iterator[pa.RecordBatch]

_PACKAGE = Path(__file__).resolve().parent
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to executors once per application, so it need not be installed there.

    If the package is running from an archive, it was already shipped with `--py-files`.
    """
    if spark.sparkContext in _shipped_contexts or not _PACKAGE.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    path = f"{get_shared_folder(spark)}/gaitkeeper-code-{uuid.uuid4().hex}.zip"
    files.write_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, path))
    _shipped_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this package to executors, then apply `func` with `mapInArrow`."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)
