"""Shared scratch storage that is accessible to all executors and survives executor loss."""

from __future__ import annotations

import functools
import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from gaitkeeper.functions.quoting import identifier, literal
from gaitkeeper.session import setting
from gaitkeeper.sources import files

SCRATCH_DATABASE_PREFIX = "gaitkeeper_scratch_"
_WORKSPACE_CONF = "spark.gaitkeeper.workspace"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Tracked per thread so that a concurrent job's results never land in this job's intermediates folder.
_intermediates_folder: ContextVar[str] = ContextVar("steps_folder", default="")


@functools.cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return a process-local temporary folder that is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="gaitkeeper-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return Path(_get_local_temp_folder().name).as_uri()


@contextmanager
def workspace(spark: SparkSession) -> Iterator[str]:
    """Create a temporary folder for scratch files and delete it on exit.

    Scratch files can contain personal data, so jobs should clean them up. DataFrames created in
    this context may depend on those files, so write or display results before it exits.
    """
    with files.temporary_folder(spark, get_shared_folder(spark)) as folder:
        try:
            with setting(spark, _WORKSPACE_CONF, folder):
                yield folder
        finally:
            for database in spark.catalog.listDatabases(f"{SCRATCH_DATABASE_PREFIX}*"):
                if f"/{posixpath.basename(folder)}/" in database.locationUri:
                    spark.sql(f"DROP DATABASE {identifier(database.name)} CASCADE")


@contextmanager
def passing_steps(spark: SparkSession) -> Iterator[None]:
    """Clean up all intermediate data that the current thread produces in this context.

    Shuffle files are deleted after each query, and intermediate tables on exit. Disks then only
    need capacity for the largest shuffle rather than all shuffles combined.
    """
    with files.temporary_folder(spark, get_shared_folder(spark)) as folder:
        token = _intermediates_folder.set(folder)
        try:
            with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
                yield
        finally:
            _intermediates_folder.reset(token)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the active intermediates folder or workspace, else the shared folder."""
    folder = (
        _intermediates_folder.get()
        or spark.conf.get(_WORKSPACE_CONF, "")
        or get_shared_folder(spark)
    )
    return f"{folder}/gaitkeeper-{purpose}-{uuid.uuid4().hex}"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits. Lineage is preserved to recompute lost partitions."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate a DataFrame's lineage by writing it to scratch storage and reading it back.

    Unlike a checkpoint, the Parquet copy gives the optimizer accurate size statistics and supports
    fast counts and column pruning.
    """
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, "rows"))


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with the row count observed during the write."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, count("*").alias("rows")))
    return materialized_df, observation.get["rows"]


def materialize_bucketed(rows: DataFrame, key: str, buckets: int) -> DataFrame:
    """Materialize a DataFrame bucketed by `key`, so joins and aggregations on it avoid a shuffle.

    Spark reads bucketing metadata only from the catalog, so a table is registered and then dropped
    once its files have been listed.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    database = SCRATCH_DATABASE_PREFIX + uuid.uuid4().hex
    spark.sql(f"CREATE DATABASE {database} LOCATION {literal(f'{path}/_database')}")
    try:
        writer = rows.repartition(buckets, key).write.bucketBy(buckets, key)
        writer.saveAsTable(
            f"{database}.rows", "parquet", path=f"{path}/data", compression="zstd"
        )
        return spark.table(f"{database}.rows")
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute`, cleaning up intermediate data with `passing_steps`."""
    return materialize_results(spark, lambda: [compute()])[0]


def materialize_results(
    spark: SparkSession, compute: Callable[[], Sequence[DataFrame]]
) -> list[DataFrame]:
    """Materialize each DataFrame returned by `compute`. See `materialize_result`."""
    path = new_scratch_path(spark, "rows")
    with passing_steps(spark):
        return [
            _write_and_reload(df, f"{path}-{index}")
            for index, df in enumerate(compute())
        ]


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
