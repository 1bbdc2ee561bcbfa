"""DataFrame helpers for projections, unions and running SQL rules."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from gaitkeeper.feeds import Landing, SensorFeed
from gaitkeeper.functions.quoting import identifier
from gaitkeeper.session import run_concurrently


def project(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select exactly these columns, in order, so that new columns cannot leak downstream.

    Names are resolved against the DataFrame. Otherwise a missing `user` column would resolve to
    the session's login name instead of raising an error.
    """
    return df.select([df[identifier(name)] for name in columns])


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Lowercase all column names to match the catalog."""
    names = [name.lower() for name in df.columns]
    if len(set(names)) < len(names):
        raise ValueError(f"columns differ only in case: {df.columns}")
    return df.toDF(*names)


def distinct_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the given columns and deduplicate, treating nulls as equal."""
    return project(df, columns).distinct()


def distinct_values(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of a key column."""
    return distinct_rows(df, [key]).dropna()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending `label_column` with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def report_per_sensor(
    landing: Landing, report_fn: Callable[[DataFrame, SensorFeed], DataFrame]
) -> DataFrame:
    """Run a report on the phone and device readings and union the results with a `feed` column."""
    sensors = landing.sensors()
    spark = landing.phones.sparkSession
    reports = run_concurrently(
        spark, lambda sensor: report_fn(sensors[sensor], sensor), list(sensors)
    )
    return union_with_label(
        "feed", {sensor.name: df for sensor, df in zip(sensors, reports)}
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `row_count` of each table."""
    counts = {
        name: df.agg(count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_with_label("table_name", counts)


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(column), lit(0))


def sum_by_key(key: str, dfs: Iterable[DataFrame]) -> DataFrame:
    """Sum all non-key columns per key, equivalent to an outer join of counts in one shuffle."""
    counts = union_all(dfs)
    sums = [total(name).alias(name) for name in counts.columns if name != key]
    return counts.groupBy(key).agg(*sums)


def run_sql(
    spark: SparkSession, statement: str, inputs: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a SQL query with its table names bound to the given DataFrames.

    The names are scoped to this statement, so existing session views are neither replaced nor
    required, and rules can run concurrently.
    """
    views = {name: f"input_{uuid.uuid4().hex}" for name in inputs}
    ctes = ", ".join(
        f"{identifier(name)} AS (TABLE {view})" for name, view in views.items()
    )
    body = statement.strip().removesuffix(";")
    try:
        for name, view in views.items():
            # Dropping a view uncaches its plan; the no-op filter keeps it distinct from the input's.
            inputs[name].filter(lit(True)).createTempView(view)
        return spark.sql(f"WITH {ctes} (\n{body}\n)" if views else body)
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)
