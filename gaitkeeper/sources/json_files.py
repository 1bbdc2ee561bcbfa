"""Readers for folders of JSON Lines files, using a declared or inferred schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    nullif,
    replace,
    substring_index,
    when,
)

from gaitkeeper.functions import json_lines
from gaitkeeper.functions.json_shapes import count_key_types
from gaitkeeper.sources import files

MAX_INFERRED_COLUMNS = 2_000


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Recursively read files of any extension into `file_path` and `line` columns.

    Like all raw folder readers, this fails if there is a hidden data file that Spark would skip.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    for path in paths:
        files.require_no_hidden_data_files(spark, path)
    lines_df = spark.read.text(paths, recursiveFileLookup=True)
    return lines_df.select("_metadata.file_path", col("value").alias("line"))


def read_json_recursive(
    spark: SparkSession, paths: str | Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Parse every file under the paths into typed rows. See `json_lines` for the casting rules."""
    return json_lines.parse_rows(read_lines(spark, paths), columns)


def read_json_matching(
    spark: SparkSession,
    folder: str,
    columns: Mapping[str, str],
    pattern: str = "*.json",
) -> DataFrame:
    """Parse the folder's top-level files that match the glob pattern into typed rows.

    Both filters are pushed down to the file listing, so no other files are opened.
    """
    files.require_no_hidden_data_files(spark, folder, pattern)
    matching_df = spark.read.text(
        folder, recursiveFileLookup=True, pathGlobFilter=pattern
    )
    # Normalize local URIs, which Spark formats with either one or three slashes after the scheme.
    file_path = replace("_metadata.file_path", lit(":///"), lit(":/"))
    num_segments = files.qualify_path(spark, folder).rstrip("/").count("/") + 2
    top_level_df = matching_df.filter(
        substring_index(file_path, "/", num_segments) == file_path
    )
    return json_lines.parse_rows(top_level_df.toDF("line"), columns)


def infer_columns(lines_df: DataFrame) -> DataFrame:
    """Return `column_name`, `data_type` and non-null count (`filled`) per lowercased top-level key.

    Inference scans every line without sampling. Keys with mixed types fall back to string.
    """
    type_counts_df = count_key_types(lines_df).withColumn(
        "kind", nullif("json_type", lit("null"))
    )
    is_non_null = col("kind").isNotNull()
    unique_type = when(count("kind") == 1, F.max("kind"))
    data_type = (
        when((unique_type == "number") & bool_or("all_bigint"), "bigint")
        .when(unique_type == "number", "double")
        .when(unique_type == "object", "struct")
        .otherwise(coalesce(unique_type, lit("string")))
    )
    return type_counts_df.groupBy(col("key").alias("column_name")).agg(
        data_type.alias("data_type"),
        F.sum(when(is_non_null, col("lines")).otherwise(0)).alias("filled"),
    )


def infer_column_types(
    lines_df: DataFrame,
    max_columns: int = MAX_INFERRED_COLUMNS,
    filled_only: bool = False,
) -> dict[str, str]:
    """Infer the SQL type of each lowercased key, using variant for nested values.

    With `filled_only`, keys that are always null are excluded. Raises `ValueError` if there are more
    than `max_columns` keys, since a feed with dynamic keys needs an explicit schema.
    """
    columns_df = infer_columns(lines_df).filter(col("filled") >= int(filled_only))
    inferred_columns = columns_df.orderBy("column_name").take(max_columns + 1)
    if len(inferred_columns) > max_columns:
        raise ValueError(f"more than {max_columns} distinct keys; declare a schema")
    return {
        row.column_name: (
            "variant" if row.data_type in ("array", "struct") else row.data_type
        )
        for row in inferred_columns
    }


def read_with_inferred_schema(
    spark: SparkSession,
    paths: str | Sequence[str],
    max_columns: int = MAX_INFERRED_COLUMNS,
) -> DataFrame:
    """Read the JSON objects under the paths using the schema from `infer_column_types`."""
    lines_df = read_lines(spark, paths)
    return json_lines.parse_valid_rows(
        lines_df, infer_column_types(lines_df, max_columns)
    )
