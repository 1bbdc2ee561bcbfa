"""Column expressions for reading documents and for adding results to them."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

DOC_KEY_TYPE = "struct<doc_id:bigint,text_hash:bigint>"


def doc_id() -> Column:
    """Return the document ID cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the document text, or an empty string if it is null."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return the document text as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def doc_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same ID.

    Its type exactly matches that of stored keys, avoiding a cast and an extra shuffle in joins.
    """
    return struct(doc_id(), xxhash64(text_or_empty())).cast(DOC_KEY_TYPE)


def wrap_rows(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add `columns`."""
    aliased_cols = [column.alias(name) for name, column in columns.items()]
    return docs.select(struct("*").alias("row"), *aliased_cols)


def unwrap_rows(df: DataFrame, *added_cols: str) -> DataFrame:
    """Flatten the `row` struct and append `added_cols`, replacing any columns of the same name."""
    rename_map = {f"{name}_{uuid.uuid4().hex}": name for name in added_cols}
    flattened_df = df.select(
        "row.*", *(col(name).alias(alias) for alias, name in rename_map.items())
    )
    return flattened_df.drop(*added_cols).withColumnsRenamed(rename_map)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    The optimizer would otherwise inline the expression into the lambdas that use it, so it would
    be re-evaluated for every array element.
    """
    return transform(array(value), lambda x: body(x))[0]


def index_range(count: Column) -> Column:
    """Return the array [0, ..., count - 1], or an empty array unless `count` is positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample of up to `max_rows` rows. Expects one row per `doc_id`."""
    return df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
