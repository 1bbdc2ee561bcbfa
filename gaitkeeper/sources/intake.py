"""Raw line ingestion with validation, quarantine and schema evolution."""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    lit,
    schema_of_variant_agg,
    struct,
    try_variant_get,
    when,
)

from gaitkeeper.feeds import Feed
from gaitkeeper.functions import json_lines
from gaitkeeper.functions.quoting import identifier
from gaitkeeper.operators.frames import count_table_rows, union_with_label
from gaitkeeper.session import run_concurrently
from gaitkeeper.sources.json_files import infer_column_types
from gaitkeeper.sources.lakehouse import Lakehouse
from gaitkeeper.sources.scratch import materialize
from gaitkeeper.sources.tables import Table

logger = logging.getLogger(__name__)

# Lines read directly from files have no `line_id`.
ORIGIN_COLUMNS = ("line_id", "file_path")
# Fields sent by newer devices in addition to the declared schema.
OPTIONAL_DEVICE_COLUMNS = {"firmware": "string", "signal": "bigint"}
# Maps Spark's variant type names to SQL array element types.
_ELEMENT_TYPES = {
    "VOID": "string",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "BIGINT": "bigint",
    "DECIMAL": "double",
    "DOUBLE": "double",
}


class LineCountMismatch(RuntimeError):
    """Raised when the accepted, rejected and blank line counts do not sum to the input count."""


def judge_lines(archive_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse non-blank lines into typed columns, adding a `rejection` struct for invalid lines.

    The struct holds the raw line, its origin and the first applicable `reason`: `malformed` if the
    line is not a single JSON object, `bad_value` if a value cannot be cast to its numeric column
    type, or `missing_key` if a join key is missing or null.
    """
    has_missing_key = reduce(or_, (col("record")[key].isNull() for key in feed.keys))
    reason = (
        when(~col("is_object"), "malformed")
        .when(col("ill_typed"), "bad_value")
        .when(has_missing_key, "missing_key")
    )
    parsed_df = json_lines.parse(archive_df, feed.columns).withColumn("reason", reason)
    origin_columns = [name for name in ORIGIN_COLUMNS if name in archive_df.columns]
    rejection = when(
        col("reason").isNotNull(), struct(*origin_columns, "reason", "line")
    )
    return parsed_df.select(rejection.alias("rejection"), "record.*")


def validate_feed(lakehouse: Lakehouse, feed: Feed, archive_df: DataFrame) -> DataFrame:
    """Split a feed's lines into the `<feed>_accepted` and `<feed>_quarantine` tables.

    Accepted lines are stored as typed rows. Rejected lines are stored verbatim with their origin
    and returned. Raises `LineCountMismatch` if the accepted, rejected and blank line counts do not
    reconcile with the input.
    """
    accepted_table = lakehouse.table(f"{feed.name}_accepted")
    quarantine_table = lakehouse.table(f"{feed.name}_quarantine")
    is_valid = col("rejection").isNull()
    parsed_df = materialize(judge_lines(archive_df, feed))
    accepted_table.replace(parsed_df.filter(is_valid).select(*feed.columns))
    quarantine_table.replace(parsed_df.filter(~is_valid).select("rejection.*"))

    blank_count = count_if(~expr(json_lines.NOT_BLANK)).alias("blank")
    input_counts = archive_df.agg(count("*").alias("input"), blank_count).unpivot(
        [], None, "part", "lines"
    )
    output_counts = count_table_rows(
        {"accepted": accepted_table.read(), "rejected": quarantine_table.read()}
    )
    counts = dict(input_counts.union(output_counts).collect())
    if counts["accepted"] + counts["rejected"] + counts["blank"] != counts["input"]:
        raise LineCountMismatch(f"{feed.name}: {counts}")
    logger.info("%s: %s", feed.name, counts)
    return quarantine_table.read()


def validate_feeds(
    lakehouse: Lakehouse, archives: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Validate several feeds and return the union of their rejected lines, with a `feed` column."""
    feeds = list(archives)
    rejected_dfs = run_concurrently(
        lakehouse.spark,
        lambda feed: validate_feed(lakehouse, feed, archives[feed]),
        feeds,
    )
    return union_with_label(
        "feed", {feed.name: df for feed, df in zip(feeds, rejected_dfs)}
    )


def append_delivery(
    table: Table,
    feed: Feed,
    delivery: int,
    lines_df: DataFrame,
    optional_columns: Mapping[str, str],
) -> None:
    """Append a delivery's JSON objects, including optional columns present in at least one line."""
    objects_df = json_lines.parse(
        lines_df, {**feed.columns, **optional_columns}
    ).filter("is_object")
    flag_names = {name: f"sent_{index}" for index, name in enumerate(optional_columns)}
    presence_flags = [
        col("sent")[name].alias(flag) for name, flag in flag_names.items()
    ]
    typed_df = materialize(objects_df.select("record.*", *presence_flags))
    presence_row = typed_df.select(
        [bool_or(flag).alias(flag) for flag in flag_names.values()]
    ).first()
    present_columns = [name for name, flag in flag_names.items() if presence_row[flag]]
    table.append(
        typed_df.select(
            lit(delivery).alias("delivery"), *feed.columns, *present_columns
        )
    )


def parse_with_schema_evolution(
    lines_df: DataFrame, feed: Feed, table: Table | None = None
) -> DataFrame:
    """Parse JSON objects with the feed's schema, adding columns for undeclared keys with non-null values.

    New column types are inferred from all values. Homogeneous lists of scalars become arrays, and
    other nested values become variants. Columns already in `table` keep their existing types, and
    incompatible values become null.
    """
    existing_types = dict(table.read().dtypes) if table and table.is_ready() else {}
    inferred = infer_column_types(lines_df, filled_only=True)
    extra_types = {
        name: existing_types.get(name, dtype)
        for name, dtype in inferred.items()
        if name not in feed.columns
    }
    nested_columns = [
        name
        for name, dtype in extra_types.items()
        if dtype.startswith(("variant", "array"))
    ]
    parse_types = {
        **feed.columns,
        **extra_types,
        **dict.fromkeys(nested_columns, "variant"),
    }
    parsed_df = json_lines.parse_valid_rows(lines_df, parse_types)

    def get_column(name: str) -> Column:
        return parsed_df[identifier(name)]

    if new_nested_columns := [
        name for name in nested_columns if name not in existing_types
    ]:
        schemas = parsed_df.agg(
            *(schema_of_variant_agg(get_column(name)) for name in new_nested_columns)
        ).first()
        extra_types |= {
            name: _infer_nested_type(schema)
            for name, schema in zip(new_nested_columns, schemas)
        }
    logger.info("%s brings the undeclared keys %s", feed.name, extra_types)
    casts = {
        name: try_variant_get(get_column(name), "$", extra_types[name])
        for name in nested_columns
    }
    return parsed_df.withColumns(casts)


def _infer_nested_type(shape: str) -> str:
    array_match = re.fullmatch(r"ARRAY<([A-Z]+)[(),\d]*>", shape)
    element_type = _ELEMENT_TYPES.get(array_match[1]) if array_match else None
    return f"array<{element_type}>" if element_type else "variant"
