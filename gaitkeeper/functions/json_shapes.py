"""Profiling of keys and value types in JSON lines, without a declared schema.

Billions of lines share a few dozen shapes, so values are first replaced with placeholders of the
same type and only the distinct results are parsed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_and,
    col,
    count,
    expr,
    get,
    lit,
    lower,
    posexplode,
    regexp_replace,
    reverse,
    substr,
    substring,
    transform,
    when,
)

from gaitkeeper.functions.json_lines import prevent_filter_pushdown, json_entries_sql
from gaitkeeper.functions.quoting import literal

# Matches the next key with a simple string or numeric value. Each match is anchored to the previous
# one, so it never starts inside a string. The line is unchanged from the first unsupported value on.
_NEXT_VALUE = (
    r'\G(?<keys>(?:[^"\d-]*"\w*": ?)++)'
    r'(?:(?<quote>")[^"\\\x00-\x1f]*"|-?(?!0\d)\d{1,18}(?:(?<point>\.)\d+)?(?=[,}]))'
)
_VALUE_PLACEHOLDER = "${keys}${quote}1${point}1${quote}"
_STRING = r'"((?:[^"\\]++|\\.)*+)"'


def count_key_types(
    lines_df: DataFrame, by: Sequence[str] = (), fold_case: bool = True
) -> DataFrame:
    """Count the `lines` that are JSON objects by top-level `key` and `json_type`.

    For duplicate keys within a line, only the last value is counted. `all_bigint` is true if all
    values in the group are integer literals that fit in 64 bits.
    """
    shape = regexp_replace("line", _NEXT_VALUE, _VALUE_PLACEHOLDER).alias("line")
    shapes_df = lines_df.groupBy(*by, shape).agg(count("*").alias("lines"))
    # Parsing values as strings would make 7 and "7" indistinguishable, so prefix every JSON string
    # with "s" first. A value's first character then identifies its type.
    prefixed_sql = f"""regexp_replace(line, {literal(_STRING)}, '"s$1"')"""
    entries = expr(prevent_filter_pushdown(json_entries_sql(prefixed_sql)))
    keys = transform(
        "members", lambda member: lower(member.key) if fold_case else member.key
    )
    members_df = (
        shapes_df.withColumn("members", reverse(entries))
        .withColumn("keys", keys)
        .select("*", posexplode("keys").alias("position", "key"))
    )
    is_last = array_position("keys", col("key")) == col("position") + 1

    value = get("members", "position")["value"]
    first_char = substring(value, 1, 1)
    json_type = (
        when(value.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char == "[", "array")
        .when(first_char == "{", "object")
        .otherwise("number")
    )
    is_bigint = when(value.rlike(r"\A-?\d+\z"), value.try_cast("bigint")).isNotNull()
    return (
        members_df.filter(is_last)
        .groupBy(*by, substr("key", lit(2)).alias("key"), json_type.alias("json_type"))
        .agg(F.sum("lines").alias("lines"), bool_and(is_bigint).alias("all_bigint"))
    )
