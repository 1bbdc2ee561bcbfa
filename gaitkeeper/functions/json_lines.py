"""Lenient parsing of JSON lines into typed columns using Spark's built-in functions.

Spark's JSON reader matches keys case-sensitively, rejects quoted numbers and ignores text after
the closing brace. The feeds need the opposite behaviour in all three cases:

- blank lines (only spaces and tabs) are dropped; other lines yield nulls unless exactly one object;
- keys match columns case-insensitively, and the last duplicate key takes precedence;
- quoted numbers are accepted, and a type mismatch nulls only the affected column.

Parsing dominates build time, so there is a *fast path* for valid objects with no escapes whose
values have their declared types, which covers nearly every line. A single regex validates such a
line and extracts its values. The remaining lines fall back to `from_json` with a map of strings.

The expressions are SQL strings so that DataFrames and catalog views can share them. They all
expect the raw text in a column named `line`.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame

from gaitkeeper.functions.quoting import identifier, literal

NOT_BLANK = r"(line LIKE '{%' OR line RLIKE r'[^ \t]')"

_FRACTION = r"(?:\.\d+)?+(?:[eE][+-]?\d+)?+"
_UNESCAPED = r'[^"\\\x00-\x1f]*'
_NUMBER = rf"-?(?!0\d)\d+{_FRACTION}"
_SCALAR = rf'(?:"{_UNESCAPED}"|{_NUMBER}|true|false|null)'
_FLAT_ARRAY = rf"\[{_SCALAR}(?:, ?{_SCALAR})*+\]"
_FLAT_OBJECT = rf'\{{"\w*": ?{_SCALAR}(?:, ?"\w*": ?{_SCALAR})*+\}}'

# Value patterns accepted by the fast path, by type. Integer lengths are capped to prevent overflow.
_FAST_PATH_PATTERNS = {
    "string": f'"{_UNESCAPED}"',
    "int": r"-?(?!0\d)\d{1,9}",
    "bigint": r"-?(?!0\d)\d{1,18}",
    "double": _NUMBER,
    "boolean": "true|false",
    "variant": f"{_FLAT_ARRAY}|{_FLAT_OBJECT}",
}
# Patterns that a value, quoted or not, must match to be cast on the fallback path.
_COERCIBLE_STRING_PATTERNS = {
    "int": r"\A-?\d+\z",
    "bigint": r"\A-?\d+\z",
    "double": rf"\A-?\d+{_FRACTION}\z",
    "boolean": r"\A(?:true|false)\z",
}


def json_entries_sql(json_sql: str) -> str:
    """Build SQL that parses a JSON object into ordered entries with a string `key` and `value`.

    The expression is null unless the input is exactly one object.
    """
    # Wrap the input in an array with a sentinel, which the parser reaches only after one complete
    # value. The sentinel is the input's own hash, so the input cannot contain it.
    items_sql = (
        f"""from_json(concat('[', {json_sql}, ',{{"', sha2({json_sql}, 256), '":0}}]'), """
        "'array<map<string, string>>', "
        "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))"
    )
    is_single_object = (
        f"size(items) = 2 AND get(map_keys(items[1]), 0) = sha2({json_sql}, 256)"
    )
    return _let_binding_sql(
        "items", items_sql, f"if({is_single_object}, map_entries(items[0]), NULL)"
    )


def prevent_filter_pushdown(value_sql: str) -> str:
    """Wrap a SQL expression so that the optimizer cannot push filters down past it.

    Each pushed-down filter would inline its own copy of the expression and parse the line again.
    The wrapping condition is always true, but Spark treats it as non-deterministic.
    """
    return f"if(spark_partition_id() >= 0, {value_sql}, NULL)"


def _let_binding_sql(name: str, value_sql: str, body_sql: str) -> str:
    """Build SQL that evaluates `value_sql` once and binds it to `name` within `body_sql`."""
    return f"transform(array({value_sql}), {name} -> {body_sql})[0]"


def _fast_path_regex(columns: Mapping[str, str]) -> str:
    """Build the fast-path regex, with one group per column that captures its last value."""
    key_patterns = [
        f"(?i:{name})" if re.fullmatch(r"(?a)\w+", name) else "(?!)" for name in columns
    ]
    member_patterns = [
        f'{key}": ?({_FAST_PATH_PATTERNS[data_type]}|null)'
        for key, data_type in zip(key_patterns, columns.values())
    ]
    unknown_key = "".join(f'(?!{key}")' for key in key_patterns) + r"\w+"
    member_patterns.append(
        f'{unknown_key}": ?(?:{_SCALAR}|{_FLAT_ARRAY}|{_FLAT_OBJECT})'
    )
    return r'\A\{(?:"(?:' + "|".join(member_patterns) + r')(?:, ?(?=")|(?=\})))*+\}\z'


def _extract_token_sql(name: str, data_type: str) -> str:
    """Build SQL that extracts a column's token from `members` on the fallback path."""
    token = "member.value"
    if data_type == "string":
        token = f"""concat('"', {token}, '"')"""
    elif data_type in _COERCIBLE_STRING_PATTERNS:
        token = f"if({token} NOT RLIKE {literal(_COERCIBLE_STRING_PATTERNS[data_type])}, '?', {token})"
    is_match = f"lower(member.key) = {literal(name.lower())}"
    last_match_sql = f"if({is_match}, coalesce({token}, 'null'), earlier)"
    return f"aggregate(members, '', (earlier, member) -> {last_match_sql})"


def _cast_token_sql(token: str, data_type: str) -> str:
    """Build SQL that casts a non-null token to `data_type`, yielding null if the cast fails."""
    if data_type == "string":
        return f"substr({token}, 2, length({token}) - 2)"
    return (
        f"try_parse_json({token})"
        if data_type == "variant"
        else f"try_cast({token} AS {data_type})"
    )


def _build_parse_projections(columns: Mapping[str, str]) -> list[list[str]]:
    """Build the successive projections that turn `line` into the output columns of `parse`.

    The fast and fallback paths both produce one token per column: the value in fast-path format,
    or an empty string if the key is missing.
    """
    value_exprs = []
    presence_exprs = []
    mismatch_exprs = ["false"]
    for position, (name, data_type) in enumerate(columns.items()):
        if data_type not in _FAST_PATH_PATTERNS:
            raise ValueError(f"column {name} has the unsupported type {data_type}")
        token = f"get(json_tokens, {position})"
        has_value = f"{token} NOT IN ('', 'null')"
        value_exprs.append(
            f"if({has_value}, {_cast_token_sql(token, data_type)}, NULL) AS {identifier(name)}"
        )
        presence_exprs.append(f"{token} != '' AS {identifier(name)}")
        if data_type != "string":
            mismatch_exprs.append(
                f"({has_value} AND {_cast_token_sql(token, data_type)} IS NULL)"
            )

    group_refs = "\t".join(f"${index}" for index in range(1, len(columns) + 1))
    fast_path_sql = f"regexp_replace(line, {literal(_fast_path_regex(columns))}, {literal(group_refs)})"
    tokens = ", ".join(
        _extract_token_sql(name, data_type) for name, data_type in columns.items()
    )
    fallback_sql = _let_binding_sql(
        "members",
        json_entries_sql("line"),
        f"if(members IS NULL, NULL, array({tokens}))",
    )
    coalesced_sql = r"coalesce(split(json_plain, '\t'), json_parsed)"
    return [
        [f"nullif({fast_path_sql}, line) AS json_plain"],
        [f"if(json_plain IS NULL, {fallback_sql}, NULL) AS json_parsed"],
        [f"{prevent_filter_pushdown(coalesced_sql)} AS json_tokens"],
        [
            f"struct({', '.join(value_exprs)}) AS record",
            f"struct({', '.join(presence_exprs)}) AS sent",
            "json_tokens IS NOT NULL AS is_object",
            f"{' OR '.join(mismatch_exprs)} AS ill_typed",
        ],
    ]


def parse(lines_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Parse the non-blank lines, keeping the input columns.

    Adds `record` (a struct of typed values), `sent` (a struct flagging which keys are present),
    `is_object`, and `ill_typed` (true if any value cannot be cast to its column's type).
    """
    parsed_df = lines_df.filter(NOT_BLANK)
    for projection in _build_parse_projections(columns):
        parsed_df = parsed_df.selectExpr("*", *projection)
    return parsed_df.select(
        *lines_df.columns, "record", "sent", "is_object", "ill_typed"
    )


def parse_rows(lines_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Return one typed row per non-blank line. Malformed lines yield all-null rows."""
    return parse(lines_df, columns).select("record.*")


def parse_valid_rows(lines_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Return one typed row per line that is a valid JSON object."""
    return parse(lines_df, columns).filter("is_object").select("record.*")


def parse_rows_sql(lines_sql: str, columns: Mapping[str, str]) -> str:
    """Build a SELECT statement equivalent to `parse_rows` over the subquery `lines_sql`."""
    statement = f"SELECT line FROM ({lines_sql}) WHERE {NOT_BLANK}"
    for projection in _build_parse_projections(columns):
        statement = f"SELECT *, {', '.join(projection)} FROM ({statement})"
    return f"SELECT record.* FROM ({statement})"
