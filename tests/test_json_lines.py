"""Tests for parsing raw JSON lines into typed columns. The malformed lines are synthetic."""

import json
import random
import re
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gaitkeeper.functions import json_lines
from gaitkeeper.functions.json_shapes import count_key_types
from tests.support import row_multiset, frame

COLUMNS = {"timestamp": "bigint", "x": "double", "user": "string", "n": "int"}
NULLS = (None, None, None, None)

CASES = {
    '{"timestamp": 1, "x": -0.5}': (1, -0.5, None, None),
    '{"timeStamp": 1655564444103, "X": 1}': (1655564444103, 1.0, None, None),
    '{"TIMESTAMP": 3, "timeStamp": 4}': (4, None, None, None),
    '{"x": 1, "x": null}': NULLS,
    '{"x": 1, "X": "n/a"}': NULLS,
    '{"timestamp": "", "x": 2.0}': (None, 2.0, None, None),
    '{"timestamp": "17", "x": "2e-3", "n": "-4"}': (17, 0.002, None, -4),
    '{"timestamp": 6, "extra": {"x": [1]}}': (6, None, None, None),
    '{"timestamp": 1.0, "n": 1e2}': NULLS,
    '{"timestamp": 9223372036854775808, "n": 2147483648}': NULLS,
    '{"timestamp": -9223372036854775808, "n": 2147483647}': (
        -(2**63),
        None,
        None,
        2**31 - 1,
    ),
    '{"timestamp": " 1", "x": "NaN", "n": "1\\n"}': NULLS,
    '{"timestamp": true, "x": {"value": 1}, "n": [1]}': NULLS,
    '{"\\u0075ser": " \\u00e9\\ud83d\\ude00\\"\\\\ "}': (None, None, ' é😀"\\ ', None),
    '\t {"user": 7} ': (None, None, "7", None),
    '{"user": ""}': (None, None, "", None),
    json.dumps({"trace": 'a\\"' * 50_000, "n": 1}): (None, None, None, 1),
    json.dumps({**dict.fromkeys(map(str, range(20_000)), [1]), "n": 2}): (
        None,
        None,
        None,
        2,
    ),
    '{"user": "null", "n": 999999999, "N": 1000000000}': (None, None, "null", 10**9),
    '{"user": "$1 \\t", "more": {"user": "inner"}}': (None, None, "$1 \t", None),
    "{}": NULLS,
}
MALFORMED = [
    "{bad",
    '{"n": 1',
    '{"n": 1} trailing',
    '{"n": 1}{"n": 2}',
    '{"n": 1},{"n": 2}',
    '{"n": 1}]',
    '{"n": 1},null]',
    '{"n": 1},{"n": 2}]',
    '{"n": 1,}',
    "{'n': 1}",
    '{"n": 1, "x": NaN}',
    '{"n": 01}',
    '[{"n": 1}]',
    "null",
    "42",
    " ",
]
BLANK = ["", "  ", "\t "]


def make_lines_df(spark, lines):
    return frame(spark, "line string", [(line,) for line in lines])


def test_parse_rows_returns_expected_typed_values(spark):
    parsed = json_lines.parse_rows(
        make_lines_df(spark, [*CASES, *BLANK, *MALFORMED]), COLUMNS
    )
    assert parsed.collect() == [*CASES.values(), *[NULLS] * len(MALFORMED)]


def test_parse_valid_rows_drops_malformed_lines(spark):
    lines_df = make_lines_df(spark, [*CASES, *BLANK, *MALFORMED])
    assert row_multiset(json_lines.parse_valid_rows(lines_df, COLUMNS)) == row_multiset(
        CASES.values()
    )


def test_count_key_types_distinguishes_quoted_values_from_other_json_types(spark):
    lines = [
        '{"a":"7", "B":7, "c":"true", "d":false, "e":"{}", "f":{}, "g":[], "h":null, "b":1e0}',
        json.dumps({"": 'x\\"' * 50_000}),
    ]
    key_types = count_key_types(make_lines_df(spark, [*lines, *MALFORMED]))
    assert {row.key: row.json_type for row in key_types.collect()} == {
        "": "string",
        "a": "string",
        "b": "number",
        "c": "string",
        "d": "boolean",
        "e": "string",
        "f": "object",
        "g": "array",
        "h": "null",
    }
    assert key_types.count() == 9 and key_types.filter("all_bigint").isEmpty()


def test_filter_does_not_reparse_json(spark, tmp_path):
    (tmp_path / "a.json").write_text("{}")
    parsed = json_lines.parse_rows(spark.read.text(str(tmp_path)).toDF("line"), COLUMNS)
    plan = (
        parsed.filter("x > 0 AND n > 0")
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert plan.count("from_json") == plan.count("regexp_replace") == 1


def test_count_key_types_aggregates_by_shape_before_parsing(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"n": 1}')
    key_types = count_key_types(spark.read.text(str(tmp_path)).toDF("line"))
    plan = key_types._jdf.queryExecution().optimizedPlan().toString()
    pre_aggregate_plan = plan.rpartition("Aggregate")[2].partition("\n")[2]
    assert plan.count("from_json") == 1 and "from_json" not in pre_aggregate_plan


def test_rejects_unsupported_column_types():
    with pytest.raises(ValueError, match="unsupported"):
        json_lines.parse_rows_sql("SELECT '{}' AS line", {"born": "date"})


def parse_typed_row(line):
    try:
        pairs = json.loads(
            line, object_pairs_hook=tuple, parse_int=str, parse_float=str
        )
    except ValueError:
        return None, None
    values = {key.lower(): value for key, value in pairs if key.isascii()}
    n, x = (
        value if isinstance(value := values.get(key), str) else "" for key in ("n", "x")
    )
    return (
        int(n) if re.fullmatch("-?[0-9]+", n) and -(2**31) <= int(n) < 2**31 else None,
        float(x) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", x) else None,
    )


numbers = st.integers(-(2**33), 2**33) | st.floats(
    allow_nan=False, allow_infinity=False
)
scalars = st.none() | st.booleans() | numbers | numbers.map(str) | st.text(max_size=4)
keys = st.sampled_from(["n", "N", "x", "X", "other"])
members = st.lists(
    st.tuples(keys, scalars | st.lists(scalars) | st.dictionaries(keys, scalars))
)
objects = members.map(
    lambda pairs: "{" + ",".join(f'"{k}":{json.dumps(v)}' for k, v in pairs) + "}"
)
truncated_objects = st.builds(
    lambda text, length: text[:length], objects, st.integers(1, 30)
)


@settings(
    max_examples=10,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(objects | truncated_objects, min_size=40, max_size=60))
def test_parse_rows_matches_python_parser_on_random_lines(spark, lines):
    parsed = json_lines.parse_rows(
        make_lines_df(spark, lines), {"n": "int", "x": "double"}
    )
    assert parsed.collect() == [parse_typed_row(line) for line in lines]


class RawJsonNumber(str):
    """The original text of a JSON number."""


def parse_object_members(line):
    """Return the last value for each lowercased key, or None if the line is not a JSON object."""
    try:
        pairs = json.loads(
            line,
            object_pairs_hook=tuple,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
        )
    except ValueError:
        return None
    return (
        {key.lower(): value for key, value in pairs}
        if isinstance(pairs, tuple)
        else None
    )


@pytest.fixture(scope="module")
def near_misses():
    """Return JSON lines with one or two characters mutated, to fuzz the parser's fast paths."""
    rng = random.Random(0)
    valid_lines = [
        '{"user":"a,b:}","n":-10,"x":0.25,"X":1e3,"ok":true,"n":null}',
        '{"N": 2147483640, "app": {"n": 1, "os": "x"}, "goals": ["a", 2], "x": -0, "user": ""}',
        '{"big":922337203685477580,"x":100.5,"n":0}',
    ]
    lines = []
    for _ in range(20_000):
        line = rng.choice(valid_lines)
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(line) + 1)
            inserted = rng.choice(["", *'{}[]":,\\ \t019.-+eEnx'])
            line = line[:position] + inserted + line[position + rng.randint(0, 1) :]
        lines.append(line)
    return lines


def test_parse_matches_python_parser_on_mutated_lines(spark, near_misses):
    parsed = json_lines.parse(make_lines_df(spark, near_misses), COLUMNS)
    for row in parsed.select("line", "is_object", "sent", "record.*").collect():
        values = parse_object_members(row.line)
        assert row.is_object == (values is not None), row.line
        if row.is_object:
            assert (row.n, row.x) == parse_typed_row(row.line) and row.sent.n == (
                "n" in values
            )
            assert type(values.get("user")) is not str or row.user == values["user"]


def test_count_key_types_matches_python_parser_on_mutated_lines(spark, near_misses):
    json_types = {
        str: "string",
        RawJsonNumber: "number",
        bool: "boolean",
        list: "array",
        tuple: "object",
    }
    line_counts, not_bigint = Counter(), set()
    for line in near_misses:
        for key, value in (parse_object_members(line) or {}).items():
            key_type = key, json_types.get(type(value), "null")
            line_counts[key_type] += 1
            is_integer = key_type[1] == "number" and re.fullmatch("-?[0-9]+", value)
            if not (is_integer and -(2**63) <= int(value) < 2**63):
                not_bigint.add(key_type)
    assert row_multiset(
        count_key_types(make_lines_df(spark, near_misses))
    ) == row_multiset(
        (*key_type, count, key_type not in not_bigint)
        for key_type, count in line_counts.items()
    )
