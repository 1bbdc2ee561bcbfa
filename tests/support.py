"""Helpers for building small test inputs and comparing results as multisets of rows."""

import json
import math
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pytest

from gaitkeeper.feeds import CONSENT_COLUMN, FEEDS, Landing

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
}


class Stop(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stopping(owner, method, *, after=False, when=lambda *args, **kwargs: True):
    """Patch a method to raise Stop, before or after it runs, on calls that match `when`."""
    original = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if not when(*args, **kwargs):
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stop

    with mock.patch.object(owner, method, inject_failure):
        yield


def arrow_table(columns, rows):
    """Build an Arrow table from tuples or dicts, filling omitted values with null."""
    schema = pa.schema(
        [(name, ARROW_TYPES[data_type]) for name, data_type in columns.items()]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def frame(spark, schema, rows):
    """A DataFrame whose columns are those of a feed, or are given like "a int, b string"."""
    if isinstance(schema, str):
        return spark.createDataFrame(
            arrow_table(dict(map(str.split, schema.split(","))), rows)
        )
    return spark.createDataFrame(arrow_table(schema.columns, rows))


def customer(email, serial=None, consent=None, **others):
    return {"email": email, "serialnumber": serial, CONSENT_COLUMN: consent, **others}


def make_landing(spark, customers=(), phones=(), devices=()):
    feed_rows = zip(FEEDS, (customers, phones, devices))
    return Landing(*(frame(spark, feed, rows) for feed, rows in feed_rows))


def json_line(feed, row):
    record = row if isinstance(row, dict) else dict(zip(feed.columns, row))
    return json.dumps(
        {key: value for key, value in record.items() if value is not None}
    )


def write_lines(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def write_feeds(base_dir, customers, phones, devices):
    """Write each feed as JSON Lines to its own directory and return the directories by feed."""
    for feed, rows in zip(FEEDS, (customers, phones, devices)):
        write_lines(
            base_dir / feed.name / "upload/a.json",
            [json_line(feed, row) for row in rows],
        )
    return {feed: str(base_dir / feed.name) for feed in FEEDS}


def read_files(location):
    """Return the contents of every file under a location, keyed by path."""
    root = Path(urlparse(str(location)).path)
    return {path: path.read_bytes() for path in root.rglob("*") if path.is_file()}


def read_data_files(location):
    return {
        path: data
        for path, data in read_files(location).items()
        if path.name[:4] == "part"
    }


def row_multiset(rows):
    """Count occurrences of each row in a DataFrame or iterable of tuples. NaNs compare equal."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def _normalize_value(value):
    if isinstance(value, list):
        return tuple(value)
    return "NaN" if value != value else value


def run_duckdb(data_dir, query, **table_overrides):
    """Run a DuckDB query on a dataset's Parquet tables, optionally overridden by Arrow tables."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in table_overrides:
                connection.register(path.stem, table_overrides[path.stem])
            else:
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(query).to_arrow_table()


def assert_same_table(actual, expected):
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows, expected_rows = (
        row_multiset(zip(*table.to_pydict().values())) for table in (actual, expected)
    )

    def non_float_sort_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    extra = sorted((actual_rows - expected_rows).elements(), key=non_float_sort_key)
    missing = sorted((expected_rows - actual_rows).elements(), key=non_float_sort_key)
    assert extra == [
        tuple(pytest.approx(v, rel=1e-12) if isinstance(v, float) else v for v in row)
        for row in missing
    ]


def is_finite(value):
    return value is not None and math.isfinite(value)


def executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]
