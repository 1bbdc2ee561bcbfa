"""Tests for reading raw files. All file contents are synthetic."""

import json
from unittest import mock

import pytest

from gaitkeeper.feeds import CUSTOMER, DEVICE
from gaitkeeper.sources import files, intake, json_files, scratch
from gaitkeeper.sources.lakehouse import Lakehouse
from gaitkeeper.sources.landing import declare_landing, report_landing
from gaitkeeper.streaming.runtime import read_lines_stream
from tests.support import (
    Stop,
    row_multiset,
    read_data_files,
    read_files,
    frame,
    write_lines,
)

ARCHIVE_SCHEMA = "line_id bigint, delivery int, file_path string, line string"


@pytest.fixture
def tree(tmp_path):
    names = ["a.json", "b.txt", "c.JSON", "sub/d.json", "e.json/f.json", "day=1/g.json"]
    for index, name in enumerate(names):
        write_lines(tmp_path / "raw files" / name, [json.dumps({"N": index})])
    return tmp_path / "raw files"


def test_recursive_read_includes_all_depths_and_extensions(spark, tree):
    assert row_multiset(
        json_files.read_json_recursive(spark, str(tree), {"n": "int"})
    ) == row_multiset(zip(range(6)))


def test_glob_reads_only_matching_top_level_files(spark, tree):
    for name in ("unreadable.gz", "sub/unreadable.json.gz"):
        (tree / name).write_bytes(b"opening this would fail")
    for pattern, expected in {
        "*.json": [0],
        "*.json*": [0],
        "*.txt": [1],
        "*.csv": [],
    }.items():
        df = json_files.read_json_matching(spark, f"{tree}/", {"n": "int"}, pattern)
        assert row_multiset(df) == row_multiset(zip(expected))


@pytest.mark.parametrize(
    "name", ["_late.json", ".c.json", "_retry/b.json", "sub/deep/_d.txt"]
)
def test_hidden_data_file_raises_error_naming_its_path(spark, lakehouse, tree, name):
    for non_data_file in ("_SUCCESS", "sub/_temporary/0/part", "sub/.DS_Store"):
        write_lines(tree / non_data_file, ["no data"])
    (tree / ".keep").touch()
    assert json_files.read_lines(spark, str(tree)).count() == 6

    write_lines(tree / name, ["{}"])
    readers = [
        lambda: json_files.read_lines(spark, str(tree)),
        lambda: declare_landing(lakehouse, DEVICE, str(tree)),
        lambda: read_lines_stream(spark, str(tree)),
        lambda: json_files.read_json_matching(spark, str(tree), {"n": "int"}),
    ]
    if "/" in name:
        assert readers.pop()().count() == 1
    for read in readers:
        with pytest.raises(files.HiddenDataError, match=name.removesuffix("/b.json")):
            read()


def test_input_line_cannot_spoof_end_of_line_sentinel(spark, tmp_path):
    write_lines(
        tmp_path / "raw/a.json", ['{"n":1},{"end of line":0}] junk', '{"n":2},{"":0}]']
    )
    assert (
        json_files.read_json_recursive(spark, f"{tmp_path}/raw", {"n": "int"}).collect()
        == [(None,)] * 2
    )


def test_infers_schema_and_reads_records_across_multiple_paths(spark, tmp_path):
    write_lines(
        tmp_path / "a/1.json",
        ['{"Id": 1, "size": 1, "mixed": 1, "ok": true, "void": null}'],
    )
    write_lines(
        tmp_path / "b/deep/2.txt",
        [
            '{"ID": 2, "size": 2.5, "mixed": "1", "goals": ["walk"], "a.b": {"c": 1}}',
            "oops",
        ],
    )
    df = json_files.read_with_inferred_schema(
        spark, [str(tmp_path / "a"), str(tmp_path / "b")]
    )
    assert dict(df.dtypes) == {
        "a.b": "variant",
        "goals": "variant",
        "id": "bigint",
        "mixed": "string",
        "ok": "boolean",
        "size": "double",
        "void": "string",
    }
    values_df = df.selectExpr(
        "id", "size", "mixed", "ok", "variant_get(goals, '$[0]', 'string')"
    )
    assert row_multiset(values_df) == row_multiset(
        [(1, 1.0, "1", True, None), (2, 2.5, "1", None, "walk")]
    )


def test_landing_table_reads_source_files_in_place(spark, lakehouse, tmp_path):
    raw_dir = tmp_path / "it's raw"
    write_lines(
        raw_dir / "a.json", ['{"eMail": "a", "shareWithResearchAsOfDate": 0}', "", "{"]
    )
    files_before = read_files(raw_dir)
    declare_landing(lakehouse, CUSTOMER, str(raw_dir))
    redeclared = declare_landing(lakehouse, CUSTOMER, str(raw_dir))
    assert report_landing(CUSTOMER, redeclared) == {"rows": 2, "without_consent": 1}
    assert read_files(raw_dir) == files_before

    write_lines(raw_dir / "later/b.txt", ['{"email": "b"}'])
    emails_df = spark.newSession().sql(
        f"SELECT email FROM {lakehouse.database}.customer_landing"
    )
    assert row_multiset(emails_df) == row_multiset([("a",), (None,), ("b",)])
    assert lakehouse.read(CUSTOMER.landing).count() == 3


def test_redeclaring_landing_table_at_different_location_raises(lakehouse, tree):
    declare_landing(lakehouse, DEVICE, str(tree))
    with pytest.raises(FileExistsError, match="raw files"):
        declare_landing(lakehouse, DEVICE, str(tree / "sub"))


def test_validation_accounts_for_every_line(spark, lakehouse):
    lines = [
        '{"serialNumber": "A", "sensorReadingTime": "1"}',
        " ",
        "{",
        '{"distanceFromObject": 1.5}',
        '{"serialNumber": null, "sensorReadingTime": 1}',
    ]
    archive_df = frame(
        spark, ARCHIVE_SCHEMA, [(n, 1, "a.json", line) for n, line in enumerate(lines)]
    )
    assert row_multiset(
        intake.validate_feed(lakehouse, DEVICE, archive_df)
    ) == row_multiset(
        (n, "a.json", reason, lines[n])
        for n, reason in enumerate(["malformed", "bad_value", "missing_key"], 2)
    )
    assert lakehouse.read("step_trainer_accepted").collect() == [(1, "A", None)]

    incomplete_df = intake.judge_lines(archive_df.filter("line_id > 0"), DEVICE)
    with mock.patch.object(intake, "judge_lines", return_value=incomplete_df):
        with pytest.raises(intake.LineCountMismatch):
            intake.validate_feed(lakehouse, DEVICE, archive_df)


def test_append_delivery_adds_only_optional_columns_present_in_input(spark, lakehouse):
    table = lakehouse.table("deliveries")
    base_columns = ["delivery", *DEVICE.columns]
    deliveries = [
        ('{"serialNumber": "A", "other": 1}', base_columns),
        ('{"SIGNAL": null}', [*base_columns, "signal"]),
        ('{"firmware": "2.1"}', [*base_columns, "signal", "firmware"]),
    ]
    for delivery_id, (line, expected_columns) in enumerate(deliveries):
        files_before = read_data_files(table.location)
        lines_df = frame(spark, "line string", [(line,)])
        intake.append_delivery(
            table, DEVICE, delivery_id, lines_df, intake.OPTIONAL_DEVICE_COLUMNS
        )
        assert spark.table(table.name).columns == expected_columns
        assert files_before.items() <= read_data_files(table.location).items()
    assert row_multiset(
        table.read().select("serialnumber", "firmware")
    ) == row_multiset([("A", None), (None, None), (None, "2.1")])


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_workspace_cleans_up_only_its_own_files_and_databases(spark):
    session = spark.newSession()
    outer_lakehouse = Lakehouse.scratch(session)
    outer_lakehouse.table("kept").replace(session.range(2))
    files_before = read_files(scratch.get_shared_folder(session))
    with pytest.raises(Stop), scratch.workspace(session) as workspace_dir:
        inner_lakehouse = Lakehouse.scratch(session)
        inner_lakehouse.table("gone").replace(scratch.materialize(session.range(3)))
        assert read_data_files(workspace_dir)
        raise Stop
    assert read_files(scratch.get_shared_folder(session)) == files_before
    assert not session.catalog.databaseExists(inner_lakehouse.database)
    assert outer_lakehouse.read("kept").count() == 2


def test_cluster_without_checkpoint_dir_raises():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(session)
