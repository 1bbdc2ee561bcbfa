"""Tests for table replace, append and rewrite, including crashes and missing catalog entries."""

import pytest
from pyspark.sql.functions import raise_error

from gaitkeeper.sources import batched, files
from gaitkeeper.sources.lakehouse import Lakehouse
from gaitkeeper.sources.tables import SchemaConflict, Table, TableNotReady
from tests.support import (
    Stop,
    row_multiset,
    read_data_files,
    read_files,
    frame,
    stopping,
    write_lines,
)


def make_numbers_df(spark, *values):
    return frame(spark, "n bigint", zip(values))


def drop_catalog_entry(table):
    table.spark.sql(f"DROP TABLE {table.name}")


def test_values_round_trip_through_compressed_json(spark, lakehouse):
    rows = [
        (None, None),
        ("", float("nan")),
        (' "é\\😀\n ', float("-inf")),
        ("007", 0.1 + 0.2),
    ]
    table = lakehouse.table("odd_trusted")
    table.replace(frame(spark, "user string, x double", rows))
    assert row_multiset(table.read()) == row_multiset(rows)
    assert {"".join(path.suffixes) for path in read_data_files(table.location)} == {
        ".json.snappy"
    }
    assert table.location.endswith("/trusted/odd_trusted")


def test_replace_removes_stale_files_without_affecting_other_tables(spark, lakehouse):
    table = lakehouse.table("a")
    other_table = lakehouse.table("ab")
    other_table.replace(make_numbers_df(spark, 9))
    table.replace(frame(spark, "old string", [("x",)]))
    stale_files = read_data_files(table.location)
    other_files = read_files(other_table.location)
    for _ in range(2):
        table.replace(make_numbers_df(spark, 1, 2))
    assert spark.table(table.name).columns == ["n"] and row_multiset(
        table.read()
    ) == row_multiset([(1,), (2,)])
    assert not stale_files.keys() & read_data_files(table.location).keys()
    assert read_files(other_table.location) == other_files


def test_replace_drops_stale_partitions_in_dynamic_overwrite_mode(spark, lakehouse):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    table = Lakehouse(session, lakehouse.database, lakehouse.root).table(
        "t", partition_by=["day"]
    )
    for day in (1, 2):
        table.replace(frame(session, "n int, day int", [(0, day)]))
    assert table.read().collect() == [(0, 2)]
    assert {path.parent.name for path in read_data_files(table.location)} == {"day=2"}


@pytest.mark.parametrize("write", [Table.replace, Table.append, Table.rewrite])
def test_write_rejects_location_containing_unrelated_files(
    spark, lakehouse, tmp_path, write
):
    write_lines(tmp_path / "raw/data/a.json", ["{}"])
    files_before = read_files(tmp_path / "raw")
    locations = {"t": f"{tmp_path}/raw"}
    misconfigured_lakehouse = Lakehouse(
        spark, lakehouse.database, lakehouse.root, locations=locations
    )
    with pytest.raises(FileExistsError):
        write(misconfigured_lakehouse.table("t"), make_numbers_df(spark, 1))
    assert read_files(tmp_path / "raw") == files_before


def test_replace_does_not_drop_managed_table_with_same_name(spark, lakehouse):
    table = lakehouse.table("theirs")
    make_numbers_df(spark, 1).write.saveAsTable(table.name)
    with pytest.raises(FileExistsError):
        table.replace(make_numbers_df(spark, 2))
    assert table.read().collect() == [(1,)]


def test_replace_can_read_from_target_table(spark, lakehouse):
    table = lakehouse.table("t")
    table.replace(make_numbers_df(spark, 1))
    table.replace(table.read().selectExpr("n", "n + 1 AS m"))
    assert table.read().collect() == [(1, 2)]


def test_incomplete_table_is_unreadable_and_failed_replace_preserves_data(
    spark, lakehouse
):
    table = lakehouse.table("t")
    failing_df = spark.range(1).select(
        raise_error("disk on fire").cast("int").alias("n")
    )
    with pytest.raises(TableNotReady, match="does not exist"):
        table.read()
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(failing_df)
    with pytest.raises(TableNotReady, match="not finished"):
        table.read()
    table.replace(make_numbers_df(spark, 1))
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(failing_df)
    assert (
        table.read().collect()
        == spark.newSession().table(table.name).collect()
        == [(1,)]
    )
    table.replace(make_numbers_df(spark, 2))
    assert table.read().collect() == [(2,)]


def test_size_avoids_table_scan_until_rows_are_appended(spark, lakehouse):
    table = lakehouse.table("t")
    table.replace(make_numbers_df(spark, 1, 2))
    with stopping(Table, "read"):
        assert table.size() == 2
    table.append(make_numbers_df(spark, 3))
    assert table.size() == 3


def test_append_preserves_existing_files_when_catalog_entry_is_missing(
    spark, lakehouse
):
    table = lakehouse.table("t")
    table.append(make_numbers_df(spark, 1))
    files_before = read_data_files(table.location)
    drop_catalog_entry(table)
    table.append(make_numbers_df(spark, 1))
    assert table.read().collect() == [(1,), (1,)]
    assert files_before.items() < read_data_files(table.location).items()
    assert all(
        path.name.endswith(".json.snappy") for path in read_data_files(table.location)
    )


def test_append_matches_columns_by_name_and_rejects_type_changes(spark, lakehouse):
    table = lakehouse.table("t")
    table.append(frame(spark, "a int, b string", [(1, "x")]))
    table.append(frame(spark, "c double, A int", [(0.5, 2)]))
    with pytest.raises(SchemaConflict, match="is int, not string"):
        table.append(frame(spark, "a string, d int", [("3", 4)]))
    drop_catalog_entry(table)
    assert row_multiset(table.read()) == row_multiset([(1, "x", None), (2, None, 0.5)])


def test_partitions_are_registered_and_pruned(spark, lakehouse):
    table = lakehouse.table("t", partition_by=["day"])
    table.append(frame(spark, "day bigint, n int", [(-1, 1), (7, 2)]))
    drop_catalog_entry(table)
    table.append(frame(spark, "day bigint, n int, m int", [(7, 3, 0), (8, 4, 0)]))
    partitions_df = spark.sql(f"SHOW PARTITIONS {table.name}")
    assert row_multiset(partitions_df) == row_multiset(
        [("day=-1",), ("day=7",), ("day=8",)]
    )
    for path in read_data_files(table.location):
        if path.parent.name != "day=7":
            path.write_bytes(b"opening this would fail")
    assert row_multiset(
        table.read().filter("day = 7").select("n", "m")
    ) == row_multiset([(2, None), (3, 0)])


@pytest.mark.parametrize(
    ("method", "options", "expected"),
    [
        ("_write_note", {}, [1, 2]),
        ("_install", {}, [2]),
        ("_point_to", {"after": True}, [2]),
        (
            "_point_to",
            {"when": lambda table, path, metadata: path == table.data_path},
            [2],
        ),
        ("_install", {"after": True}, [2]),
    ],
)
def test_rewrite_is_atomic_when_interrupted(
    spark, lakehouse, method, options, expected
):
    table = lakehouse.table("t")
    table.replace(make_numbers_df(spark, 1, 2))
    with stopping(Table, method, **options), pytest.raises(Stop):
        table.rewrite(table.read().filter("n > 1"))
    assert row_multiset(spark.newSession().table(table.name)) in (
        row_multiset([(1,), (2,)]),
        row_multiset([(2,)]),
    )
    drop_catalog_entry(table)
    assert row_multiset(table.read()) == row_multiset(zip(expected))

    table.recover()
    table.rewrite(table.read().filter("n > 1").union(make_numbers_df(spark, 3)))
    assert row_multiset(table.read()) == row_multiset([(2,), (3,)])
    assert {path.parent.name for path in read_data_files(table.location)} == {"data"}


def test_replayed_batch_overwrites_previous_attempt(spark, lakehouse):
    log = lakehouse.batch_log("t", "n bigint")
    assert log.rows().isEmpty()
    log.write(0, make_numbers_df(spark, 1))
    log.write(1, make_numbers_df(spark, 7, 8))
    drop_catalog_entry(log)
    assert log.write(1, make_numbers_df(spark, 2)).collect() == [(2,)]
    assert row_multiset(log.rows()) == row_multiset([(1,), (2,)]) and log.before(
        1
    ).collect() == [(1,)]


def test_batch_log_rejects_unpartitioned_table(spark, lakehouse):
    lakehouse.table("t").replace(make_numbers_df(spark, 1))
    with pytest.raises(SchemaConflict, match="partitioned"):
        lakehouse.batch_log("t", "n bigint")


@pytest.mark.parametrize(
    ("method", "options"),
    [
        ("_swap", {}),
        ("_install", {}),
        ("_fill", {"after": True}),
        (
            "_write_note",
            {"when": lambda table, metadata, **changes: changes.get("staged") is False},
        ),
        ("write", {"after": True}),
    ],
)
def test_batch_is_merged_exactly_once_regardless_of_failure_point(
    spark, lakehouse, monkeypatch, method, options
):
    monkeypatch.setattr(batched, "COMPACT_EVERY", 3)
    table = lakehouse.merged_table("t", "n bigint", "SELECT sum(n) AS n FROM changes")
    for batch_id in range(3):
        table.write(batch_id, make_numbers_df(spark, 10**batch_id))
    with stopping(batched.BatchLog, method, **options), pytest.raises(Stop):
        table.write(3, make_numbers_df(spark, 1_000))
    assert table.rows().first().n in (111, 1_111)
    drop_catalog_entry(table.log)
    table.write(3, make_numbers_df(spark, 1_000))
    assert row_multiset(table.log.read()) == row_multiset([(111, 2), (1_000, 3)])
    assert spark.newSession().table(table.name).collect() == [(1_111,)]

    spark.sql(f"DROP DATABASE {lakehouse.database} CASCADE")
    assert Lakehouse(spark, lakehouse.database, lakehouse.root).read("t").collect() == [
        (1_111,)
    ]


def test_small_batches_do_not_trigger_compaction_of_large_log(
    spark, lakehouse, monkeypatch
):
    monkeypatch.setattr(batched, "COMPACT_EVERY", 2)
    table = lakehouse.merged_table("t", "n bigint", "SELECT DISTINCT n FROM changes")
    table.write(0, spark.range(50_000).toDF("n"))
    for path, content in read_data_files(table.log.location).items():
        path.write_bytes(b"opening this would fail".ljust(len(content)))
    files_before = read_data_files(table.log.location)
    for batch_id in range(1, 5):
        table.write(batch_id, make_numbers_df(spark, batch_id))
    new_files = read_data_files(table.log.location).items() - files_before.items()
    assert 0 < sum(len(content) for _, content in new_files) < 200


def test_json_document_recovers_from_interrupted_swap(spark, tmp_path):
    path = str(tmp_path / "record")
    assert files.read_json_document(spark, path) is None
    (tmp_path / "record.next").write_text('{"n": ')
    assert files.read_json_document(spark, path) is None
    (tmp_path / "record.next").write_text('{"n": 1}')
    assert files.read_json_document(spark, path) == {"n": 1}
    files.write_json_document(spark, path, {"n": 2})
    assert files.read_json_document(spark, path) == {"n": 2}


@pytest.mark.parametrize("torn", ["", '{"n": ', '{"n": 7}' + " " * 2_000], ids=len)
def test_corrupt_json_document_falls_back_to_backup_copy(spark, tmp_path, torn):
    path = str(tmp_path / "record")
    for n in (1, 2):
        files.write_json_document(spark, path, {"n": n})
    (tmp_path / "record").write_text(torn)
    assert files.read_json_document(spark, path) == {"n": 2}
    files.write_json_document(spark, path, {"n": 3})
    assert files.read_json_document(spark, path) == {"n": 3}
