"""Tests for the five jobs, full builds, restarts and incremental refreshes."""

import dataclasses

import pytest
from pyspark.sql.functions import col, lit

from gaitkeeper.audits.checks import (
    DataQualityError,
    check_no_pii_columns,
    validate_build,
)
from gaitkeeper.audits.stored_zones import check_consent, compute_expected_row_counts
from gaitkeeper.feeds import (
    CONSENT_COLUMN,
    CUSTOMER,
    CUSTOMER_CURATED,
    CUSTOMER_TRUSTED,
    DERIVED_TABLES,
    DEVICE_TRUSTED,
    FEEDS,
    PHONE_TRUSTED,
    TRAINING_TABLE,
    TRAINING_COLUMNS,
)
from gaitkeeper.functions.instants import DAY_MS
from gaitkeeper.operators.alignment import training_rows
from gaitkeeper.plans.build import (
    build,
    read_derived_tables,
    read_last_build_config,
    report_row_counts,
)
from gaitkeeper.plans.jobs import (
    DAY_COLUMN,
    STRICT_CONFIG,
    Period,
    BuildConfig,
    create_jobs,
)
from gaitkeeper.plans.refresh import DeliveryOutOfOrderError, apply_delivery
from gaitkeeper.plans.review import (
    choose_timestamp_bucket_count,
    read_rules,
    review_rules,
)
from gaitkeeper.sources.batched import BATCH_COLUMN, BatchLog
from gaitkeeper.sources.tables import Table, TableNotReady
from tests.datasets import CUSTOMERS, DEVICES, PHONES
from tests.support import (
    Stop,
    row_multiset,
    customer,
    read_data_files,
    executed_plan,
    read_files,
    frame,
    json_line,
    make_landing,
    stopping,
)

STRICT_ROW_COUNTS = [5, 4, 2, 5, 8]
STRICT_PAIRS = [(10, 2), (11, 3), (11, 3), (11, 7), (40, 2), (41, 3), (41, 3), (41, 7)]


@pytest.fixture
def landing(spark):
    return make_landing(spark, CUSTOMERS, PHONES, DEVICES)


def count_table_rows(lakehouse):
    return [df.count() for df in read_derived_tables(lakehouse).values()]


def pairs(lakehouse):
    return row_multiset(
        lakehouse.read(TRAINING_TABLE).select("distancefromobject", "x")
    )


def test_rebuild_with_new_config_overwrites_previous_build(spark, lakehouse, landing):
    landing_with_duplicate = make_landing(
        spark, CUSTOMERS + CUSTOMERS[:1], PHONES, DEVICES
    )
    for feeds, config, expected in [
        (landing, BuildConfig(cutoff=False), [5, 7, 3, 6, 14]),
        (landing, BuildConfig(device_gate=CUSTOMER_TRUSTED), [5, 4, 2, 6, 11]),
        (landing_with_duplicate, STRICT_CONFIG, [6, 7, 2, 5, 14]),
        (landing, STRICT_CONFIG, STRICT_ROW_COUNTS),
    ]:
        build(lakehouse, feeds, config)
        assert count_table_rows(lakehouse) == expected
        assert compute_expected_row_counts(
            feeds, read_last_build_config(lakehouse)
        ) == dict(zip(DERIVED_TABLES, expected))
    assert pairs(lakehouse) == row_multiset(STRICT_PAIRS)
    assert list(report_row_counts(lakehouse, landing).values()) == [
        7,
        10,
        9,
        *STRICT_ROW_COUNTS,
    ]


def test_interrupted_build_resumes_in_new_catalog(spark, lakehouse, landing):
    def is_device_table_commit(table, metadata, **changes):
        return DEVICE_TRUSTED in table.name and changes.get("finished")

    with stopping(Table, "_write_note", when=is_device_table_commit), pytest.raises(
        Stop
    ):
        build(lakehouse, landing)
    with pytest.raises(TableNotReady, match="not finished"):
        create_jobs()[4].run(lakehouse)
    with pytest.raises(ValueError, match="other rules"):
        build(lakehouse, landing, BuildConfig(cutoff=False), resume=True)

    committed_files = [
        read_files(lakehouse.location(name)) for name in DERIVED_TABLES[:3]
    ]
    for name in DERIVED_TABLES:
        spark.sql(f"DROP TABLE IF EXISTS {lakehouse.table(name).name}")
    assert list(build(lakehouse, landing, resume=True).values()) == [1, 1, 1, 2, 2]
    assert [
        read_files(lakehouse.location(name)) for name in DERIVED_TABLES[:3]
    ] == committed_files
    assert count_table_rows(lakehouse) == STRICT_ROW_COUNTS and pairs(
        lakehouse
    ) == row_multiset(STRICT_PAIRS)


def test_job_fails_when_input_table_is_missing(lakehouse, landing):
    with pytest.raises(TableNotReady, match=CUSTOMER_TRUSTED):
        create_jobs()[1].run(lakehouse, landing.tables())
    assert not read_files(lakehouse.location(PHONE_TRUSTED))


def test_training_table_excludes_pii_columns(lakehouse, landing):
    inputs = {
        DEVICE_TRUSTED: landing.devices.withColumn("Email", lit("ann@example.com")),
        PHONE_TRUSTED: landing.phones.withColumn("nickname", lit("ann")),
    }
    pii_leaking_job = dataclasses.replace(
        create_jobs()[4], rule=lambda devices, phones: devices
    )
    with pytest.raises(DataQualityError, match="email"):
        pii_leaking_job.run(lakehouse, inputs)
    assert not lakehouse.table(TRAINING_TABLE).is_ready()
    create_jobs()[4].run(lakehouse, inputs)
    assert tuple(lakehouse.read(TRAINING_TABLE).columns) == TRAINING_COLUMNS


def test_data_quality_checks_report_all_results(spark, landing):
    pii_df = frame(spark, "USER string, phone string", [("a", "1"), (None, "2")])
    tables = {TRAINING_TABLE: pii_df, "devices": landing.devices}
    assert row_multiset(
        validate_build(tables, {TRAINING_TABLE: 1, "devices": 9})
    ) == row_multiset(
        [
            (TRAINING_TABLE, 1, 2, "FAIL"),
            ("devices", 9, 9, "PASS"),
            ("pii_columns", 0, 1, "FAIL"),
        ]
    )
    assert row_multiset(
        check_no_pii_columns({"t": pii_df}, ["user", "Phone", "email"])
    ) == row_multiset(
        [
            ("t", "user", True, 1, "FAIL"),
            ("t", "Phone", True, 2, "FAIL"),
            ("t", "email", False, 0, "PASS"),
        ]
    )


@pytest.mark.parametrize(
    ("cutoff", "phones", "paired"), [(True, 6, 33), (False, 3, 30)]
)
def test_unfiltered_rows_fail_consent_check(landing, cutoff, phones, paired):
    customers_df, phones_df, devices_df = landing
    unfiltered_tables = [
        customers_df,
        phones_df,
        customers_df.limit(0),
        devices_df,
        training_rows(devices_df, phones_df),
    ]
    report = check_consent(
        dict(zip(DERIVED_TABLES, unfiltered_tables)),
        landing.customers,
        BuildConfig(cutoff),
    )
    assert [row[1:] for row in report.collect()] == [
        (7, 2, "FAIL"),
        (10, phones, "FAIL"),
        (0, 0, "PASS"),
        (9, 3, "FAIL"),
        (44, paired, "FAIL"),
    ]


@pytest.mark.parametrize(("serial", "finding"), [("A", (4, 2)), ("B", (2, 1))])
def test_training_row_requires_phone_owner_consent(spark, lakehouse, serial, finding):
    # Two customers, with shared or distinct serial numbers, have identical readings at the same
    # timestamp. One then opts out.
    customers = [customer("leaves", serial, 0), customer("stays", "A", 0)]
    readings = [(record["email"], 5, 1.0, None, float("nan")) for record in customers]
    build(lakehouse, make_landing(spark, customers, readings, [(5, "A", 90)]))
    report = check_consent(
        read_derived_tables(lakehouse), frame(spark, CUSTOMER, customers[1:])
    )
    assert report.collect()[-1] == (TRAINING_TABLE, *finding, "FAIL")


def test_daily_partitioned_build_prunes_partitions_and_counts_without_scanning(
    spark, lakehouse
):
    timestamps = [5, DAY_MS, DAY_MS + 1]
    phones = [("a", ts) for ts in timestamps]
    devices = [(ts, "A") for ts in [*timestamps, None]]
    feeds = make_landing(spark, [customer("a", "A", 0)], phones, devices)
    build(lakehouse, feeds)
    build(lakehouse, feeds, by_day=True)
    for path in read_data_files(lakehouse.root):
        if path.parent.name != "epoch_day=1":
            path.write_bytes(b"opening this would fail")
    assert list(report_row_counts(lakehouse, feeds).values()) == [
        1,
        3,
        4,
        1,
        3,
        1,
        4,
        3,
    ]

    files_before = read_data_files(lakehouse.location(TRAINING_TABLE))
    create_jobs()[4].run(
        lakehouse,
        partition_by=[DAY_COLUMN],
        append=True,
        period=Period(DAY_MS, DAY_MS + 1),
    )
    second_day_df = (
        lakehouse.read(TRAINING_TABLE)
        .filter("epoch_day = 1")
        .select("sensorreadingtime")
    )
    assert row_multiset(second_day_df) == {(DAY_MS,): 2, (DAY_MS + 1,): 1}
    assert (
        files_before.items()
        < read_data_files(lakehouse.location(TRAINING_TABLE)).items()
    )


def test_review_rejects_pii_leaks_and_outdated_rules_before_writing(lakehouse, landing):
    rules = read_rules()
    pii_leaking_rules = rules | {
        TRAINING_TABLE: rules[TRAINING_TABLE].replace("phone.x", "phone.user AS EMail")
    }
    with pytest.raises(DataQualityError, match="email"):
        review_rules(lakehouse, landing, rules, pii_leaking_rules)
    outdated_rules = rules | {PHONE_TRUSTED: rules[PHONE_TRUSTED].replace("<=", "<")}
    with pytest.raises(DataQualityError, match=PHONE_TRUSTED):
        review_rules(lakehouse, landing, outdated_rules, rules)
    assert not read_data_files(lakehouse.root)


def test_review_compares_full_rows_without_extra_shuffle(spark, parquet_lakehouse):
    # The customers and their readings are synthetic.
    public_consent_column = "sharewithpublicasofdate"
    nan = float("nan")
    customers = [
        customer("both", "s1", 0, **{public_consent_column: 2}),
        customer("research", "s2", 0),
        *[customer("public", "s3", **{public_consent_column: 0})] * 2,
    ]
    phones = [
        ("both", 1, 1.0, 1.0, 1.0),
        *[("both", 2, nan, None, -0.0)] * 2,
        ("research", 3, None, 1.0, 1.0),
        ("public", 3, 1.0, None, 1.0),
    ]
    devices = [
        (2, "s1", 5),
        (3, "s1", 6),
        (None, "s1", None),
        (4, "s2", 7),
        (None, "s3", 8),
    ]
    rules = read_rules()
    proposed_rules = {
        name: rule.replace(CONSENT_COLUMN, public_consent_column)
        for name, rule in rules.items()
    }
    databases_before = spark.catalog.listDatabases()
    feeds = make_landing(spark, customers, phones, devices)
    report = review_rules(parquet_lakehouse, feeds, rules, proposed_rules).drop(
        "rule_sql"
    )
    readings_report = report.filter(
        col("table_name").isin(PHONE_TRUSTED, DEVICE_TRUSTED, TRAINING_TABLE)
    )
    assert row_multiset(readings_report) == row_multiset(
        [
            (PHONE_TRUSTED, 4, 4, 2, 2),
            (DEVICE_TRUSTED, 4, 4, 1, 1),
            (TRAINING_TABLE, 3, 4, 2, 1),
        ]
    )
    assert count_table_rows(parquet_lakehouse) == [2, 4, 2, 4, 3]
    assert spark.catalog.listDatabases() == databases_before
    assert "Exchange hashpartitioning" not in executed_plan(readings_report)


@pytest.mark.parametrize(
    ("instant", "is_even"),
    [("id", True), ("0L", False), ("CAST(NULL AS BIGINT)", False)],
)
def test_review_skips_bucketing_when_timestamps_are_skewed(
    spark, landing, instant, is_even
):
    timestamps_df = spark.range(2_000_000).selectExpr(f"if(id % 4 = 0, id, {instant})")
    feeds = landing._replace(
        phones=timestamps_df.toDF("timestamp"),
        devices=timestamps_df.toDF("sensorreadingtime"),
    )
    assert (choose_timestamp_bucket_count(feeds) is not None) == is_even


def test_deliveries_backfill_resume_and_are_idempotent(spark, lakehouse):
    def make_delivery(*rows_by_feed):
        return {
            feed: frame(spark, "line string", [(json_line(feed, row),) for row in rows])
            for feed, rows in zip(FEEDS, rows_by_feed)
        }

    # Late-arriving data: one customer record arrives after its readings, and another customer's
    # first phone reading arrives after their device readings.
    first_delivery = make_delivery(CUSTOMERS[1:], PHONES[:7], DEVICES)
    second_delivery = make_delivery(CUSTOMERS[:1], PHONES[7:], [])
    assert apply_delivery(lakehouse, 1, first_delivery)
    assert lakehouse.read(CUSTOMER_CURATED).isEmpty()

    def is_device_table_write(log, batch, rows):
        return DEVICE_TRUSTED in log.name

    with stopping(
        BatchLog, "write", after=True, when=is_device_table_write
    ), pytest.raises(Stop):
        apply_delivery(lakehouse, 2, second_delivery)
    with pytest.raises(DeliveryOutOfOrderError):
        apply_delivery(lakehouse, 3, second_delivery)
    assert not apply_delivery(lakehouse, 1, first_delivery)
    assert apply_delivery(lakehouse, 2, second_delivery)

    files_before = read_files(lakehouse.root)
    assert not apply_delivery(lakehouse, 2, second_delivery)
    with pytest.raises(DeliveryOutOfOrderError):
        apply_delivery(lakehouse, 0, first_delivery)
    assert read_files(lakehouse.root) == files_before
    assert count_table_rows(lakehouse) == STRICT_ROW_COUNTS and pairs(
        lakehouse
    ) == row_multiset(STRICT_PAIRS)
    assert lakehouse.read(TRAINING_TABLE).select(BATCH_COLUMN).distinct().collect() == [
        (2,)
    ]
