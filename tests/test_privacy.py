"""Tests for customer versions, consent withdrawals and erasure. All customers are fictional."""

import pytest

from gaitkeeper.audits.checks import DataQualityError
from gaitkeeper.feeds import (
    CUSTOMER,
    CUSTOMER_CURATED,
    CUSTOMER_TRUSTED,
    PRIVACY_REQUESTS,
    TRAINING_TABLE,
)
from gaitkeeper.plans.build import build, read_derived_tables
from gaitkeeper.privacy import lineage, requests
from gaitkeeper.privacy.withdrawals import apply_withdrawals
from gaitkeeper.sources.dataset import read_archives
from gaitkeeper.sources.tables import Table
from tests.support import (
    Stop,
    row_multiset,
    customer,
    read_data_files,
    read_files,
    frame,
    make_landing,
    stopping,
)


def test_withdrawal_ends_consent_and_later_consent_renews_it(spark):
    consents = [
        customer("a", None, 10),
        customer("a", None, 30),
        customer("b", None, 10),
    ]
    consents += [customer("c", None, 10)]
    readings = [(user, time) for user in "abc" for time in (9, 10, 19, 20, 29, 30)]
    customers, phones, _ = make_landing(spark, consents, readings)
    withdrawals = [
        (1, "a", "withdraw", 20),
        (2, "b", "withdraw", None),
        (3, "c", "withdraw", 10),
    ]
    consented_df = requests.filter_by_active_consent(
        phones, customers, frame(spark, PRIVACY_REQUESTS, withdrawals)
    )
    assert row_multiset(consented_df.select("user", "timestamp")) == row_multiset(
        [("a", 10), ("a", 19), ("a", 30)]
    )


def test_erasure_purges_data_files_and_logs_only_counts(spark, lakehouse):
    customers = [
        customer("gone", "A", 1),
        customer("gone", "B", 1),
        customer("stays", "A", 1),
    ]
    for name in (CUSTOMER_TRUSTED, CUSTOMER_CURATED):
        lakehouse.table(name).replace(frame(spark, CUSTOMER, customers))
    trusted_files = read_files(lakehouse.location(CUSTOMER_TRUSTED))
    privacy_requests = [
        (2, "gone", "erase"),
        (1, "gone", "erase"),
        (3, "STAYS", "erase"),
    ]
    privacy_requests = frame(
        spark,
        PRIVACY_REQUESTS,
        [*privacy_requests, (4, "stays", "access"), (5, None, "erase")],
    )

    with stopping(Table, "rewrite"), pytest.raises(Stop):
        requests.erase_customers(lakehouse, privacy_requests)
    assert lakehouse.read(CUSTOMER_CURATED).count() == 3
    requests.erase_customers(lakehouse, privacy_requests)

    data_paths = [
        str(path) for path in read_data_files(lakehouse.location(CUSTOMER_CURATED))
    ]
    assert [row.email for row in spark.read.json(data_paths).collect()] == ["stays"]
    log = lakehouse.read(requests.ERASURE_LOG)
    assert log.columns == ["request_id", "rows_removed"]
    assert row_multiset(log) == row_multiset([(1, 2), (2, 0), (3, 0), (5, 0)])
    assert read_files(lakehouse.location(CUSTOMER_TRUSTED)) == trusted_files

    files_before = read_files(lakehouse.root)
    requests.erase_customers(lakehouse, privacy_requests)
    assert read_files(lakehouse.root) == files_before


@pytest.mark.parametrize("by_day", [False, True])
def test_withdrawals_accumulate_and_recover_from_interrupted_run(
    spark, parquet_lakehouse, by_day
):
    lakehouse, times = parquet_lakehouse, (10, 20)
    landing = make_landing(
        spark,
        [customer("a", "S", 0), customer("b", "S", 0)],
        [(user, time, x) for user, x in (("a", 1.0), ("b", 2.0)) for time in times],
        [(time, "S", 90) for time in (*times, None)],
    )
    build(lakehouse, landing, by_day=by_day)

    def withdraw(email, timestamp):
        privacy_requests = frame(
            spark, PRIVACY_REQUESTS, [(1, email, "withdraw", timestamp)]
        )
        retracted = apply_withdrawals(lakehouse, landing, privacy_requests)
        return row_multiset(
            retracted.select("sensorreadingtime", "x", "copies_before", "copies_after")
        )

    def is_device_table(table, *args):
        return "step_trainer" in table.name

    with stopping(Table, "_fill", when=is_device_table), pytest.raises(Stop):
        withdraw("a", 20)
    assert withdraw("b", None) == row_multiset(
        [(10, 1.0, 2, 1), (10, 2.0, 2, 0), (20, 1.0, 2, 0), (20, 2.0, 2, 0)]
    )
    paths_per_table = [
        map(str, read_data_files(lakehouse.location(name)))
        for name in read_derived_tables(lakehouse)
    ]
    assert [spark.read.parquet(*paths).count() for paths in paths_per_table] == [
        2,
        1,
        1,
        1,
        1,
    ]

    files_before = read_files(lakehouse.root)
    assert not withdraw("a", 20) and read_files(lakehouse.root) == files_before


def test_record_lineage_fails_on_training_row_count_mismatch(
    spark, lakehouse, sample_dir
):
    lakehouse.table(TRAINING_TABLE).replace(spark.range(1))
    landing_with_origins = lineage.parse_landing_with_origins(
        read_archives(spark, sample_dir)
    )
    with pytest.raises(DataQualityError, match="training rows, not 1"):
        lineage.record_lineage(lakehouse, landing_with_origins)
