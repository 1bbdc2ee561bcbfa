"""End-to-end CLI tests, from raw files to validated tables and models."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gaitkeeper.cli import main, make_parser
from gaitkeeper.feeds import (
    CUSTOMER,
    CUSTOMER_CURATED,
    CUSTOMER_TRUSTED,
    DEVICE,
    PHONE,
    PRIVACY_REQUESTS,
    TRAINING_TABLE,
)
from gaitkeeper.plans.jobs import create_jobs
from tests.datasets import CUSTOMERS, DEVICES, PHONES
from tests.support import (
    row_multiset,
    read_data_files,
    read_files,
    frame,
    json_line,
    write_feeds,
    write_lines,
)


@pytest.fixture
def run(lakehouse):
    return lambda *argv: main(
        ["--database", lakehouse.database, "--root", lakehouse.root, *argv]
    )


@pytest.fixture
def raw(tmp_path):
    """Write each feed as JSON Lines and return the CLI option for its directory, keyed by feed."""
    feed_dirs = write_feeds(tmp_path / "raw", CUSTOMERS, PHONES, DEVICES)
    return {
        feed: f"--{feed.name.replace('_', '-')}={path}"
        for feed, path in feed_dirs.items()
    }


def test_declare_build_check_and_erase(run, raw, lakehouse, tmp_path, capsys):
    raw_files_before = read_files(tmp_path / "raw")
    assert run("build") == 1
    assert (
        run("declare", *raw.values()) == run("build") == run("build", "--resume") == 0
    )
    assert read_files(tmp_path / "raw") == raw_files_before

    assert run("validate", "customer_landing=7", f"{TRAINING_TABLE}=8") == 0
    capsys.readouterr()
    assert (
        run(
            "validate",
            "customer_landing=1",
            "customer_trusted=1",
            f"{TRAINING_TABLE}=8",
        )
        == 1
    )
    stdout = capsys.readouterr().out
    assert stdout.count("FAIL") == stdout.count("PASS") == 2

    assert run("validate") == run("check-consent") == 0
    assert run("check-not-null") == 1
    assert (
        run("check-not-null", "customer_trusted=sharewithresearchasofdate,serialnumber")
        == 0
    )
    assert run("check-no-pii") == 0
    assert run("check-no-pii", "--forbid", "serialNumber") == 1

    write_lines(
        tmp_path / "desk/a.json",
        [json_line(PRIVACY_REQUESTS, (1, "ann@example.com", "erase"))],
    )
    assert run("erase", f"{tmp_path}/desk") == 0
    assert [row.email for row in lakehouse.read(CUSTOMER_CURATED).collect()] == [
        "dan@example.com"
    ]


def test_jobs_run_individually_from_any_source_type(
    spark, run, raw, lakehouse, tmp_path
):
    frame(spark, CUSTOMER, CUSTOMERS).withColumnRenamed(
        "email", "eMail"
    ).createTempView("shop")
    frame(spark, DEVICE, DEVICES).write.parquet(f"{tmp_path}/devices")
    sources = [
        "--customer=table:shop",
        raw[PHONE],
        f"--step-trainer=parquet:{tmp_path}/devices",
    ]
    assert run("job", create_jobs()[1].name, *sources) == 1
    location_override = f"--location=customer_trusted={tmp_path}/apart"
    assert run(location_override, "job", create_jobs()[0].name, *sources) == 0
    for job in create_jobs()[1:]:
        assert run("job", job.name, *sources) == 0
    assert lakehouse.read(TRAINING_TABLE).count() == 8 and read_data_files(
        tmp_path / "apart"
    )


@pytest.mark.parametrize(
    ("command", "feeds", "table", "rows"),
    [
        (["refresh", "1"], [CUSTOMER, PHONE, DEVICE], TRAINING_TABLE, 8),
        (["upsert"], [CUSTOMER], "customer_current", 6),
        (
            ["repair-serials", "--min-shared=2"],
            [CUSTOMER, PHONE, DEVICE],
            "serial_repairs",
            1,
        ),
        (["stream-ingest"], [DEVICE], "step_trainer_ingested", 9),
        (["stream-phone-gate"], [CUSTOMER, PHONE], "accelerometer_trusted", 4),
        (["stream-device-gate"], [CUSTOMER, DEVICE], "step_trainer_trusted", 4),
        (["stream-consent"], [CUSTOMER], "consent_state", 6),
        (["stream-sessions", "--gap-ms=1"], [CUSTOMER, DEVICE], "device_sessions", 3),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_command_writes_output_table(run, raw, lakehouse, command, feeds, table, rows):
    assert run(*command, *(raw[feed] for feed in feeds)) == 0
    assert lakehouse.read(table).count() == rows


def test_trusted_zone_schema_evolution_is_opt_in(run, lakehouse, tmp_path):
    # Synthetic deliveries. The second changes the type of an existing field.
    consent_field = '"shareWithResearchAsOfDate": 1'
    deliveries = [
        f'{{{consent_field}, "Newsletter": true, "goals": [], "later": null, "app": {{"v": 1}}}}',
        f'{{{consent_field}, "newsletter": 7, "GOALS": ["b", "a"], "later": [1, 2.5]}}',
    ]
    for delivery_id, line in enumerate(deliveries):
        write_lines(tmp_path / f"{delivery_id}/a.json", [line])
    job_args = ["job", create_jobs()[0].name, "--append"]
    assert run(*job_args, f"--customer={tmp_path}/0") == 0
    assert lakehouse.read(CUSTOMER_TRUSTED).columns == list(CUSTOMER.columns)

    files_before = read_data_files(lakehouse.root)
    for delivery_id in range(2):
        assert run(*job_args, "--new-keys", f"--customer={tmp_path}/{delivery_id}") == 0
    new_column_exprs = ["newsletter", "string(goals)", "string(later)", "to_json(app)"]
    assert row_multiset(
        lakehouse.read(CUSTOMER_TRUSTED).selectExpr(*new_column_exprs)
    ) == row_multiset(
        [
            (None,) * 4,
            (True, "[]", None, '{"v":1}'),
            (None, "[b, a]", "[1.0, 2.5]", None),
        ]
    )
    assert files_before.items() < read_data_files(lakehouse.root).items()


def test_reviews_rules_and_applies_consent_withdrawals(run, raw, lakehouse, tmp_path):
    rule_sql = "SELECT * FROM customer_landing WHERE sharewithresearchasofdate >= 2000"
    write_lines(tmp_path / "proposal/customer_trusted.sql", [rule_sql])
    assert (
        run("review-rules", f"{tmp_path}/proposal", *raw.values(), "--output=review")
        == 0
    )
    report = lakehouse.read("review").filter(f"table_name = '{TRAINING_TABLE}'")
    assert report.first()[2:] == (8, 1, 0, 7)

    request = (1, "ann@example.com", "withdraw")
    write_lines(tmp_path / "desk/a.json", [json_line(PRIVACY_REQUESTS, request)])
    assert run("withdraw", f"{tmp_path}/desk", *raw.values()) == 0
    assert lakehouse.read(TRAINING_TABLE).count() == 1


def test_stream_align_joins_json_feeds(spark, run, raw, lakehouse):
    lakehouse.table(CUSTOMER_TRUSTED).replace(frame(spark, CUSTOMER, CUSTOMERS))
    lakehouse.table(CUSTOMER_CURATED).replace(
        frame(spark, CUSTOMER, [CUSTOMERS[0], CUSTOMERS[3]])
    )
    assert run("stream-align", raw[DEVICE], raw[PHONE]) == 0
    assert lakehouse.read(TRAINING_TABLE).count() == 8


def test_sql_and_query_commands_write_output_tables(
    run, raw, lakehouse, sample_dir, tmp_path
):
    query = "SELECT user FROM readings WHERE timestamp < 1000"
    assert (
        run("sql", query, f"readings={tmp_path}/raw/accelerometer", "--output=early")
        == 0
    )
    assert lakehouse.read("early").collect() == [("ann@example.com",)]
    assert run("query", "count_missing", sample_dir, "--output=missing") == 0
    assert lakehouse.read("missing").count() == 18


def test_declared_feeds_and_tables_persist_across_sessions(spark, run, raw, lakehouse):
    assert run("declare", *raw.values()) == run("job", create_jobs()[0].name) == 0
    spark.sql(f"DROP DATABASE {lakehouse.database} CASCADE")
    query = "SELECT r.user, r.timestamp FROM readings r SEMI JOIN customers ON email = r.user"
    inputs = [
        "readings=table:accelerometer_landing",
        "customers=table:customer_trusted",
    ]
    for _ in range(2):
        assert (
            run(
                "sql",
                query,
                *inputs,
                "--output=t",
                "--append",
                "--partition-by=timestamp",
            )
            == 0
        )
    assert lakehouse.read("t").count() == 14
    assert spark.sql(f"SHOW PARTITIONS {lakehouse.database}.t").count() == 4
    assert run("sql", query, *inputs, f"--output={TRAINING_TABLE}") == 1


def test_missing_source_directory_fails_instead_of_reading_empty_feed(
    run, raw, tmp_path, caplog
):
    sources = [raw[CUSTOMER], raw[DEVICE], f"--accelerometer={tmp_path}/nowhere"]
    assert run("declare", *sources) == run("build", *sources) == 1
    assert caplog.text.count("nowhere") == 2


def test_trains_models_once_and_scores_stream(run, raw, lakehouse, tmp_path):
    assert run("build", *raw.values()) == 0
    for model_name, sources in [
        ("steps", []),
        ("distance", []),
        ("step-events", raw.values()),
    ]:
        argv = [f"train-{model_name}", f"{tmp_path}/{model_name}", *sources]
        assert (run(*argv), run(*argv)) == (0, 1)
    assert run("stream-steps", f"{tmp_path}/steps", raw[PHONE], raw[CUSTOMER]) == 0
    assert lakehouse.read("accelerometer_scored").count() == 4


def test_quarantines_invalid_records_infers_schema_and_detects_drift(
    run, raw, lakehouse, tmp_path
):
    # Synthetic second delivery with one truncated line.
    second_delivery_dir = tmp_path / "raw/step_trainer/later"
    write_lines(
        second_delivery_dir / "b.json",
        ['{"serialnumber": "A", "sensorreadingtime": "4"}', '{"ser'],
    )
    assert run("screen", *raw.values()) == 0
    assert lakehouse.read("step_trainer_accepted").count() == 9
    quarantined_df = lakehouse.read("step_trainer_quarantine").selectExpr(
        "right(file_path, 6)", "reason"
    )
    assert row_multiset(quarantined_df) == row_multiset(
        [("a.json", "missing_key"), ("b.json", "malformed")]
    )

    assert run("infer-schema", str(second_delivery_dir.parent), "--output=columns") == 0
    assert ("sensorreadingtime", "string", 10) in lakehouse.read("columns").collect()
    delivery_dirs = [
        str(second_delivery_dir.with_name("upload")),
        str(second_delivery_dir),
    ]
    assert run("schema-drift", DEVICE.name, *delivery_dirs, "--output=drift") == 0
    drift_df = (
        lakehouse.read("drift")
        .filter("delivery = 2 AND is_new")
        .select("raw_key", "json_type")
    )
    assert drift_df.collect() == [("sensorreadingtime", "string")]


def test_reports_active_senders_from_stored_sketches(run, raw, capsys):
    assert run("active-senders") == 1
    assert (
        run("sketch-senders", *raw.values()) == run("active-senders", "--days=30") == 0
    )
    assert "|accelerometer|0|8|5|5|" in capsys.readouterr().out.replace(" ", "")


# Expected row count for each report command, including its options, on the hand-written test feeds.
REPORT_ROWS = {
    "missing-values": 18,
    "reused-serials": 0,
    "customer-dates --birthdays 1950-01-01 2000-01-01": 4,
    "unmatched-senders": 2,
    "repeated-readings": 1,
    "clock-faults --plausible 1000 3000": 2,
    "heavy-keys --share 0.3": 2,
    "quantiles": 10,
    "faulty-sensors": 4,
    "consent-funnel": 5,
    "reading-outcomes": 8,
    "cutoff-loss": 1,
    "dropped-customers": 3,
    "gate-loss": 1,
    "gate-keys": 4,
    "training-size": 1,
    "alignment-fanout": 1,
    "cutoff-cost": 3,
    "device-profile": 2,
    "cross-owner-pairs": 2,
    "same-owner-pairs": 4,
    "nearest-pairs --tolerance-ms 0": 3,
    "clock-offsets": 2,
    "corrected-pairs": 4,
    "daily-steps --step-distance 11": 2,
    "linked-groups": 6,
    "likely-owners --minimum 2": 2,
    "consent-history": 0,
    "devices-after-consent": 4,
    "active-consent {requests}": 2,
    "request-footprint {requests}": 1,
    "relink-risk {requests}": 2,
}


def test_all_reports_run_on_declared_feeds(run, raw, lakehouse, tmp_path):
    withdrawal = json_line(PRIVACY_REQUESTS, (1, "ann@example.com", "withdraw", 2000))
    write_lines(tmp_path / "desk/a.json", [withdrawal])
    assert run("declare", *raw.values()) == 0
    parser = make_parser()

    def run_report_and_count_rows(command):
        argv = command.format(requests=tmp_path / "desk").split()
        table = argv[0].replace("-", "_")
        args = parser.parse_args(
            ["--database=", "--root=", "report", *argv, f"--output={table}"]
        )
        args.run(lakehouse, args)
        return lakehouse.read(table).count()

    with ThreadPoolExecutor(6) as pool:
        assert (
            dict(zip(REPORT_ROWS, pool.map(run_report_and_count_rows, REPORT_ROWS)))
            == REPORT_ROWS
        )
