"""Predefined dataset builds. Each writes to a new lakehouse in the shared directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from gaitkeeper.feeds import (
    CONSENT_COLUMN,
    CUSTOMER,
    CUSTOMER_CURATED,
    CUSTOMER_TRUSTED,
    DERIVED_TABLES,
    DEVICE,
    DEVICE_TRUSTED,
    PHONE,
    PHONE_TRUSTED,
    TRAINING_TABLE,
    TRAINING_COLUMNS,
    TRAINING_SCHEMA,
)
from gaitkeeper.operators.frames import union_with_label
from gaitkeeper.operators.serials import (
    SERIAL_REPAIRS,
    apply_repairs,
    infer_serial_repairs,
)
from gaitkeeper.plans.build import build, report_row_counts
from gaitkeeper.plans.jobs import (
    DAY_COLUMN,
    STRICT_CONFIG,
    Period,
    BuildConfig,
    create_jobs,
)
from gaitkeeper.plans.refresh import apply_delivery
from gaitkeeper.plans.review import read_rules, review_rules
from gaitkeeper.sources.batched import BATCH_COLUMN
from gaitkeeper.sources.dataset import (
    read_archive,
    read_archives,
    read_landing,
    unpack_feeds,
)
from gaitkeeper.sources.intake import parse_with_schema_evolution
from gaitkeeper.sources.json_files import read_lines
from gaitkeeper.sources.lakehouse import Lakehouse
from gaitkeeper.sources.landing import declare_feeds
from gaitkeeper.sources.queries import FIRST_LOAD_END_MS

# The subset of the shop's newly added record fields that is reported.
REPORTED_NEW_KEYS = {
    "newsletter": "boolean",
    "goals": "array<string>",
    "trace": "string",
}


def build_scratch_lakehouse(
    spark: SparkSession,
    data_dir: str,
    config: BuildConfig = STRICT_CONFIG,
    through: str = TRAINING_TABLE,
) -> Lakehouse:
    """Create a Parquet lakehouse and build its zones from the dataset's landing tables."""
    lakehouse = Lakehouse.scratch(spark, "parquet")
    build(lakehouse, read_landing(spark, data_dir), config, through=through)
    return lakehouse


def _run_job_and_read_output(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Run one job and read its JSON output table.

    Upstream tables are built first as Parquet, which is several times faster to read.
    """
    landing = read_landing(spark, data_dir).tables()
    parquet_lakehouse = Lakehouse.scratch(spark, "parquet")
    json_lakehouse = Lakehouse(
        spark, parquet_lakehouse.database, parquet_lakehouse.root, "json"
    )
    for job in create_jobs()[: DERIVED_TABLES.index(table_name) + 1]:
        job.run(
            json_lakehouse if job.output == table_name else parquet_lakehouse, landing
        )
    return json_lakehouse.read(table_name)


def customer_landing_to_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the customer records with research consent."""
    return _run_job_and_read_output(spark, data_dir, CUSTOMER_TRUSTED)


def accelerometer_landing_to_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the phone readings taken at or after their owner's consent."""
    return _run_job_and_read_output(spark, data_dir, PHONE_TRUSTED)


def customer_trusted_to_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the consenting customers who have a trusted phone reading."""
    return _run_job_and_read_output(spark, data_dir, CUSTOMER_CURATED)


def step_trainer_landing_to_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the device readings whose serial number belongs to a curated customer."""
    return _run_job_and_read_output(spark, data_dir, DEVICE_TRUSTED)


def machine_learning_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the training table: trusted device and phone readings joined on timestamp."""
    return _run_job_and_read_output(spark, data_dir, TRAINING_TABLE)


def lakehouse_build_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table from the raw JSON files, registering or writing every zone."""
    lakehouse = Lakehouse.scratch(spark)
    landing = declare_feeds(lakehouse, unpack_feeds(spark, data_dir))
    build(lakehouse, landing)
    report_row_counts(lakehouse, landing)
    return lakehouse.read(TRAINING_TABLE)


def lakehouse_build_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table from all readings of consenting customers, with no date cutoff."""
    return build_scratch_lakehouse(spark, data_dir, BuildConfig(cutoff=False)).read(
        TRAINING_TABLE
    )


def lakehouse_build_trusted_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table using device readings of all trusted customers, not only curated."""
    return build_scratch_lakehouse(
        spark, data_dir, BuildConfig(device_gate=CUSTOMER_TRUSTED)
    ).read(TRAINING_TABLE)


def lakehouse_build_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table after repairing customer serial numbers using the sensor data."""
    lakehouse = Lakehouse.scratch(spark, "parquet")
    landing = read_landing(spark, data_dir)
    lakehouse.table(SERIAL_REPAIRS).replace(infer_serial_repairs(landing))
    customers = apply_repairs(landing.customers, lakehouse.read(SERIAL_REPAIRS))
    build(lakehouse, landing._replace(customers=customers))
    return lakehouse.read(TRAINING_TABLE)


def lakehouse_append_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two periods and summarize the daily partitions of the sensor and training tables."""
    lakehouse = Lakehouse.scratch(spark)
    landing = read_landing(spark, data_dir).tables()
    for job in create_jobs():
        if job.writes_readings:
            for period in (
                Period(end=FIRST_LOAD_END_MS),
                Period(start=FIRST_LOAD_END_MS),
            ):
                job.run(
                    lakehouse,
                    landing,
                    partition_by=[DAY_COLUMN],
                    append=True,
                    period=period,
                )
        else:
            job.run(lakehouse, landing)

    def summarize_by_day(table_name: str, sender_col: str, time_col: str) -> DataFrame:
        df = lakehouse.read(table_name)
        return df.groupBy(DAY_COLUMN).agg(
            count("*").alias("row_count"),
            count_distinct(df[sender_col]).alias("senders"),
            F.min(time_col).alias("first_time"),
            F.max(time_col).alias("last_time"),
        )

    sensors = {PHONE_TRUSTED: PHONE, DEVICE_TRUSTED: DEVICE, TRAINING_TABLE: DEVICE}
    return union_with_label(
        "table_name",
        {
            name: summarize_by_day(name, *sensor.keys)
            for name, sensor in sensors.items()
        },
    )


def lakehouse_review_sql_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows added and removed per table if the rules used public sharing consent instead."""
    current_rules = read_rules()
    public_consent_col = "sharewithpublicasofdate"
    proposed_rules = {
        name: rule.replace(CONSENT_COLUMN, public_consent_col)
        for name, rule in current_rules.items()
    }
    lakehouse = Lakehouse.scratch(spark, "parquet")
    return review_rules(
        lakehouse, read_landing(spark, data_dir), current_rules, proposed_rules
    )
