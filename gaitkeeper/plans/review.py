"""Impact analysis for changes to the five rules, written in Spark SQL for privacy officers to read.

A rule set is a directory with one statement, `<table>.sql`, per derived table. A statement can
reference the landing tables and earlier tables in the same set. The current set is in `rules/`.

Tables of readings are shuffled once and stored bucketed by timestamp. This co-locates the rows
needed by the training joins and the full-row comparisons.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, least, lit, struct, when

from gaitkeeper.audits.checks import DataQualityError, assert_no_pii_columns
from gaitkeeper.feeds import DERIVED_TABLES, DEVICE, PHONE, TRAINING_TABLE, Landing
from gaitkeeper.operators.frames import (
    lowercase_column_names,
    project,
    run_sql,
    union_with_label,
    total,
    sum_by_key,
)
from gaitkeeper.operators.joins import (
    PAIRS_PER_TILE,
    PROBE_RATE,
    get_shuffle_partitions,
)
from gaitkeeper.operators.sizes import estimated_bytes
from gaitkeeper.plans.jobs import create_jobs
from gaitkeeper.sources.lakehouse import Lakehouse
from gaitkeeper.sources.scratch import materialize, materialize_bucketed

RuleSet = Mapping[str, str]

# Measured in landing file bytes. A task holds one bucket's distinct rows while comparing them.
BYTES_PER_BUCKET = 32 * 2**20


def read_rules(override_dir: str | None = None) -> dict[str, str]:
    """Read the current SQL rules, applying any overrides from a local directory."""
    bundled_dir = resources.files("gaitkeeper.plans") / "rules"
    rule_files = {name: bundled_dir / f"{name}.sql" for name in DERIVED_TABLES}
    if override_dir is not None:
        overrides = {
            path.stem: path
            for path in Path(override_dir).iterdir()
            if path.suffix == ".sql"
        }
        if not overrides or overrides.keys() - rule_files.keys():
            raise FileNotFoundError(
                f"the SQL files in {override_dir} must be some of {DERIVED_TABLES}"
            )
        rule_files |= overrides
    return {
        name: rule_file.read_text(encoding="utf-8")
        for name, rule_file in rule_files.items()
    }


def review_rules(
    lakehouse: Lakehouse,
    landing: Landing,
    current_rules: RuleSet,
    proposed_rules: RuleSet,
) -> DataFrame:
    """Write the tables built by `current_rules` and report how `proposed_rules` would change them.

    The report has each table's `rule_sql` and its current, proposed, added and removed row counts.
    Fails before writing to the lakehouse if either training table would contain a PII column, or
    if a current rule's output differs from that of its job.
    """
    for rules in (current_rules, proposed_rules):
        assert_no_pii_columns(
            _apply_rules(rules, landing, keep=lambda rows: rows)[TRAINING_TABLE]
        )
    buckets = choose_timestamp_bucket_count(landing)
    materialize_fn = partial(_materialize_table, buckets=buckets)
    current_tables = _apply_rules(current_rules, landing, materialize_fn)
    _verify_against_jobs(current_tables, buckets)
    for name in DERIVED_TABLES:
        lakehouse.table(name).replace(current_tables[name])

    proposed_tables = _apply_rules(proposed_rules, landing, materialize_fn)
    reports = {
        name: compare_tables(current_tables[name], proposed_tables[name]).select(
            lit(current_rules[name]).alias("rule_sql"), "*"
        )
        for name in DERIVED_TABLES
    }
    return union_with_label("table_name", reports)


def compare_tables(current: DataFrame, proposed: DataFrame) -> DataFrame:
    """Return one row of current, proposed, added and removed row counts, including duplicates.

    Tables with different column names or types have no rows in common. Tables bucketed
    identically by timestamp are compared without reshuffling their rows.
    """
    schemas_match = sorted(current.dtypes) == sorted(proposed.dtypes)
    time_cols = _get_time_columns(current) if schemas_match else []

    def tag_rows(rows: DataFrame, is_current: bool) -> DataFrame:
        row_value = struct("*") if schemas_match else lit(is_current)
        # A union preserves bucketing only if the key has the same unqualified name on both sides.
        timestamp = (col(time_cols[0]) if time_cols else lit(0)).alias("instant")
        reordered = project(rows, sorted(rows.columns))
        return reordered.select(
            timestamp, row_value.alias("row"), lit(is_current).alias("is_current")
        )

    in_current = col("is_current")
    count_before = col("before")
    count_after = col("after")
    grouped = (
        tag_rows(current, True)
        .union(tag_rows(proposed, False))
        .groupBy("instant", "row")
    )
    return grouped.agg(
        count_if(in_current).alias("before"), count_if(~in_current).alias("after")
    ).agg(
        total(count_before).alias("current_rows"),
        total(count_after).alias("proposed_rows"),
        total(count_after - least(count_before, count_after)).alias("added_rows"),
        total(count_before - least(count_before, count_after)).alias("removed_rows"),
    )


def choose_timestamp_bucket_count(landing: Landing) -> int | None:
    """Return the number of timestamp buckets, or None if a single timestamp would fill a bucket.

    Adaptive query execution can split a hot key in a shuffle, but not in a bucket. Loads are
    estimated from a sample, which affects only how the work is distributed.
    """
    sensors = landing.sensors()
    spark = landing.phones.sparkSession
    size_based_buckets = sum(map(estimated_bytes, sensors.values())) // BYTES_PER_BUCKET
    target_buckets = max(size_based_buckets, spark.sparkContext.defaultParallelism)
    buckets = min(target_buckets, get_shuffle_partitions(landing.phones))
    samples = (
        rows.select(rows[sensor.time].alias("instant"))
        .sample(PROBE_RATE, seed=0)
        .withColumn(sensor.name, lit(1 / PROBE_RATE))
        for sensor, rows in sensors.items()
    )
    phone_count = col(PHONE.name)
    device_count = col(DEVICE.name)
    load = (
        phone_count
        + device_count
        + when(col("instant").isNotNull(), phone_count * device_count).otherwise(0)
    )
    is_skewed = F.max(load) > greatest(F.sum(load) / buckets, lit(PAIRS_PER_TILE))
    return None if sum_by_key("instant", samples).agg(is_skewed).first()[0] else buckets


def _get_time_columns(rows: DataFrame) -> list[str]:
    return [
        sensor.time
        for sensor in (DEVICE, PHONE)
        if (sensor.time, "bigint") in rows.dtypes
    ]


def _materialize_table(rows: DataFrame, buckets: int | None) -> DataFrame:
    time_cols = _get_time_columns(rows)
    return (
        materialize_bucketed(rows, time_cols[0], buckets)
        if time_cols and buckets
        else materialize(rows)
    )


def _apply_rules(
    rules: RuleSet, landing: Landing, keep: Callable[[DataFrame], DataFrame]
) -> dict[str, DataFrame]:
    tables = landing.tables()
    spark = landing.customers.sparkSession
    for name in DERIVED_TABLES:
        tables[name] = keep(lowercase_column_names(run_sql(spark, rules[name], tables)))
    return tables


def _verify_against_jobs(tables: Mapping[str, DataFrame], buckets: int | None) -> None:
    def repartition_by_time(rows: DataFrame) -> DataFrame:
        time_cols = _get_time_columns(rows)
        return (
            rows.repartition(buckets, time_cols[0]) if time_cols and buckets else rows
        )

    comparisons = {
        job.output: compare_tables(
            repartition_by_time(job.rule(*map(tables.get, job.inputs))),
            tables[job.output],
        )
        for job in create_jobs()
    }
    mismatches = (
        union_with_label("table_name", comparisons)
        .filter("added_rows + removed_rows > 0")
        .collect()
    )
    if mismatches:
        table_names = sorted(row.table_name for row in mismatches)
        raise DataQualityError(
            f"the current rules for {table_names} give other rows than their jobs"
        )
