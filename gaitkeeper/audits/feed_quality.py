"""Data quality audits on the raw feeds, with no consent filtering applied."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    lit,
    lower,
    struct,
    trim,
    when,
)

from gaitkeeper.feeds import CONSENT_COLUMN, Feed, SensorFeed
from gaitkeeper.functions.instants import VALID_TIMESTAMP_RANGE
from gaitkeeper.functions.json_shapes import count_key_types
from gaitkeeper.operators.frames import project
from gaitkeeper.operators.joins import plan_skew_tiles

VALID_BIRTHDAY_RANGE = (date(1900, 1, 1), date(2024, 12, 31))


def _normalize_reading_keys(readings: DataFrame, sensor: SensorFeed) -> DataFrame:
    """Rename the key columns to `sender` and `instant`, and drop readings with a null sender."""
    projected = project(readings, [*sensor.keys, *sensor.channels])
    return projected.toDF("sender", "instant", *sensor.channels).filter(
        col("sender").isNotNull()
    )


def find_duplicate_keys(customers: DataFrame, key: str = "serialnumber") -> DataFrame:
    """Return duplicate values of `key`, with their row counts and distinct email counts."""
    non_null_df = customers.filter(customers[key].isNotNull())
    key_counts = non_null_df.groupBy(key).agg(
        count("*").alias("customer_rows"), count_distinct("email").alias("emails")
    )
    return key_counts.filter(col("customer_rows") > 1)


def customer_dates(
    customers: DataFrame, birthday_range: tuple[date, date] = VALID_BIRTHDAY_RANGE
) -> DataFrame:
    """Count the `checked` and `failed` customer records for each date validation rule."""
    raw = col("birthday")
    parsed = when(
        raw.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), raw.try_cast("date")
    )
    earliest, latest = (lit(day.isoformat()).cast("date") for day in birthday_range)
    # Each condition is null when its rule does not apply.
    violations = {
        "birthday_format": when(raw.isNotNull(), col("born").isNull()),
        "birthday_range": ~col("born").between(earliest, latest),
        "consent_order": col(CONSENT_COLUMN) < col("registrationdate"),
        "update_order": col("lastupdatedate") < col("registrationdate"),
    }
    results = [
        struct(
            lit(rule).alias("rule"),
            count(is_violated).alias("checked"),
            count_if(is_violated).alias("failed"),
        )
        for rule, is_violated in violations.items()
    ]
    summary = customers.withColumn("born", parsed).agg(
        array(*results).alias("findings")
    )
    return summary.select(inline("findings"))


def unmatched_senders(
    readings: DataFrame, sensor: SensorFeed, customers: DataFrame
) -> DataFrame:
    """Return senders with no customer record, and any `near_match` ignoring case and padding."""
    customer_keys = (
        customers.select(customers[sensor.owner].alias("sender")).dropna().distinct()
    )
    join_key = lower(trim("sender"))
    near_matches = customer_keys.groupBy(join_key.alias("loosely")).agg(
        F.min("sender").alias("near_match")
    )
    return (
        _normalize_reading_keys(readings, sensor)
        .groupBy("sender")
        .agg(count("*").alias("readings"))
        .join(customer_keys, "sender", "anti")
        .withColumn("loosely", join_key)
        .join(near_matches, "loosely", "left")
        .drop("loosely")
    )


def repeated_readings(readings: DataFrame, sensor: SensorFeed) -> DataFrame:
    """Count the `copies` of each duplicate (sender, timestamp). `variants` > 1 means a conflict."""
    df = _normalize_reading_keys(readings, sensor).filter(col("instant").isNotNull())
    # Nearly all keys are unique, and a window count filters them out with one sort. Skewed
    # timestamps would overload a single task, so in that case rely on the aggregation alone.
    if plan_skew_tiles(readings.select(sensor.time).dropna()) is None:
        is_unique = count("*").over(Window.partitionBy("instant", "sender")) == 1
        df = df.withColumn("alone", is_unique).filter(~col("alone"))
    return (
        df.groupBy("sender", "instant", *sensor.channels)
        .count()
        .groupBy("sender", "instant")
        .agg(F.sum("count").alias("copies"), count("*").alias("variants"))
        .filter(col("copies") > 1)
    )


def clock_faults(
    readings: DataFrame,
    sensor: SensorFeed,
    plausible: tuple[int, int] = VALID_TIMESTAMP_RANGE,
) -> DataFrame:
    """Count `missing`, `too_early` and `too_late` timestamps for each sender that has any."""
    timestamp = col("instant")
    return (
        _normalize_reading_keys(readings, sensor)
        .groupBy("sender")
        .agg(
            count("*").alias("readings"),
            count_if(timestamp.isNull()).alias("missing"),
            count_if(timestamp < plausible[0]).alias("too_early"),
            count_if(timestamp > plausible[1]).alias("too_late"),
        )
        .filter(greatest("missing", "too_early", "too_late") > 0)
    )


def schema_drift(archive: DataFrame, feed: Feed) -> DataFrame:
    """List the raw keys and JSON types in each delivery, with `declared` and `is_new` flags."""
    first_seen = F.min("delivery").over(Window.partitionBy("raw_key", "json_type"))
    return (
        count_key_types(archive, by=["delivery"], fold_case=False)
        .selectExpr("delivery", "key AS raw_key", "json_type", "lines AS line_count")
        .withColumn("declared", lower("raw_key").isin(*feed.columns))
        .withColumn("is_new", col("delivery") == first_seen)
    )
