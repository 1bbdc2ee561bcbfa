"""Checks that reconcile a lakehouse's stored tables with their source feeds.

They need no predefined expected values, so they can run after every build. They detect problems
the jobs cannot: duplicate appends, stale tables, and writes from other processes.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit

from gaitkeeper.audits.checks import status
from gaitkeeper.feeds import (
    CONSENT_COLUMN,
    CUSTOMER_CURATED,
    CUSTOMER_TRUSTED,
    DEVICE,
    DEVICE_TRUSTED,
    PHONE,
    PHONE_TRUSTED,
    TRAINING_TABLE,
    Landing,
    SensorFeed,
)
from gaitkeeper.operators.frames import (
    count_table_rows,
    union_with_label,
    total,
    union_all,
)
from gaitkeeper.operators.gates import get_earliest_grants
from gaitkeeper.operators.joins import lookup
from gaitkeeper.plans.jobs import STRICT_CONFIG, BuildConfig
from gaitkeeper.plans.outline import Outline


def compute_expected_row_counts(
    landing: Landing, config: BuildConfig = STRICT_CONFIG
) -> dict[str, int]:
    """Return the exact row count expected in each of the five tables built from these feeds.

    The counts are computed by multiplying per-key totals, independently of the jobs' joins.
    """
    zones = Outline(landing, config)
    customer_counts = count_table_rows(
        {
            CUSTOMER_TRUSTED: zones.trusted_customers,
            CUSTOMER_CURATED: zones.curated_keys,
        }
    )
    reading_counts = zones.instants().agg(
        total("phone_rows").alias(PHONE_TRUSTED),
        total("device_rows").alias(DEVICE_TRUSTED),
        total("pairs").alias(TRAINING_TABLE),
    )
    return dict(
        customer_counts.union(
            reading_counts.unpivot([], None, "table_name", "row_count")
        ).collect()
    )


def check_consent(
    tables: Mapping[str, DataFrame],
    customers: DataFrame,
    config: BuildConfig = STRICT_CONFIG,
) -> DataFrame:
    """Return one consent check result per derived table, failing those with `uncovered_rows`.

    A row is covered if its email or serial number matches a consenting customer record. With the
    cutoff enabled, phone readings must also not predate that consent. A training row requires both
    of its readings to be covered. A stored customer record with a null email is checked against its
    own consent column and covers no other rows. Pass the latest record per email as `customers` to
    find rows belonging to customers who withdrew consent.
    """

    def join_grants(df: DataFrame, sensor: SensorFeed) -> DataFrame:
        return lookup(df, get_earliest_grants(customers, sensor), sensor.sender, "left")

    def summarize_coverage(
        df: DataFrame, sensor: SensorFeed, is_covered: Column
    ) -> DataFrame:
        return join_grants(df, sensor).agg(
            count("*").alias("total_rows"),
            (count("*") - count_if(is_covered)).alias("uncovered_rows"),
        )

    def with_join_key(table_name: str) -> DataFrame:
        return tables[table_name].withColumn(PHONE.sender, col("email"))

    has_grant = col("since").isNotNull()
    is_phone_covered = col(PHONE.time) >= col("since") if config.cutoff else has_grant
    has_consent = has_grant | (col("email").isNull() & col(CONSENT_COLUMN).isNotNull())
    results = {
        CUSTOMER_TRUSTED: summarize_coverage(
            with_join_key(CUSTOMER_TRUSTED), PHONE, has_consent
        ),
        PHONE_TRUSTED: summarize_coverage(
            tables[PHONE_TRUSTED], PHONE, is_phone_covered
        ),
        CUSTOMER_CURATED: summarize_coverage(
            with_join_key(CUSTOMER_CURATED), PHONE, has_consent
        ),
        DEVICE_TRUSTED: summarize_coverage(tables[DEVICE_TRUSTED], DEVICE, has_grant),
        TRAINING_TABLE: _check_training_consent(
            join_grants(tables[TRAINING_TABLE], DEVICE).withColumn(
                "covered", has_grant
            ),
            join_grants(tables[PHONE_TRUSTED], PHONE).withColumn(
                "covered", is_phone_covered
            ),
        ),
    }
    return union_with_label("table_name", results).select(
        "*", status(col("uncovered_rows") == 0)
    )


def _check_training_consent(pairs: DataFrame, phones: DataFrame) -> DataFrame:
    """Count the total and uncovered rows in the training table.

    Pairs have no phone user column, so they are matched to phone readings on timestamp, x, y and z.
    Each device reading was joined to every trusted phone reading with that key, so the `covered`
    fraction of those phone readings also applies to the pairs. Unmatched pairs count as uncovered.
    """
    motion_keys = [DEVICE.time, *PHONE.channels]
    covered_flag = col("covered").cast("int")
    inputs = {
        "pairs": pairs,
        "phones": phones.withColumnRenamed(PHONE.time, DEVICE.time),
    }
    combined = union_all(
        df.select(
            *motion_keys, lit(1).alias(name), covered_flag.alias(f"covered_{name}")
        )
        for name, df in inputs.items()
    )
    sum_exprs = [
        total(name).alias(name) for name in combined.columns if name not in motion_keys
    ]
    covered_count = expr(
        "zeroifnull(covered_pairs * covered_phones DIV nullif(phones, 0))"
    )
    return (
        combined.groupBy(motion_keys)
        .agg(*sum_exprs)
        .agg(
            total("pairs").alias("total_rows"),
            total(col("pairs") - covered_count).alias("uncovered_rows"),
        )
    )
