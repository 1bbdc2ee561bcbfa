"""Data quality checks on stored tables. Each returns one row per result, with PASS/FAIL `status`."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from gaitkeeper.feeds import (
    CONSENT_COLUMN,
    CUSTOMER_TRUSTED,
    DEVICE,
    DEVICE_TRUSTED,
    PHONE,
    PHONE_TRUSTED,
    TRAINING_TABLE,
)
from gaitkeeper.functions.quoting import identifier
from gaitkeeper.operators.frames import union_with_label

PII_COLUMNS = ("user", "email")
REQUIRED_NON_NULL_COLUMNS = {
    CUSTOMER_TRUSTED: (CONSENT_COLUMN, "email", "serialnumber"),
    PHONE_TRUSTED: PHONE.keys,
    DEVICE_TRUSTED: DEVICE.keys,
}


class DataQualityError(RuntimeError):
    """Raised when a table fails a data quality check."""


def status(passed: Column) -> Column:
    """Build the PASS/FAIL `status` column appended to every check result."""
    return when(passed, "PASS").otherwise("FAIL").alias("status")


def missing_values(
    tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Count total and null rows for the given columns (default: all), in one scan per table."""

    def count_nulls(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
        column_stats = [
            struct(
                lit(name).alias("column_name"),
                count("*").alias("total_rows"),
                count_if(df[identifier(name)].isNull()).alias("missing_rows"),
            )
            for name in column_names
        ]
        return df.agg(array(*column_stats).alias("findings")).select(inline("findings"))

    columns = columns or {name: df.columns for name, df in tables.items()}
    return union_with_label(
        "table_name",
        {name: count_nulls(tables[name], columns[name]) for name in columns},
    )


def check_not_null(
    tables: Mapping[str, DataFrame],
    required: Mapping[str, Sequence[str]] = REQUIRED_NON_NULL_COLUMNS,
) -> DataFrame:
    """Check that required columns contain no nulls, returning one row per table and column."""
    null_counts = missing_values(tables, required).withColumnRenamed(
        "missing_rows", "null_rows"
    )
    return null_counts.select("*", status(col("null_rows") == 0))


def check_row_counts(
    tables: Mapping[str, DataFrame], expected: Mapping[str, int]
) -> DataFrame:
    """Check that row counts match exactly, returning one row per table in `expected`."""
    counts = {
        name: tables[name].agg(
            lit(row_count).cast("bigint").alias("expected"), count("*").alias("actual")
        )
        for name, row_count in expected.items()
    }
    return union_with_label("check_name", counts).select(
        "*", status(col("expected") == col("actual"))
    )


def find_pii_columns(
    df: DataFrame, forbidden: Collection[str] = PII_COLUMNS
) -> list[str]:
    """Return the columns that match a forbidden name, ignoring case."""
    forbidden_names = {name.lower() for name in forbidden}
    return [column for column in df.columns if column.lower() in forbidden_names]


def assert_no_pii_columns(
    df: DataFrame, forbidden: Collection[str] = PII_COLUMNS
) -> None:
    """Raise `DataQualityError` if `df` has a PII column. Only the schema is read."""
    if pii_columns := find_pii_columns(df, forbidden):
        raise DataQualityError(
            f"the table must not hold the identifier columns {pii_columns}"
        )


def check_no_pii_columns(
    tables: Mapping[str, DataFrame], forbidden: Collection[str] = PII_COLUMNS
) -> DataFrame:
    """Check that PII columns are absent, returning one row per table and forbidden name."""

    def check_column(df: DataFrame, name: str) -> Column:
        matches = [df[identifier(column)] for column in find_pii_columns(df, [name])]
        exposed_count = count(matches[0]) if matches else lit(0).cast("bigint")
        return struct(
            lit(name).alias("forbidden_column"),
            lit(bool(matches)).alias("present"),
            exposed_count.alias("exposed_rows"),
        )

    def check_table(df: DataFrame) -> DataFrame:
        scan_df = df if find_pii_columns(df, forbidden) else df.limit(0)
        results = array(*(check_column(df, name) for name in forbidden))
        return scan_df.agg(results.alias("findings")).select(inline("findings"))

    report = union_with_label(
        "table_name", {name: check_table(df) for name, df in tables.items()}
    )
    return report.select("*", status(~col("present")))


def validate_build(
    tables: Mapping[str, DataFrame], expected: Mapping[str, int]
) -> DataFrame:
    """Check row counts and that the training table has no PII columns (`pii_columns`)."""
    training_df = tables[TRAINING_TABLE]
    pii_column_count = lit(len(find_pii_columns(training_df))).cast("bigint")
    pii_check = training_df.sparkSession.range(1, numPartitions=1).select(
        lit("pii_columns"), lit(0), pii_column_count, status(pii_column_count == 0)
    )
    return check_row_counts(tables, expected).union(pii_check)
