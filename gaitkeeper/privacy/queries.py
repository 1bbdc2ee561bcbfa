"""Predefined queries that run the customer and privacy jobs on a dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaitkeeper.feeds import CUSTOMER, CUSTOMER_CURATED
from gaitkeeper.functions.json_lines import parse_valid_rows
from gaitkeeper.plans.build import build
from gaitkeeper.plans.outline import Outline
from gaitkeeper.plans.queries import build_scratch_lakehouse
from gaitkeeper.privacy import lineage, requests, withdrawals
from gaitkeeper.sources.dataset import (
    read_archive,
    read_archives,
    read_feed,
    read_landing,
    read_privacy_requests,
)
from gaitkeeper.sources.lakehouse import Lakehouse


def consent_withdrawal_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the phone readings taken while consent was granted and not withdrawn."""
    customers, phones, _ = read_landing(spark, data_dir)
    return requests.filter_by_active_consent(
        phones, customers, read_privacy_requests(spark, data_dir)
    )


def erase_curated_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the curated customers, apply the erasure requests and return the remaining records."""
    lakehouse = Lakehouse.scratch(spark)
    curated_customers = Outline(read_landing(spark, data_dir)).curated_customers
    lakehouse.table(CUSTOMER_CURATED).replace(curated_customers)
    requests.erase_customers(lakehouse, read_privacy_requests(spark, data_dir))
    return lakehouse.read(CUSTOMER_CURATED)


def privacy_request_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landing zone rows for each request's data subject."""
    return requests.request_footprint(
        read_landing(spark, data_dir), read_privacy_requests(spark, data_dir)
    )


def lakehouse_apply_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all zones, propagate consent withdrawals and return the retracted training rows."""
    lakehouse = build_scratch_lakehouse(spark, data_dir)
    landing = read_landing(spark, data_dir)
    return withdrawals.apply_withdrawals(
        lakehouse, landing, read_privacy_requests(spark, data_dir)
    )


def training_row_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all zones from the raw lines and trace each training row to its source lines."""
    lakehouse = Lakehouse.scratch(spark, "parquet")
    landing_with_origins = lineage.parse_landing_with_origins(
        read_archives(spark, data_dir)
    )
    build(lakehouse, landing_with_origins)
    lineage.record_lineage(lakehouse, landing_with_origins)
    return lakehouse.read(lineage.LINEAGE)
