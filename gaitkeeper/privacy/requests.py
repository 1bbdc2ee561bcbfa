"""Process privacy requests: consent withdrawal, erasure and access.

A request has a `request_id`, an `email`, a `kind` and a nullable `requestedat` timestamp.
Emails are matched exactly, as in the rest of the pipeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, lit, struct

from gaitkeeper.feeds import CUSTOMER_CURATED, DEVICE, PHONE, Landing
from gaitkeeper.operators.frames import distinct_values, sum_by_key
from gaitkeeper.operators.gates import get_earliest_grants, get_consent_grants
from gaitkeeper.operators.joins import join_many_to_one, lookup
from gaitkeeper.operators.timelines import as_of_join
from gaitkeeper.sources.lakehouse import Lakehouse

ERASURE_LOG = "erasure_log"


def _filter_by_kind(requests: DataFrame, kind: str) -> DataFrame:
    return requests.filter(col("kind") == kind)


def _get_erasure_emails(requests: DataFrame) -> DataFrame:
    return distinct_values(_filter_by_kind(requests, "erase"), "email")


def filter_by_active_consent(
    phones: DataFrame, customers: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the phone readings taken while consent was active, without duplicating rows.

    The user's latest event as of each reading applies, and a withdrawal takes precedence over a
    consent with the same timestamp. An undated withdrawal revokes all of that user's consents.
    """
    withdrawals = (
        _filter_by_kind(requests, "withdraw")
        .select("email", "requestedat")
        .toDF(*PHONE.keys)
    )
    revoked_users = distinct_values(
        withdrawals.filter(col(PHONE.time).isNull()), PHONE.sender
    )
    consents = join_many_to_one(
        get_consent_grants(customers, PHONE).toDF(*PHONE.keys),
        revoked_users,
        PHONE.sender,
        "anti",
    )
    events = (
        consents.withColumn("active", lit(True))
        .union(withdrawals.dropna().withColumn("active", lit(False)))
        .groupBy(*PHONE.keys)
        .agg(struct(PHONE.time, bool_and("active").alias("active")).alias("event"))
    )
    phones_with_event = as_of_join(phones, events, PHONE.sender, PHONE.time, F.max)
    return phones_with_event.filter(col("event.active")).select(phones.columns)


def exclude_erased_customers(customers: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the customer records whose email has no erasure request."""
    return join_many_to_one(customers, _get_erasure_emails(requests), "email", "anti")


def erase_customers(lakehouse: Lakehouse, requests: DataFrame) -> None:
    """Delete all curated customer records whose email has an erasure request.

    Other zones are unchanged. `erasure_log` gets one row per request, with only its ID and
    `rows_removed`. If an email has several requests, the count is attributed to the first. The log
    is written first so that a rerun after an interruption completes the erasure with correct counts.
    """
    curated_table = lakehouse.table(CUSTOMER_CURATED)
    erasure_log = lakehouse.table(ERASURE_LOG)
    curated_table.recover()
    customers = curated_table.read()

    unlogged_requests = _filter_by_kind(requests, "erase")
    if erasure_log.is_ready():
        unlogged_requests = unlogged_requests.join(
            erasure_log.read(), "request_id", "anti"
        )
    first_requests = unlogged_requests.groupBy("email").agg(
        F.min("request_id").alias("request_id")
    )
    counts_by_email = customers.groupBy("email").agg(count("*").alias("rows_removed"))
    counts_by_request = first_requests.join(counts_by_email, "email").drop("email")
    if not (erasure_log.is_ready() and unlogged_requests.isEmpty()):
        erasure_log.append(
            unlogged_requests.select("request_id")
            .join(counts_by_request, "request_id", "left")
            .fillna(0)
        )

    if not join_many_to_one(
        customers, _get_erasure_emails(requests), "email", "semi"
    ).isEmpty():
        curated_table.rewrite(exclude_erased_customers(customers, requests))


def request_footprint(landing: Landing, requests: DataFrame) -> DataFrame:
    """Count the landing zone rows for each request's data subject.

    Device readings count if their serial number is on any of the subject's records, even if shared.
    """
    requester_emails = distinct_values(requests, "email")
    customers = join_many_to_one(landing.customers, requester_emails, "email", "semi")
    customer_counts = customers.groupBy("email").agg(count("*").alias("customer_rows"))

    users = (
        requester_emails.toDF(PHONE.sender)
        .unionByName(get_earliest_grants(customers, PHONE), allowMissingColumns=True)
        .groupBy(PHONE.sender)
        .agg(F.min("since").alias("since"))
    )
    phone_counts = (
        lookup(landing.phones, users, PHONE.sender)
        .groupBy(col(PHONE.sender).alias("email"))
        .agg(
            count("*").alias("phone_readings"),
            count_if(col(PHONE.time) >= col("since")).alias("consented_readings"),
        )
    )

    email_serial_pairs = customers.select("email", DEVICE.sender).dropna().distinct()
    counts_by_serial = landing.devices.groupBy(DEVICE.sender).agg(
        count("*").alias("device_readings")
    )
    device_counts = join_many_to_one(
        email_serial_pairs, counts_by_serial, DEVICE.sender
    ).drop(DEVICE.sender)

    counts_by_email = sum_by_key(
        "email", [customer_counts, phone_counts, device_counts]
    )
    footprints = join_many_to_one(
        requests.select("request_id", "kind", "email"), counts_by_email, "email", "left"
    )
    return footprints.drop("email").fillna(0)
