"""Incrementally refresh all zones as numbered deliveries of raw files arrive.

Under the strict rules a delivery never removes rows, so each table is append-only with one `batch`
partition per delivery. After each delivery the tables match a full build of all data so far.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from gaitkeeper.feeds import (
    CUSTOMER,
    CUSTOMER_CURATED,
    CUSTOMER_TRUSTED,
    DEVICE,
    DEVICE_TRUSTED,
    FEEDS,
    PHONE,
    PHONE_TRUSTED,
    TRAINING_TABLE,
    Feed,
)
from gaitkeeper.functions.json_lines import parse_valid_rows
from gaitkeeper.operators.gates import active_customers, consented
from gaitkeeper.operators.increments import (
    Growth,
    build_new_training_rows,
    get_newly_consented_readings,
)
from gaitkeeper.session import run_concurrently
from gaitkeeper.sources import files
from gaitkeeper.sources.lakehouse import Lakehouse

logger = logging.getLogger(__name__)


class DeliveryOutOfOrderError(ValueError):
    """Raised when another delivery is unfinished or a later one has already been applied."""


def apply_delivery(
    lakehouse: Lakehouse, delivery_id: int, raw_lines: Mapping[Feed, DataFrame]
) -> bool:
    """Apply one delivery's raw lines to every table. Return False if it was already applied.

    The lines are parsed once into typed landing tables, from which later deliveries backfill.
    Progress is checkpointed in `_refresh.json`. To recover from an interruption, replay the
    deliveries in order: completed ones are skipped and the interrupted one is reprocessed.
    """
    checkpoint_path = f"{lakehouse.root}/_refresh.json"
    checkpoint = files.read_json_document(lakehouse.spark, checkpoint_path) or {
        "applied": [],
        "started": None,
    }
    if delivery_id in checkpoint["applied"]:
        return False
    if checkpoint["started"] not in (None, delivery_id):
        raise DeliveryOutOfOrderError(
            f"delivery {checkpoint['started']} has to be finished first"
        )
    if any(delivery_id < applied_id for applied_id in checkpoint["applied"]):
        raise DeliveryOutOfOrderError(
            f"delivery {delivery_id} comes after {checkpoint['applied'][-1]}"
        )

    files.write_json_document(
        lakehouse.spark, checkpoint_path, {**checkpoint, "started": delivery_id}
    )
    _append_delivery(lakehouse, delivery_id, raw_lines)
    applied_ids = [*checkpoint["applied"], delivery_id]
    files.write_json_document(
        lakehouse.spark, checkpoint_path, {"applied": applied_ids, "started": None}
    )
    logger.info("applied delivery %d", delivery_id)
    return True


def _append_delivery(
    lakehouse: Lakehouse, delivery_id: int, raw_lines: Mapping[Feed, DataFrame]
) -> None:
    def append_batch(table_name: str, df: DataFrame) -> Growth:
        batch_log = lakehouse.batch_log(table_name, df.schema)
        return Growth(batch_log.before(delivery_id), batch_log.write(delivery_id, df))

    def ingest_feed(feed: Feed) -> Growth:
        parsed = parse_valid_rows(raw_lines[feed], feed.columns)
        increment = append_batch(
            feed.landing, parsed.sortWithinPartitions(parsed[feed.keys[0]])
        )
        return (
            append_batch(CUSTOMER_TRUSTED, consented(increment.new))
            if feed is CUSTOMER
            else increment
        )

    trusted_customers, landing_phones, landing_devices = run_concurrently(
        lakehouse.spark, ingest_feed, FEEDS
    )

    new_readings = get_newly_consented_readings(
        landing_phones, trusted_customers, PHONE, cutoff=True
    )
    trusted_phones = append_batch(
        PHONE_TRUSTED, new_readings.sortWithinPartitions(PHONE.time)
    )

    # The curated emails cover all earlier trusted readings, which avoids rescanning them.
    existing_curated = lakehouse.batch_log(
        CUSTOMER_CURATED, trusted_customers.new.schema
    ).before(delivery_id)
    users = trusted_phones.new.select(PHONE.sender).union(
        existing_curated.select("email")
    )
    curated_customers = append_batch(
        CUSTOMER_CURATED,
        active_customers(trusted_customers.whole, users).subtract(existing_curated),
    )

    new_readings = get_newly_consented_readings(
        landing_devices, curated_customers, DEVICE, cutoff=False
    )
    trusted_devices = append_batch(
        DEVICE_TRUSTED, new_readings.sortWithinPartitions(DEVICE.time)
    )
    append_batch(
        TRAINING_TABLE, build_new_training_rows(trusted_devices, trusted_phones)
    )
