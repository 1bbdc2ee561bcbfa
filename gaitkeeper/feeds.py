"""Feed definitions, their schemas and the names of derived tables.

All timestamps are bigint epoch milliseconds. Every column is nullable and rows may be duplicated.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

CONSENT_COLUMN = "sharewithresearchasofdate"

CUSTOMER_TRUSTED = "customer_trusted"
PHONE_TRUSTED = "accelerometer_trusted"
CUSTOMER_CURATED = "customers_curated"
DEVICE_TRUSTED = "step_trainer_trusted"
TRAINING_TABLE = "machine_learning_curated"
DERIVED_TABLES = (
    CUSTOMER_TRUSTED,
    PHONE_TRUSTED,
    CUSTOMER_CURATED,
    DEVICE_TRUSTED,
    TRAINING_TABLE,
)


@dataclass(frozen=True, eq=False)
class Feed:
    """A source feed definition: column names, SQL types and join keys."""

    name: str
    columns: Mapping[str, str]
    keys: tuple[str, ...]

    @property
    def landing(self) -> str:
        """Name of the landing table, which holds the feed's typed records as received."""
        return f"{self.name}_landing"

    @property
    def schema(self) -> str:
        """The declared schema as a DDL string."""
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )


@dataclass(frozen=True, eq=False)
class SensorFeed(Feed):
    """A sensor feed keyed by sender and time. The sender joins to the customer column `owner`."""

    owner: str

    @property
    def sender(self) -> str:
        """Name of the column identifying the account or device that sent a reading."""
        return self.keys[0]

    @property
    def time(self) -> str:
        """Name of the event time column, which uses the sender's own clock."""
        return self.keys[1]

    @property
    def channels(self) -> tuple[str, ...]:
        """Names of the measurement columns."""
        return tuple(name for name in self.columns if name not in self.keys)


CUSTOMER = Feed(
    name="customer",
    columns={
        "customername": "string",
        "email": "string",
        "phone": "string",
        "birthday": "string",
        "serialnumber": "string",
        "registrationdate": "bigint",
        "lastupdatedate": "bigint",
        "sharewithresearchasofdate": "bigint",
        "sharewithpublicasofdate": "bigint",
        "sharewithfriendsasofdate": "bigint",
    },
    keys=("email",),
)
PHONE = SensorFeed(
    name="accelerometer",
    columns={
        "user": "string",
        "timestamp": "bigint",
        "x": "double",
        "y": "double",
        "z": "double",
    },
    keys=("user", "timestamp"),
    owner="email",
)
DEVICE = SensorFeed(
    name="step_trainer",
    columns={
        "sensorreadingtime": "bigint",
        "serialnumber": "string",
        "distancefromobject": "int",
    },
    keys=("serialnumber", "sensorreadingtime"),
    owner="serialnumber",
)
FEEDS = (CUSTOMER, PHONE, DEVICE)

PRIVACY_REQUESTS = Feed(
    name="privacy_requests",
    columns={
        "request_id": "bigint",
        "email": "string",
        "kind": "string",
        "requestedat": "bigint",
    },
    keys=("request_id",),
)

TRAINING_COLUMNS = (*DEVICE.columns, *PHONE.channels)
TRAINING_SCHEMA = f"{DEVICE.schema}, x double, y double, z double"


class Landing(NamedTuple):
    """Typed landing DataFrames for the three feeds."""

    customers: DataFrame
    phones: DataFrame
    devices: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Return the DataFrames keyed by landing table name."""
        return {feed.landing: df for feed, df in zip(FEEDS, self)}

    def sensors(self) -> dict[SensorFeed, DataFrame]:
        """Return the sensor DataFrames keyed by feed."""
        return {PHONE: self.phones, DEVICE: self.devices}
