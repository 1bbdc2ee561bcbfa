"""Compute the contents of a build without writing its tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from gaitkeeper.feeds import CONSENT_COLUMN, CUSTOMER_CURATED, DEVICE, PHONE, Landing
from gaitkeeper.operators import gates
from gaitkeeper.operators.alignment import join_on_timestamp, training_rows
from gaitkeeper.operators.frames import project
from gaitkeeper.operators.joins import plan_skew_tiles
from gaitkeeper.plans.jobs import STRICT_CONFIG, BuildConfig
from gaitkeeper.sources.scratch import materialize


class Outline:
    """A build's zones, with join fan-out represented by a `copies` weight instead of duplicate rows.

    Reports sum these weights without materializing duplicates or joined pairs. Their cost scales
    with the input size, even when the training table grows quadratically.
    """

    def __init__(self, landing: Landing, rules: BuildConfig = STRICT_CONFIG) -> None:
        self.landing = landing
        self.rules = rules

    @cached_property
    def trusted_customers(self) -> DataFrame:
        """Customer records with research consent."""
        return gates.consented(self.landing.customers)

    @cached_property
    def latest_readings(self) -> DataFrame:
        """The latest `timestamp` for each `user` in the phone landing table."""
        phones = self.landing.phones
        return phones.groupBy(phones[PHONE.sender]).agg(
            F.max(PHONE.time).alias(PHONE.time)
        )

    @cached_property
    def trusted_users(self) -> DataFrame:
        """Users with a trusted reading. If any reading passes the consent filter, the latest does."""
        earliest_grants = gates.get_earliest_grants(self.trusted_customers, PHONE)
        users = self.latest_readings.join(earliest_grants, PHONE.sender)
        if self.rules.cutoff:
            users = users.filter(col(PHONE.time) >= col("since"))
        return users.select(PHONE.sender)

    @cached_property
    def curated_customers(self) -> DataFrame:
        """Distinct trusted customer records whose email has a trusted reading."""
        return gates.active_customers(self.trusted_customers, self.trusted_users)

    @cached_property
    def curated_keys(self) -> DataFrame:
        """Email, serial and consent time of curated customers, materialized to avoid rescans."""
        return materialize(
            self.curated_customers.select("email", "serialnumber", CONSENT_COLUMN)
        )

    @cached_property
    def device_owners(self) -> DataFrame:
        """Customer records whose serial numbers are used to filter device readings."""
        is_curated = self.rules.device_gate == CUSTOMER_CURATED
        return self.curated_keys if is_curated else self.trusted_customers

    @cached_property
    def dropped_customers(self) -> DataFrame:
        """Trusted customer records excluded from the curated zone."""
        return gates.find_inactive_customers(self.trusted_customers, self.trusted_users)

    @cached_property
    def phones(self) -> DataFrame:
        """The `user` and `timestamp` of trusted phone readings, weighted by `copies`."""
        keys = project(self.landing.phones, PHONE.keys)
        weighted = gates.with_consent_match_count(
            keys, self.trusted_customers, PHONE, cutoff=self.rules.cutoff
        )
        return weighted.filter(col("copies") > 0)

    @cached_property
    def devices(self) -> DataFrame:
        """Trusted device readings, weighted by `copies`."""
        return self.devices_of(self.device_owners)

    def devices_of(self, customers: DataFrame) -> DataFrame:
        """Return device readings that match consenting `customers`, weighted by `copies`."""
        weighted = gates.with_consent_match_count(
            self.landing.devices, customers, DEVICE, cutoff=False
        )
        return weighted.filter(col("copies") > 0)

    def paired(self, devices: DataFrame) -> DataFrame:
        """Join weighted device readings to phone counts on timestamp and count training `pairs`."""
        phone_counts = self.phones.groupBy(PHONE.time).agg(
            F.sum("copies").alias("partners")
        )
        joined = join_on_timestamp(devices, phone_counts, self.device_tiles)
        return joined.withColumn("pairs", col("copies") * col("partners"))

    @cached_property
    def device_tiles(self) -> DataFrame | None:
        """The skew-join tiling plan for hot timestamps in the device readings."""
        return plan_skew_tiles(self.landing.devices.select(DEVICE.time).dropna())

    def instants(self) -> DataFrame:
        """Count `device_rows`, `phone_rows` and `pairs` per timestamp (`instant`), including null."""
        zero = lit(0)
        devices = self.devices.select(DEVICE.time, "copies", zero)
        phones = self.phones.select(PHONE.time, zero, "copies")
        count_cols = ["device_rows", "phone_rows"]
        combined = devices.union(phones).toDF("instant", *count_cols)
        totals = combined.groupBy("instant").agg(
            *(F.sum(name).alias(name) for name in count_cols)
        )
        pair_count = col("device_rows") * col("phone_rows")
        return totals.withColumn(
            "pairs", when(col("instant").isNull(), 0).otherwise(pair_count)
        )

    def training_rows(self) -> DataFrame:
        """Build the training rows in a single query plan, without writing trusted sensor tables."""
        phones = gates.join_on_consent(
            self.landing.phones, self.trusted_customers, PHONE, cutoff=self.rules.cutoff
        )
        return training_rows(self.devices, phones)
