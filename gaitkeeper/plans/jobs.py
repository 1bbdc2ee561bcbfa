"""The five curation jobs. Each applies one transformation to its inputs and writes one table."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gaitkeeper.audits.checks import assert_no_pii_columns
from gaitkeeper.feeds import (
    CUSTOMER,
    CUSTOMER_CURATED,
    CUSTOMER_TRUSTED,
    DEVICE,
    DEVICE_TRUSTED,
    PHONE,
    PHONE_TRUSTED,
    TRAINING_TABLE,
    SensorFeed,
)
from gaitkeeper.functions.instants import DAY_MS, epoch_day
from gaitkeeper.operators.alignment import training_rows
from gaitkeeper.operators.frames import lowercase_column_names, project
from gaitkeeper.operators.gates import active_customers, join_on_consent, consented
from gaitkeeper.sources.lakehouse import Lakehouse

logger = logging.getLogger(__name__)

DEVICE_GATES = (CUSTOMER_CURATED, CUSTOMER_TRUSTED)
DAY_COLUMN = "epoch_day"


@dataclass(frozen=True)
class BuildConfig:
    """Configuration options for a build.

    With `cutoff`, only phone readings taken at or after consent are kept; without it, all of a
    consenting customer's readings are. `device_gate` is the customer table whose serial numbers
    filter device readings. With `new_keys`, the trusted customer table keeps any columns beyond
    the ten in the declared schema.
    """

    cutoff: bool = True
    device_gate: str = CUSTOMER_CURATED
    new_keys: bool = False

    def __post_init__(self) -> None:
        if self.device_gate not in DEVICE_GATES:
            raise ValueError(
                f"device_gate must be one of {DEVICE_GATES}, not {self.device_gate}"
            )


STRICT_CONFIG = BuildConfig()


@dataclass(frozen=True)
class Period:
    """A half-open time range [`start`, `end`), where None means unbounded.

    Readings with a null timestamp belong to a period with no `end`, so that consecutive periods
    include every reading exactly once.
    """

    start: int | None = None
    end: int | None = None

    def select(self, df: DataFrame) -> DataFrame:
        """Filter readings to this period, pruning day partitions; pass customer tables through."""
        time_col = _get_time_column(df)
        if time_col is None:
            return df
        unit_ms_by_col = (
            {time_col: 1, DAY_COLUMN: DAY_MS}
            if DAY_COLUMN in df.columns
            else {time_col: 1}
        )
        for name, unit_ms in unit_ms_by_col.items():
            if self.start is not None:
                df = df.filter(df[name].isNull() | (df[name] >= self.start // unit_ms))
            if self.end is not None:
                df = df.filter(df[name] <= (self.end - 1) // unit_ms)
        return df


ALL_TIME = Period()


@dataclass(frozen=True)
class Job:
    """A job that transforms the `inputs` tables with `rule` and writes the `output` table."""

    name: str
    inputs: tuple[str, ...]
    output: str
    rule: Callable[..., DataFrame]

    @property
    def writes_readings(self) -> bool:
        """Whether the output has a timestamp column, so it can be partitioned and appended by time."""
        return self.output in (PHONE_TRUSTED, DEVICE_TRUSTED, TRAINING_TABLE)

    def run(
        self,
        lakehouse: Lakehouse,
        input_overrides: Mapping[str, DataFrame] | None = None,
        *,
        partition_by: Sequence[str] = (),
        append: bool = False,
        period: Period = ALL_TIME,
    ) -> None:
        """Apply `rule` to the inputs for `period`, then overwrite or `append` to the output table.

        Inputs not in `input_overrides` are read from the catalog. The job fails before writing if
        an input is missing or incomplete, or if the training table would contain a PII column. The
        `epoch_day` partition column is derived from the reading timestamp.
        """
        input_overrides = input_overrides or {}
        inputs = [
            input_overrides[name] if name in input_overrides else lakehouse.read(name)
            for name in self.inputs
        ]
        result = self.rule(
            *(period.select(lowercase_column_names(table)) for table in inputs)
        )
        if self.output == TRAINING_TABLE:
            assert_no_pii_columns(result)
        if DAY_COLUMN in partition_by and self.writes_readings:
            result = result.withColumn(
                DAY_COLUMN, epoch_day(col(_get_time_column(result)))
            )
        table = lakehouse.table(self.output, partition_by)
        if append:
            table.append(result)
        else:
            table.replace(result)
        logger.info("%s wrote %s", self.name, self.output)


def _get_time_column(df: DataFrame) -> str | None:
    """Return the timestamp column name for sensor readings or training rows, otherwise None."""
    sensors = [
        sensor for sensor in (PHONE, DEVICE) if set(sensor.columns) <= set(df.columns)
    ]
    return sensors[0].time if sensors else None


def _build_trusted_customers(new_keys: bool, customers: DataFrame) -> DataFrame:
    return consented(customers if new_keys else project(customers, CUSTOMER.columns))


def _build_trusted_readings(
    sensor: SensorFeed, cutoff: bool, readings: DataFrame, customers: DataFrame
) -> DataFrame:
    return join_on_consent(
        project(readings, sensor.columns), customers, sensor, cutoff=cutoff
    )


def create_jobs(config: BuildConfig = STRICT_CONFIG) -> list[Job]:
    """Create the jobs in dependency order. By default, the fourth reads a curated table."""
    return [
        Job(
            "customer_landing_to_trusted",
            (CUSTOMER.landing,),
            CUSTOMER_TRUSTED,
            partial(_build_trusted_customers, config.new_keys),
        ),
        Job(
            "accelerometer_landing_to_trusted",
            (PHONE.landing, CUSTOMER_TRUSTED),
            PHONE_TRUSTED,
            partial(_build_trusted_readings, PHONE, config.cutoff),
        ),
        Job(
            "customer_trusted_to_curated",
            (CUSTOMER_TRUSTED, PHONE_TRUSTED),
            CUSTOMER_CURATED,
            active_customers,
        ),
        Job(
            "step_trainer_landing_to_trusted",
            (DEVICE.landing, config.device_gate),
            DEVICE_TRUSTED,
            partial(_build_trusted_readings, DEVICE, False),
        ),
        Job(
            "machine_learning_curated",
            (DEVICE_TRUSTED, PHONE_TRUSTED),
            TRAINING_TABLE,
            training_rows,
        ),
    ]
