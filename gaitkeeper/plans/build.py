"""Run the five curation jobs in order as a resumable full build."""

from __future__ import annotations

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame

from gaitkeeper.feeds import DERIVED_TABLES, TRAINING_TABLE, Landing
from gaitkeeper.operators.frames import count_table_rows
from gaitkeeper.plans.jobs import DAY_COLUMN, STRICT_CONFIG, BuildConfig, create_jobs
from gaitkeeper.sources import files
from gaitkeeper.sources.lakehouse import Lakehouse

logger = logging.getLogger(__name__)

_BUILD_METADATA_FILE = "_build.json"


def build(
    lakehouse: Lakehouse,
    landing: Landing,
    config: BuildConfig = STRICT_CONFIG,
    *,
    resume: bool = False,
    through: str = TRAINING_TABLE,
    by_day: bool = False,
) -> dict[str, int]:
    """Build tables up to and including `through`; return the run number that wrote each table.

    Each completed job is recorded in `_build.json` under the lakehouse root. A new build is run 1
    and overwrites every table. With `resume`, the previous build continues under the next run
    number: completed tables are skipped, and the interrupted job's partial output is overwritten.
    With `by_day`, the sensor and training tables are partitioned by `epoch_day`.
    """
    if through not in DERIVED_TABLES:
        raise ValueError(f"no job writes {through}")
    metadata_path = f"{lakehouse.root}/{_BUILD_METADATA_FILE}"
    last_build = (
        files.read_json_document(lakehouse.spark, metadata_path) if resume else None
    )
    if last_build and BuildConfig(**last_build["rules"]) != config:
        raise ValueError(
            f"the build to resume was started with other rules: {last_build['rules']}"
        )

    finished = {}
    for name in DERIVED_TABLES if last_build else ():
        if name not in last_build["finished"] or not lakehouse.table(name).is_ready():
            break
        finished[name] = last_build["finished"][name]
    metadata = {
        "rules": asdict(config),
        "run": last_build["run"] + 1 if last_build else 1,
        "finished": finished,
    }
    files.write_json_document(lakehouse.spark, metadata_path, metadata)

    for job in create_jobs(config)[len(finished) : DERIVED_TABLES.index(through) + 1]:
        partition_cols = [DAY_COLUMN] if by_day and job.writes_readings else []
        job.run(lakehouse, landing.tables(), partition_by=partition_cols)
        finished[job.output] = metadata["run"]
        files.write_json_document(lakehouse.spark, metadata_path, metadata)
    return finished


def read_last_build_config(lakehouse: Lakehouse) -> BuildConfig:
    """Return the config of the last full build, or `STRICT_CONFIG` if there has been none."""
    last_build = files.read_json_document(
        lakehouse.spark, f"{lakehouse.root}/{_BUILD_METADATA_FILE}"
    )
    return BuildConfig(**last_build["rules"]) if last_build else STRICT_CONFIG


def report_row_counts(lakehouse: Lakehouse, landing: Landing) -> dict[str, int]:
    """Log and return the row counts of all eight tables of a finished build.

    Derived table counts are recorded at write time, so only the landing tables are scanned.
    """
    row_counts = dict(count_table_rows(landing.tables()).collect())
    row_counts |= {name: lakehouse.table(name).size() for name in DERIVED_TABLES}
    logger.info("rows: %s", row_counts)
    return row_counts


def read_derived_tables(lakehouse: Lakehouse) -> dict[str, DataFrame]:
    """Read the five derived tables of a finished build."""
    return {name: lakehouse.read(name) for name in DERIVED_TABLES}
