"""Tests that streaming jobs match batch results regardless of ordering, batching and restarts.

The edge-case dataset arrives in random order, in three files per feed. Each job fails after
processing its second micro-batch but before Spark commits it, so the restart replays that batch.
Logs are compacted before the third micro-batch.
"""

import random
import uuid
from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from gaitkeeper.feeds import (
    CUSTOMER,
    DEVICE,
    DEVICE_TRUSTED,
    FEEDS,
    PHONE,
    PHONE_TRUSTED,
    TRAINING_TABLE,
)
from gaitkeeper.learning.formulas import Model
from gaitkeeper.learning.step_detector import detect_steps, train_step_detector
from gaitkeeper.operators.alignment import training_rows
from gaitkeeper.operators.gates import filter_by_consent
from gaitkeeper.operators.increments import prune_by_senders
from gaitkeeper.plans import sql as plans_sql
from gaitkeeper.plans.outline import Outline
from gaitkeeper.sources import batched
from gaitkeeper.sources.batched import BATCH_COLUMN
from gaitkeeper.sources.dataset import read_landing
from gaitkeeper.sources.lakehouse import Lakehouse
from gaitkeeper.streaming import gates, ingest, sql, summaries
from gaitkeeper.streaming.runtime import read_lines_stream, watch_parquet
from gaitkeeper.streaming.scoring import SCORED_READINGS, score_phones
from tests.datasets import write_edge_case_dataset
from tests.support import Stop, assert_same_table, frame, run_duckdb, write_lines

NUM_FILES = 3
REFERENCE_QUERIES = {
    "ingest": sql.DISTINCT_DEVICE_READINGS,
    "phone_gate": plans_sql.TRUSTED_PHONES,
    "device_gate": sql.CONSENTED_DEVICES,
    "align": plans_sql.TRAINING_ROWS,
    "consent": sql.CONSENT_STATES,
    "motion": sql.MOTION_WINDOWS,
    "sessions": sql.DEVICE_SESSIONS,
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture(scope="module")
def inbox(data_dir, tmp_path_factory):
    inbox_dir = tmp_path_factory.mktemp("inbox")

    def shuffle_and_split(name):
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        row_order = random.Random(name).sample(range(table.num_rows), table.num_rows)
        return enumerate(
            table.take(row_order[index::NUM_FILES]) for index in range(NUM_FILES)
        )

    for feed in FEEDS:
        (inbox_dir / feed.name).mkdir()
        for index, part in shuffle_and_split(feed.landing):
            pq.write_table(part, inbox_dir / feed.name / f"{index}.parquet")
    for index, part in shuffle_and_split("step_trainer_lines"):
        write_lines(
            inbox_dir / "lines" / f"upload{index}" / "a.txt", part["line"].to_pylist()
        )
    return inbox_dir


@pytest.fixture(scope="module")
def model_path(spark, data_dir, tmp_path_factory):
    _, phones_df, devices_df = read_landing(spark, data_dir)
    path = str(tmp_path_factory.mktemp("models") / "steps")
    train_step_detector(training_rows(devices_df, phones_df), path)
    return path


@pytest.fixture(scope="module")
def stop_after_second_batch():
    """Make every job fail after processing batch 1, unless it was restarted at that batch."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch(writer, process_batch):
        processed_batch_ids = []

        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            processed_batch_ids.append(batch_id)
            if processed_batch_ids == [0, 1]:
                raise Stop

        return original_foreach_batch(writer, process_then_fail)

    with mock.patch.object(DataStreamWriter, "foreachBatch", foreach_batch):
        yield


@pytest.fixture(scope="module")
def outcomes(shuffling_spark, data_dir, inbox, model_path, stop_after_second_batch):
    """Run the jobs concurrently and yield futures of (lakehouse, final rows), keyed by job name."""
    spark = shuffling_spark
    zones = Outline(read_landing(spark, data_dir))
    customers_df = zones.landing.customers
    curated_keys = zones.curated_keys

    def read_stream(feed):
        return watch_parquet(spark, str(inbox / feed.name), feed, files_per_batch=1)

    lines_df = read_lines_stream(spark, str(inbox / "lines"), files_per_batch=1)
    jobs = {
        "align": (
            TRAINING_TABLE,
            gates.align_feeds,
            read_stream(DEVICE),
            read_stream(PHONE),
            customers_df,
            curated_keys,
        ),
        "sessions": (
            summaries.DEVICE_SESSIONS,
            summaries.track_sessions,
            read_stream(DEVICE),
            customers_df,
        ),
        "ingest": (
            ingest.ingested_table_name(DEVICE),
            ingest.ingest_files,
            lines_df,
            DEVICE,
        ),
        "phone_gate": (
            PHONE_TRUSTED,
            gates.gate_phones,
            read_stream(PHONE),
            customers_df,
        ),
        "device_gate": (
            DEVICE_TRUSTED,
            gates.gate_devices,
            read_stream(DEVICE),
            read_stream(CUSTOMER),
        ),
        "consent": (
            summaries.CONSENT_STATE,
            summaries.track_consent,
            read_stream(CUSTOMER),
        ),
        "motion": (
            summaries.MOTION_WINDOWS,
            summaries.track_motion,
            read_stream(PHONE),
            customers_df,
        ),
        "steps": (
            SCORED_READINGS,
            score_phones,
            read_stream(PHONE),
            customers_df,
            model_path,
        ),
    }

    def run_with_restart(name, table_name, start_query, *inputs):
        def open_lakehouse_in_new_database():
            return Lakehouse(
                spark, f"test_{uuid.uuid4().hex}", f"{inbox}-{name}", "parquet"
            )

        with pytest.raises(StreamingQueryException, match="Stop"):
            start_query(open_lakehouse_in_new_database(), *inputs).awaitTermination()
        lakehouse = open_lakehouse_in_new_database()
        restarted_query = start_query(lakehouse, *inputs)
        restarted_query.awaitTermination()
        assert [progress.batchId for progress in restarted_query.recentProgress] == [
            1,
            2,
        ]
        return lakehouse, lakehouse.read(table_name).drop(BATCH_COLUMN).toArrow()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(batched, "COMPACT_EVERY", 2)
        patch.setattr(batched, "COMPACT_AT_GROWTH", 1)
        yield {
            name: pool.submit(run_with_restart, name, *job)
            for name, job in jobs.items()
        }


@pytest.mark.parametrize("job", REFERENCE_QUERIES)
def test_streaming_output_matches_batch_result(outcomes, data_dir, job):
    _, actual = outcomes[job].result()
    assert actual.num_rows
    assert_same_table(actual, run_duckdb(data_dir, REFERENCE_QUERIES[job]))


def test_streaming_scores_match_batch_scores_from_saved_model(
    spark, outcomes, data_dir, model_path
):
    customers_df, phones_df, _ = read_landing(spark, data_dir)
    expected_df = detect_steps(
        Model.load(model_path), filter_by_consent(phones_df, customers_df, PHONE)
    )
    assert_same_table(outcomes["steps"].result()[1], expected_df.toArrow())


def test_malformed_lines_are_quarantined_exactly_once(outcomes, data_dir):
    lakehouse, _ = outcomes["ingest"].result()
    malformed_sql = """
        SELECT line FROM step_trainer_lines WHERE trim(line, e' \\t') <> ''
            AND if(json_valid(line), json_type(line), '') <> 'OBJECT'
    """
    quarantined_df = lakehouse.read(ingest.malformed_table_name(DEVICE)).filter(
        "file_path LIKE '%/a.txt'"
    )
    assert_same_table(
        quarantined_df.select("line").toArrow(), run_duckdb(data_dir, malformed_sql)
    )


@pytest.mark.parametrize("rows", [100_000, 1_000_000])
def test_sender_pruning_bounds_rows_scanned_regardless_of_table_size(
    shuffling_spark, tmp_path, rows
):
    readings_df = shuffling_spark.range(rows, numPartitions=1)
    readings_df.selectExpr("lpad(id DIV 10, 7) AS sender", "id").write.parquet(
        f"{tmp_path}/log"
    )
    senders_df = frame(shuffling_spark, "sender string", [("   1234",), (None,)])
    pruned_df = prune_by_senders(
        shuffling_spark.read.parquet(f"{tmp_path}/log"), "sender", senders_df
    )
    assert len(pruned_df.collect()) == 10
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 20_000
