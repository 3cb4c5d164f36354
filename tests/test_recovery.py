"""Check that streaming jobs process records exactly once, regardless of batch boundaries or crashes."""

import logging
import random
from contextlib import contextmanager
from itertools import batched
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_datasets
from tests.helpers import (
    add_file,
    assert_matches_spec,
    assert_same_rows,
    crash_writing,
    minutes,
    run_query,
)
from tripmetrics.jobs import JOBS
from tripmetrics.stores.lifetime import read_lifetime_totals
from tripmetrics.streaming.runner import StreamJob

STREAMING_DATASETS = [
    "trips",
    "trip_messages",
    "enriched_messages",
    "aggregated_messages",
    "api_requests",
]

STREAM_JOBS = [
    "enrich_and_split_job",
    "driver_window_job",
    "metrics_sink_job",
    "latest_store_merge",
    "all_jobs_end_to_end",
    "sink_without_redeliveries",
    "stream_closed_windows",
    "stream_running_totals",
    "stream_late_split",
    "stream_dedupe_trips",
    "stream_quality_counters",
    "stream_sliding_region_demand",
    "stream_driver_sessions",
    "stream_region_leaderboard",
    "stream_stale_lookups",
    "stream_trip_corrections",
]
ORDER_SENSITIVE_JOBS = [
    "passenger_window_job",
    "metrics_sink_job",
    "latest_store_merge",
    "all_jobs_end_to_end",
    "stream_closed_windows",
    "stream_dedupe_trips",
    "stream_driver_sessions",
    "stream_stale_lookups",
]


class IncrementalDatasetWriter:
    """Writes edge-case datasets to a directory: static datasets up front, streaming datasets in three batches."""

    def __init__(self, data_dir: str):
        self.folder, self.thirds = data_dir, {}
        for name, rows in generate_edge_case_datasets(seed=1).items():
            if name in STREAMING_DATASETS:
                self.thirds[name] = batched(rows, len(rows) // 3 + 1)
            else:
                add_file(data_dir, name, rows)

    def deliver(self, num_batches: int) -> None:
        for _ in range(num_batches):
            for name, batches in self.thirds.items():
                add_file(self.folder, name, list(next(batches)))


@contextmanager
def crash_after_first_batch():
    """Simulate a crash after a batch is written to all sinks but before its checkpoint is committed."""
    original_start = StreamJob.start

    def start_with_crash(job, stream_df, handler, *args, **kwargs):
        def process_batch_and_crash(batch_df, write_id):
            handler(batch_df, write_id)
            raise OSError("simulated crash")

        is_ingestion_query = "checkpoint" in kwargs
        return original_start(
            job,
            stream_df,
            handler if is_ingestion_query else process_batch_and_crash,
            *args,
            **kwargs,
        )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated crash"
    ):
        patch.setattr(StreamJob, "start", start_with_crash)
        yield


@pytest.mark.parametrize(
    "name",
    [
        "archive_topics_json_lines",
        "stream_driver_sessions",
        "stream_dedupe_trips",
        "sink_without_redeliveries",
    ],
)
def test_restart_preserves_state_and_is_noop_without_new_data(spark, name, inbox, out):
    writer = IncrementalDatasetWriter(inbox)
    for num_batches in (2, 1, 0):
        writer.deliver(num_batches)
        assert_matches_spec(JOBS[name](spark, inbox, out), name, inbox)


@pytest.mark.parametrize(
    "name",
    [
        "stream_sliding_region_demand",
        "stream_quality_counters",
        "stream_region_leaderboard",
    ],
)
def test_windowed_views_do_not_use_state_store(spark, name, awkward, out):
    assert_matches_spec(JOBS[name](spark, awkward, out), name, awkward)
    assert list(Path(out).glob("_progress/*/checkpoint/state")) == []


def test_windows_are_not_republished_after_crash(spark, awkward, out):
    with crash_writing("aggregated_messages.parquet", just_after=True):
        JOBS["region_window_job"](spark, awkward, out)
    assert_matches_spec(
        JOBS["region_window_job"](spark, awkward, out), "region_window_job", awkward
    )


@pytest.mark.parametrize("table", ["cache", "h3_metrics"])
def test_sink_recovers_partially_written_batch(spark, table, inbox, out):
    writer = IncrementalDatasetWriter(inbox)
    sink = JOBS["metrics_sink_job"]
    writer.deliver(1)
    sink(spark, inbox, out)
    writer.deliver(2)
    with crash_writing(table):
        sink(spark, inbox, out)
    assert_matches_spec(sink(spark, inbox, out), "metrics_sink_job", inbox)


@pytest.mark.parametrize("name", ["incremental_trip_load", "persistent_store_upsert"])
def test_load_recovers_from_crash_and_is_idempotent(spark, name, awkward, out):
    with crash_writing("driver_metrics"):
        JOBS[name](spark, awkward, out)
    for _ in range(2):
        assert_matches_spec(JOBS[name](spark, awkward, out), name, awkward)


@pytest.mark.parametrize("name", ["incremental_trip_load", "persistent_store_upsert"])
def test_incremental_loads_match_full_load(spark, name, awkward, tmp_path, out):
    for batch_index in range(2):
        for dataset, rows in generate_edge_case_datasets().items():
            add_file(
                tmp_path / str(batch_index),
                dataset,
                rows[batch_index::2] if dataset in STREAMING_DATASETS else rows,
            )
        result_df = JOBS[name](spark, str(tmp_path / str(batch_index)), out)
    assert_matches_spec(result_df, name, awkward)


def test_load_is_treated_as_new_when_content_or_file_differs(
    spark, tmp_path, out, caplog
):
    def run_load(dir_name: str, **options) -> tuple[int, int]:
        published_df = JOBS["publish_trip_messages"](
            spark, str(tmp_path / dir_name), out, **options
        )
        totals_df = JOBS["incremental_trip_load"](
            spark, str(tmp_path / dir_name), out, **options
        )
        message_count = spark.read.parquet(f"{out}/trip_messages.parquet").count()
        assert (
            totals_df.filter("entity_type = 'h3'").first().trip_count == message_count
        )
        return published_df.first().distance_km, message_count

    trips = [
        {"trip_id": 1, "start_time": minutes(start), "price": 2.0} for start in (0, 1)
    ]
    for dir_name, distance_km in [("first", 1), ("twin", 1), ("changed", 9)]:
        add_file(tmp_path / dir_name, "drivers", [])
        add_file(
            tmp_path / dir_name,
            "trips",
            [row | {"distance_km": distance_km} for row in trips],
        )
    with caplog.at_level(logging.WARNING, "tripmetrics"):
        assert [run_load("first"), run_load("first"), run_load("twin")] == [
            (1, 2),
            (1, 2),
            (1, 4),
        ]
    assert caplog.text.count("already") == 2

    [original_file], [changed_file] = (
        (tmp_path / dir_name / "trips.parquet").iterdir()
        for dir_name in ("first", "changed")
    )
    original_file.write_bytes(changed_file.read_bytes())
    assert [
        run_load("first"),
        run_load("first", load_id="a/b"),
        run_load("twin", load_id="a/b"),
    ] == [(9, 6), (9, 8), (9, 8)]


def test_failed_backfill_rerun_preserves_tables_without_double_counting(
    spark, awkward, out
):
    JOBS["backfill_metric_tables"](spark, awkward, out)
    with crash_writing("driver_metrics"):
        JOBS["backfill_metric_tables"](spark, awkward, out)
    counts_df = read_lifetime_totals(spark, out).select(
        "entity_type", "entity_id", "trip_count"
    )
    expected = run_query(
        awkward,
        "SELECT entity_type, entity_id, count(*) FROM trips_by_entity GROUP BY ALL",
    )
    assert_same_rows(counts_df.collect(), expected)
