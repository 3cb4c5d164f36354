"""Test job side outputs: published messages, quarantined records, exports and tables."""

import json
import logging
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    T0,
    add_file,
    assert_same_rows,
    crash_writing,
    make_message,
    minutes,
    run_query,
    write_datasets,
)
from tripmetrics.entities import ID_FIELDS, get_topics
from tripmetrics.jobs import JOBS
from tripmetrics.plans import replay
from tripmetrics.sources.logs import MESSAGE_SCHEMA, open_log, read_dead_letters
from tripmetrics.sources.tables import WriteId
from tripmetrics.stores.cache import read_cache
from tripmetrics.stores.catalog import load

TRIP = {
    "driver_id": "d1",
    "passenger_id": '["p"]',
    "start_location_id": 6,
    "duration_min": 10.0,
    "price": 2.5,
}
VAN_DRIVER = {"row_no": 1, "driver_id": "d1", "vehicle_type": "van"}
ENTITY_IDS = {"driver": "d1", "passenger": '["p"]', "vehicle_type": "van", "h3": "6"}


def read_payloads_by_topic(spark, folder: str, layer: str) -> dict[str, dict]:
    messages_df = open_log(spark, folder, layer).read(get_topics(layer))
    return {row.topic: json.loads(row.payload) for row in messages_df.collect()}


def read_json_lines(folder: Path, pattern: str) -> list[dict]:
    return [
        json.loads(line)
        for file in folder.glob(f"{pattern}/part-*")
        for line in file.read_bytes().splitlines()
    ]


def read_arrivals_by_step(folder: str) -> list[list[datetime]]:
    """Return the sorted arrival times of each raw log batch, ordered by batch directory name."""
    batch_dirs = sorted(Path(folder).glob("trip_messages.parquet/batch=*"))
    return [
        sorted(
            pq.read_table(batch_dir, columns=["arrived_at"])["arrived_at"].to_pylist()
        )
        for batch_dir in batch_dirs
    ]


def test_single_trip_propagates_through_all_layers(spark, inbox, out):
    # The second payload is synthetic invalid input that should be rejected.
    trips = [
        make_message(
            1,
            "trips_stream",
            minutes(7),
            TRIP | {"start_time": "2025-03-31T00:01:02.5"},
        )
    ]
    write_datasets(
        inbox,
        drivers=[VAN_DRIVER],
        trip_messages=[*trips, make_message(2, "trips_stream", T0, "oops")],
    )
    JOBS["all_jobs_end_to_end"](spark, inbox, out)

    measures = {
        "start_time": "2025-03-31T00:01:02.5",
        "duration_min": 10.0,
        "distance_km": 0.0,
        "price": 2.5,
    }
    metrics = {
        "trip_count": 1,
        "avg_duration": 10.0,
        "total_distance": 0.0,
        "total_revenue": 2.5,
    }
    earliest_start = {"start_time": "2025-03-31T00:01:02.500000"}
    window_bounds = {
        "window_start": "2025-03-31T00:05:00",
        "window_end": "2025-03-31T00:10:00",
    }
    enriched, aggregated = (
        read_payloads_by_topic(spark, out, layer)
        for layer in ("enriched", "aggregated")
    )
    cache = {row.cache_key: row for row in read_cache(spark, out).collect()}
    for entity_type, id_field in ID_FIELDS.items():
        entity_key = {id_field: ENTITY_IDS[entity_type]}
        entry = cache[f"{entity_type}:{ENTITY_IDS[entity_type]}"]
        assert enriched[f"enriched.{entity_type}"] == entity_key | measures
        assert (
            aggregated[f"aggregated.{entity_type}"]
            == entity_key | metrics | earliest_start | window_bounds
        )
        assert (
            load(spark, out, f"{entity_type}_metrics")
            .drop("total_duration")
            .first()
            .asDict()
            == entity_key | metrics
        )
        assert (json.loads(entry.payload), entry.expires_at) == (
            entity_key | metrics | earliest_start,
            minutes(24 * 60 + 10),
        )
    rejected_df = open_log(spark, out, "enriched").rejected()
    assert rejected_df.collect() == [
        (2, "rejected.trips_stream", T0, "oops", "not_object")
    ]


def test_trip_replay_matches_backfilled_totals(spark, awkward, inbox):
    JOBS["publish_trip_messages"](spark, awkward, inbox)
    add_file(inbox, "drivers", pq.read_table(f"{awkward}/drivers.parquet").to_pylist())
    [(max_start_time,)] = run_query(
        awkward, "SELECT max(start_time) FROM replayed_trips"
    )
    trips = pq.read_table(
        f"{awkward}/trips.parquet", filters=[("start_time", "<=", max_start_time)]
    )
    add_file(inbox, "trips", trips.to_pylist())
    backfilled_df = JOBS["backfill_metric_tables"](spark, inbox).drop("start_time")
    assert_same_rows(
        JOBS["all_jobs_end_to_end"](spark, inbox).collect(), backfilled_df.collect()
    )


def test_publishes_batches_of_complete_chunks_in_time_order_exactly_once(
    spark, inbox, out, caplog, monkeypatch
):
    monkeypatch.setattr(replay, "CHUNKS_PER_STEP", 10)
    add_file(
        inbox,
        "trips",
        [{"trip_id": n, "start_time": minutes(1 + n * 37 % 199)} for n in range(199)],
    )
    with crash_writing("trip_messages.parquet", just_after=True):
        replay.publish_trip_messages(spark, inbox, out)
    assert read_arrivals_by_step(out) == [[minutes(n) for n in range(1, 51)]]
    with caplog.at_level(logging.INFO, "tripmetrics"):
        for _ in range(2):
            replay.publish_trip_messages(spark, inbox, out)
    batches = read_arrivals_by_step(out)
    assert sum(batches, []) == [minutes(n) for n in range(1, 200)] and list(
        map(len, batches)
    ) == [50, 50, 50, 49]
    assert caplog.text.count("sent 199 messages") == 1


def test_message_ids_are_unique_across_files_published_to_same_log(
    spark, tmp_path, out
):
    for day in ("monday", "tuesday"):
        add_file(
            tmp_path / day,
            "trips",
            [{"trip_id": len(day), "start_time": minutes(n)} for n in range(3)],
        )
        replay.publish_trip_messages(spark, str(tmp_path / day), out)
    assert (
        open_log(spark, out, "raw").read().select("message_id").distinct().count() == 6
    )


@pytest.mark.parametrize("starts, sent", [([0, 10], 1), ([0, 11], 2), ([3, 3, 3], 0)])
def test_trips_on_final_chunk_boundary_are_not_published(spark, inbox, starts, sent):
    add_file(
        inbox,
        "trips",
        [{"trip_id": 1, "start_time": minutes(start)} for start in starts],
    )
    assert replay.publish_trip_messages(spark, inbox).count() == sent


@pytest.mark.parametrize(
    "name, folder, unusable",
    [
        (
            "metrics_sink_job",
            "sink",
            "window_results WHERE status NOT IN ('ok', 'incomplete')",
        ),
        (
            "persistent_store_upsert",
            "store_upsert",
            "window_results WHERE status NOT IN ('ok', 'incomplete')",
        ),
        ("latest_store_merge", "cache_sink", "window_results WHERE status != 'ok'"),
        ("stream_dedupe_trips", "trip_dedupe", "raw_trips WHERE trip_id IS NULL"),
        (
            "stream_late_split",
            "late_split",
            "raw_trips WHERE reason IS NOT NULL OR start_time IS NULL",
        ),
    ],
)
def test_invalid_messages_are_quarantined_unchanged(
    spark, awkward, out, name, folder, unusable
):
    JOBS[name](spark, awkward, out)
    quarantined_df = (
        read_dead_letters(spark, out, folder)
        .filter("reason IS NOT NULL")
        .drop("reason")
    )
    assert_same_rows(
        quarantined_df.collect(),
        run_query(
            awkward, f"SELECT message_id, topic, arrived_at, payload FROM {unusable}"
        ),
    )


def test_window_job_publishes_rejected_messages_with_reason(spark, awkward, out):
    JOBS["passenger_window_job"](spark, awkward, out)
    expected_sql = """SELECT message_id, 'rejected.' || topic, arrived_at, payload, reason FROM measured_messages
        WHERE topic = 'enriched.passenger' AND reason IS NOT NULL"""
    assert_same_rows(
        open_log(spark, out, "aggregated").rejected().collect(),
        run_query(awkward, expected_sql),
    )


def test_late_messages_are_stored_unchanged(spark, awkward, out):
    JOBS["stream_late_split"](spark, awkward, out)
    expected_sql = """SELECT message_id, topic, arrived_at, payload FROM raw_trips
        WHERE reason IS NULL AND arrived_at > start_time + INTERVAL 1 HOUR"""
    assert_same_rows(
        spark.read.parquet(f"{out}/late_messages").drop("batch").collect(),
        run_query(awkward, expected_sql),
    )


def test_deduplicated_and_conflicting_trips_cover_all_versions(spark, awkward, out):
    deduplicated_df = JOBS["dedupe_trip_file"](spark, awkward, out).drop(
        "copies", "versions"
    )
    all_versions_df = deduplicated_df.unionByName(load(spark, out, "conflicting_trips"))
    assert_same_rows(
        all_versions_df.collect(), run_query(awkward, "SELECT DISTINCT * FROM trips")
    )


def test_reprocessing_overwrites_only_requested_date_range(spark, tmp_path, out):
    def reprocess(
        folder: str, days: list[int], start_day: int, end_day: int
    ) -> list[tuple]:
        add_file(
            tmp_path / folder,
            "trips",
            [{"trip_id": 1, "start_time": datetime(2025, 3, day)} for day in days],
        )
        JOBS["reprocess_time_range"](
            spark,
            str(tmp_path / folder),
            out,
            date(2025, 3, start_day),
            date(2025, 3, end_day),
        )
        return sorted(
            (row.trip_date.day, row.trip_count)
            for row in load(spark, out, "daily_driver_metrics").collect()
        )

    assert reprocess("first", [1, 2, 3, 4, 5], 1, 5) == [(1, 1), (2, 1), (3, 1), (4, 1)]
    for folder in ("corrected", "again"):
        assert reprocess(folder, [1, 1, 2, 2], 2, 4) == [(1, 1), (2, 2), (4, 1)]


def test_exports_use_entity_id_field_names_and_are_replaced_on_rerun(spark, inbox, out):
    cache_entry = {
        "cache_key": "h3:6",
        "payload": '{"trip_count": 2}',
        "expires_at": minutes(1),
    }
    stored_total = {"entity_type": "driver", "entity_id": "d1", "trip_count": 3}
    write_datasets(inbox, cache_entries=[cache_entry], stored_totals=[stored_total])
    assert [
        JOBS["export_store_snapshots"](spark, inbox, out).count() for _ in range(2)
    ] == [2, 2]
    export_dir = max(Path(out, "snapshots").iterdir())
    assert read_json_lines(export_dir, "store=persistent/entities=driver") == [
        {"driver_id": "d1", "trip_count": 3}
    ]
    assert read_json_lines(export_dir, "store=latest/entities=h3") == [
        {"cache_key": "h3:6", "h3_region": "6", "trip_count": 2}
    ]


def test_archive_writes_one_line_per_message_partitioned_by_topic(spark, awkward, out):
    JOBS["archive_topics_json_lines"](spark, awkward, out)
    records = read_json_lines(
        Path(out, "archive"), "layer=enriched/topic_folder=enriched.h3"
    )
    expected = run_query(
        awkward,
        "SELECT message_id, payload FROM enriched_messages WHERE topic = 'enriched.h3'",
    )
    assert_same_rows(
        [(record["message_id"], record["payload"]) for record in records], expected
    )


def test_edge_case_topics_and_entity_types_get_distinct_partitions(spark, inbox, out):
    names = sorted(
        ["", "other", "Other", "a/b", "a_b", "é", "..", "x" * 300, "x" * 301]
    )
    messages = [
        make_message(message_id, name, T0, None)
        for message_id, name in enumerate(names)
    ]
    write_datasets(
        inbox,
        trip_messages=messages,
        stored_totals=[{"entity_type": name, "entity_id": "1"} for name in names],
    )
    assert (
        sorted(
            row.topic
            for row in JOBS["archive_topics_json_lines"](spark, inbox, out).collect()
        )
        == names
    )
    assert (
        sorted(
            row.entity_type
            for row in JOBS["export_store_snapshots"](spark, inbox, out).collect()
        )
        == names
    )
    for partition_glob in (
        "archive/layer=raw/topic_folder=*",
        "snapshots/*/store=persistent/entities=*",
    ):
        assert len(
            {
                partition_dir.name.lower()
                for partition_dir in Path(out).glob(partition_glob)
            }
        ) == len(names)


def test_repaired_messages_are_replayed_once_with_new_ids(spark, inbox):
    raw_log = open_log(spark, inbox, "raw")
    # Synthetic prices in a format that enrichment rejects.
    for n, price in enumerate(["12,50", "1,250", "-3,5"]):
        original_df = spark.createDataFrame(
            [make_message(n, "trips_stream", T0, {"price": price})], MESSAGE_SCHEMA
        )
        raw_log.publish(original_df, WriteId("app", n))
        JOBS["replay_repaired_trips"](spark, inbox, inbox)
    assert sorted(
        row.price for row in JOBS["typed_trip_table"](spark, inbox).collect()
    ) == [-3.5, 12.5]
    assert raw_log.read().select("message_id").distinct().count() == 5
