"""Test that logs are delivered oldest first in complete chunks, regardless of file layout or interrupted runs."""

from collections import defaultdict
from datetime import datetime
from pathlib import Path

import pytest

from tests.helpers import (
    add_file,
    assert_same_rows,
    crash_writing,
    make_message,
    minutes,
    run_query,
)
from tripmetrics.functions.times import DAY, EPOCH, MICROSECOND
from tripmetrics.jobs import JOBS
from tripmetrics.sources import datasets
from tripmetrics.sources.logs import read_dead_letters
from tripmetrics.streaming import feed
from tripmetrics.streaming.forward import time_ordered_log_feed
from tripmetrics.streaming.runner import DEFAULT_STREAM_SETTINGS, StreamJob

CHUNKED_MESSAGES = """
    SELECT layer, message_id, topic, arrived_at, payload,
        (epoch_us(arrived_at) - epoch_us(min(arrived_at) OVER (PARTITION BY layer))) // 300000000
    FROM logged_messages
"""


def group_chunks_by_batch(received: list) -> list[list[int]]:
    chunks_by_batch = defaultdict(set)
    for row in received:
        chunks_by_batch[row.batch_no].add(row.chunk_id)
    return [sorted(chunks) for _, chunks in sorted(chunks_by_batch.items())]


def add_raw_messages(data_dir: str, *arrival_minutes: float) -> None:
    rows = [
        make_message(
            int(offset), "trips_stream", minutes(offset), {"trip_id": int(offset)}
        )
        for offset in arrival_minutes
    ]
    add_file(data_dir, "trip_messages", rows)


def test_delivers_messages_exactly_once_in_complete_chunks(spark, any_data):
    received = time_ordered_log_feed(spark, any_data).collect()
    assert_same_rows(
        [row[:-1] for row in received], run_query(any_data, CHUNKED_MESSAGES)
    )
    for layer in ("raw", "enriched", "aggregated"):
        batches = group_chunks_by_batch([row for row in received if row.layer == layer])
        assert sum(batches, []) == sorted(set(sum(batches, []))) and all(
            len(chunks) <= 288 for chunks in batches
        )


@pytest.mark.parametrize(
    "folder", ["waiting", "assembly", "feed", "trip_messages.parquet"]
)
def test_recovers_from_crash_without_data_loss_or_duplicates(
    spark, inbox, out, folder, monkeypatch
):
    monkeypatch.setattr(datasets, "_BATCH_BYTES_PER_CORE", 1)
    for arrival_minutes in ([23, 2], [11, 12, 6], [7, 42]):
        add_raw_messages(inbox, *arrival_minutes)
    with crash_writing(folder, just_after=True):
        time_ordered_log_feed(spark, inbox, out, "raw", 2)
    received = time_ordered_log_feed(spark, inbox, out, "raw", 2).collect()
    assert len(received) == 7 and group_chunks_by_batch(received) == [
        [0, 1],
        [2],
        [4],
        [8],
    ]


def test_chunk_spanning_multiple_files_is_delivered_in_one_batch(
    spark, inbox, out, tmp_path
):
    trips = [
        {"trip_id": n, "start_time": minutes(7 if n % 4 else 1 + n % 11)}
        for n in range(100)
    ]
    for _ in range(8):
        add_file(inbox, "trips", trips)
    add_file(inbox, "trips", [{"trip_id": 100, "start_time": minutes(12)}])
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    try:
        JOBS["publish_trip_messages"](spark, inbox, inbox)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(list(Path(inbox).glob("trip_messages.parquet/*/*/part-*"))) > 3

    received = time_ordered_log_feed(
        spark, inbox, out, "raw", chunks_per_batch=1
    ).collect()
    assert len(received) == 801 and group_chunks_by_batch(received) == [[0], [1], [2]]
    assert JOBS["stream_dedupe_trips"](spark, out).count() == 101


def test_backlog_batches_respect_row_limit_and_staged_files_are_cleaned_up(
    spark, inbox, out, monkeypatch
):
    monkeypatch.setattr(feed, "BATCH_ROWS", 2)
    add_raw_messages(inbox, *[24 * 60 * day for day in range(5)])
    assert JOBS["stream_dedupe_trips"](spark, inbox, out).count() == 5
    assert len(list(Path(out).glob("unique_trip_messages/batch=*"))) == 3
    assert len(list(Path(out, "_progress").rglob("part-*.parquet"))) == 1


def test_overlapping_intervals_are_batched_together():
    intervals = [(0, 1, 15), (10, 1, 12), (20, 1, 25)]
    assert list(feed._iter_batch_boundaries(intervals, max_stretches=1)) == [
        (10, 15),
        (20, 25),
    ]


@pytest.mark.parametrize(
    "first_column", ["message_id", "struct(message_id, message_id AS again) AS nested"]
)
def test_pending_interval_stats_use_parquet_footers_unless_schema_is_nested(
    spark, inbox, out, first_column
):
    add_file(inbox, "trip_messages", [])
    job = StreamJob(spark, "measuring", inbox, out, DEFAULT_STREAM_SETTINGS)
    ordered_feed = feed.Feed(
        job,
        job.messages_to_order("raw").selectExpr(first_column, "arrived_at"),
        "arrived_at",
    )
    for arrival_micros in ([-9, 7, 7], [3, -2]):
        add_file(
            inbox,
            "trip_messages",
            [
                make_message(99, "trips_stream", EPOCH + n * MICROSECOND, None)
                for n in arrival_micros
            ],
        )
        ordered_feed.take_in()
    if first_column == "message_id":
        # Corrupt everything except the Parquet footers so that reading row data would fail.
        for file in Path(out).glob("_progress/*/waiting/*/*/part-*"):
            data = file.read_bytes()
            footer = data[-8 - int.from_bytes(data[-8:-4], "little") :]
            file.write_bytes(footer.rjust(len(data), b"\xff"))
            file.with_name(f".{file.name}.crc").unlink()
    assert ordered_feed._measure(datetime.max) == [
        (-(DAY // MICROSECOND), 2, -2),
        (0, 3, 7),
    ]


def test_deduplicates_valid_messages_and_dead_letters_all_invalid_copies(
    spark, inbox, out
):
    payloads = [{"trip_id": 1}, {"trip_id": 1, "price": 2}, {"trip_id": None}, None]
    rows = [
        make_message(n, "trips_stream", minutes(-n), payload)
        for n, payload in enumerate(payloads)
    ]
    add_file(inbox, "trip_messages", rows * 2)
    assert [
        row.message_id
        for row in JOBS["stream_dedupe_trips"](spark, inbox, out).collect()
    ] == [1]
    assert sorted(
        row.message_id for row in read_dead_letters(spark, out, "trip_dedupe").collect()
    ) == [2, 2, 3, 3]
