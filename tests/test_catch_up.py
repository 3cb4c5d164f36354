"""Test that backlog catch-up publishes the same output as the window jobs while skipping unnecessary work."""

from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    T0,
    add_file,
    assert_same_rows,
    crash_writing,
    make_message,
    minutes,
)
from tripmetrics.functions.times import HOUR, MICROSECOND, MINUTE
from tripmetrics.sources.logs import open_log
from tripmetrics.streaming.catch_up import _compute_batch_counts, backlog_catch_up
from tripmetrics.streaming.feed import Feed
from tripmetrics.streaming.runner import StreamJob, StreamSettings
from tripmetrics.streaming.windows import WindowStage


def add_trips(data_dir: str, *arrival_minutes: float) -> None:
    rows = [
        make_message(n, "enriched.driver", minutes(offset), {"driver_id": "d1"})
        for n, offset in enumerate(arrival_minutes)
    ]
    add_file(data_dir, "enriched_messages", rows)


def add_edge_case_messages(data_dir: str, start: datetime, *offsets: timedelta) -> None:
    # Synthetic payloads covering missing IDs, NaN and intentionally malformed data. Each is written twice.
    payloads = [
        {"driver_id": "d1", "price": 2},
        {"driver_id": None},
        '{"price": NaN}',
        {"price": "n/a"},
        "[",
        None,
    ]
    rows = [
        make_message(n, topic, start + offset, payload)
        for offset in offsets
        for topic in ("enriched.driver", "enriched.h3")
        for n, payload in enumerate(payloads)
    ]
    add_file(data_dir, "enriched_messages", rows * 2)


def collect_log_rows(spark, data_dir: str) -> list:
    log = open_log(spark, data_dir, "aggregated")
    return log.read().collect() + log.rejected().collect()


def test_state_store_holds_only_windows_open_at_interval_end(spark, inbox, out):
    add_trips(inbox, 0, 6, 11, 54.9, 55, 70)
    backlog_catch_up(spark, inbox, out, HOUR)
    state_df = (
        spark.read.format("statestore")
        .option("batchId", 0)
        .load(f"{out}/_progress/windows/checkpoint")
    )
    assert [start for (_, start, _, _), *_ in state_df.collect()] == [minutes(55)]


@pytest.mark.parametrize(
    "start, disorder", [(T0, None), (datetime(1969, 12, 31, 23), 7 * MINUTE)]
)
def test_backlog_mode_matches_stateful_aggregation(spark, inbox, out, start, disorder):
    initial_offsets = [
        timedelta(),
        5 * MINUTE - MICROSECOND,
        5 * MINUTE,
        50 * MINUTE,
        55 * MINUTE,
        HOUR,
        81 * MINUTE,
    ]
    offsets_with_late_data = [
        MINUTE,
        76 * MINUTE,
        82 * MINUTE,
        85 * MINUTE,
        110 * MINUTE,
    ]
    for offsets in (initial_offsets, offsets_with_late_data):
        add_edge_case_messages(inbox, start, *offsets)
        is_last = offsets is offsets_with_late_data
        settings = StreamSettings(
            batch_limit=1, stretch=HOUR, max_disorder=disorder, input_complete=is_last
        )
        for for_backlog in (False, True):
            job = StreamJob(spark, "windows", inbox, f"{out}/{for_backlog}", settings)
            with WindowStage(job).started(for_backlog) as stage:
                stage.advance()
        assert_same_rows(
            collect_log_rows(spark, f"{out}/True"),
            collect_log_rows(spark, f"{out}/False"),
        )


def test_complete_windows_are_not_republished_after_crash(spark, inbox, out):
    add_trips(inbox, 1, 2, 6, 20)
    with crash_writing("aggregated_messages.parquet", just_after=True):
        backlog_catch_up(spark, inbox, out)
    progress_df = backlog_catch_up(spark, inbox, out, input_complete=True)
    assert progress_df.filter("messages_read > 0").collect() == [
        (minutes(360), "driver", 4, 0, 4, 0, 3)
    ]
    assert sorted(row.arrived_at for row in collect_log_rows(spark, out)) == [
        minutes(5),
        minutes(10),
        minutes(25),
    ]


def test_interval_without_late_data_is_counted_in_one_pass(
    spark, inbox, out, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)
    original_rows_of = Feed.rows_of
    count_row_udf = F.udf(
        lambda _: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(
        Feed,
        "rows_of",
        lambda feed, batch: original_rows_of(feed, batch).filter(
            count_row_udf("entity_type")
        ),
    )
    add_trips(inbox, 1, 61, 62, 70)
    with WindowStage(
        StreamJob(spark, "windows", inbox, out, StreamSettings(stretch=HOUR))
    ).started() as stage:
        stage.feed.take_in()
        *_, last_batch = stage.feed.batches(max_stretches=1)
        assert _compute_batch_counts(last_batch, stage) == {
            "driver": Counter(messages_read=3, trip_count=3, window_count=2)
        }
    assert rows_read.value == 3


def test_staging_keeps_id_and_topic_only_for_rejected_messages(spark, inbox, out):
    add_file(
        inbox,
        "enriched_messages",
        [
            make_message(1, "enriched.h3", T0, {}),
            make_message(2, "enriched.h3", T0, None),
        ],
    )
    feed = WindowStage(StreamJob(spark, "windows", inbox, out, StreamSettings())).feed
    feed.take_in()
    assert_same_rows(
        feed.waiting().select("message_id", "topic").collect(),
        [(None, None), (2, "enriched.h3")],
    )
