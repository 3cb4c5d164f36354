"""Test window closing, state retention and continuously running streaming jobs."""

import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    T0,
    add_file,
    assert_same_rows,
    crash_writing,
    make_message,
    minutes,
    run_query,
    wait_until,
)
from tripmetrics.entities import ID_FIELDS, get_topics
from tripmetrics.functions.times import utc_now
from tripmetrics.jobs import JOBS
from tripmetrics.sources.logs import FolderLog, open_log, read_dead_letters
from tripmetrics.stores.cache import MetricCache
from tripmetrics.stores.catalog import compact_tables, load
from tripmetrics.stores.lifetime import LifetimeTables
from tripmetrics.stores.mirrors import NO_MIRRORS
from tripmetrics.streaming import windows
from tripmetrics.streaming.clock import clock_fired_windows
from tripmetrics.streaming.enrich import read_enriched
from tripmetrics.streaming.runner import (
    DEFAULT_STREAM_SETTINGS,
    StreamJob,
    StreamSettings,
)
from tripmetrics.streaming.sink import latest_store_merge, start_sink
from tripmetrics.streaming.stale_lookups import stream_stale_lookups
from tripmetrics.streaming.windows import driver_window_job

FOLLOW_SETTINGS = StreamSettings(follow=True, save_every="200 milliseconds")
COMPLETE_INPUT_SETTINGS = StreamSettings(input_complete=True)
SHORT_WINDOW = timedelta(seconds=2)
MINUTES_PER_DAY = 24 * 60
WINDOW_JOBS = dict(zip(ID_FIELDS, ["driver", "passenger", "vehicle_type", "region"]))


def add_enriched_messages(
    folder: str, *arrival_times, kind: str = "driver", price: object = 2
) -> None:
    payload = {ID_FIELDS[kind]: "d1", "price": price}
    rows = [
        make_message(n, f"enriched.{kind}", arrived_at, payload)
        for n, arrived_at in enumerate(arrival_times)
    ]
    add_file(folder, "enriched_messages", rows)


def add_aggregated_messages(folder: str, **arrival_minutes: int) -> None:
    metrics = {
        "trip_count": 1,
        "avg_duration": 1,
        "total_distance": 1,
        "total_revenue": 1,
    }
    rows = [
        make_message(
            minute, "aggregated.h3", minutes(minute), {"h3_region": region} | metrics
        )
        for region, minute in arrival_minutes.items()
    ]
    add_file(folder, "aggregated_messages", rows)


def read_published_results(spark, folder: str) -> list[tuple]:
    """Return the window end and trip count of each published result message, in sorted order."""
    log = open_log(spark, folder, "aggregated")
    log.create_if_missing()
    trip_count = F.from_json("payload", "trip_count int")["trip_count"]
    return sorted(
        log.read(get_topics("aggregated")).select("arrived_at", trip_count).collect()
    )


def read_state_keys(spark, folder: str, job: str) -> list:
    return [
        row.key
        for row in spark.read.format("statestore")
        .load(f"{folder}/_progress/{job}/checkpoint")
        .collect()
    ]


@contextmanager
def in_background(spark, job, *arguments, **options):
    """Run a follow-mode streaming job in a background thread until the context exits."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, spark, *arguments, **options)

        def try_stop_job() -> bool:
            for query in spark.streams.active:
                query.stop()
            return future.done()

        try:
            yield lambda condition: wait_until(lambda: future.done() or condition())
            assert not future.done(), future.exception()
        finally:
            wait_until(try_stop_job)


@pytest.mark.parametrize("kind", ID_FIELDS)
def test_open_window_retains_totals_across_restarts(spark, inbox, out, kind):
    job = JOBS[f"{WINDOW_JOBS[kind]}_window_job"]
    for minute in (1, 2):
        add_enriched_messages(inbox, minutes(minute), kind=kind)
        assert [row[:4] for row in job(spark, inbox, out).collect()] == [
            ("d1", T0, minutes(5), minute)
        ]
    assert read_published_results(spark, out) == []
    job(spark, inbox, out, COMPLETE_INPUT_SETTINGS)
    assert read_published_results(spark, out) == [(minutes(5), 2)]


def test_late_message_is_added_to_published_window(spark, inbox, out):
    add_enriched_messages(inbox, minutes(1), minutes(2), minutes(60))
    driver_window_job(spark, inbox, out)
    add_enriched_messages(inbox, minutes(3))
    for settings in (DEFAULT_STREAM_SETTINGS, COMPLETE_INPUT_SETTINGS):
        result_df = driver_window_job(spark, inbox, out, settings).select(
            "window_start", "trip_count"
        )
        assert sorted(result_df.collect()) == [(T0, 3), (minutes(60), 1)]
    assert read_published_results(spark, out) == [
        (minutes(5), 1),
        (minutes(5), 2),
        (minutes(65), 1),
    ]


def test_out_of_order_backlog_closes_windows_incrementally(spark, inbox, out):
    for hour in (2, 0, 1):
        add_enriched_messages(inbox, minutes(60 * hour + 59), minutes(60 * hour))
    # Synthetic invalid prices that should be rejected.
    for price in ("n/a", "none"):
        add_enriched_messages(inbox, minutes(178), price=price)
    result_df = driver_window_job(
        spark, inbox, out, StreamSettings(batch_limit=1, stretch=timedelta(hours=1))
    )
    assert [row.trip_count for row in result_df.collect()] == [1] * 6
    assert (
        len(read_published_results(spark, out)) == 5
        and open_log(spark, out, "aggregated").rejected().count() == 2
    )
    assert (
        len(
            list(
                Path(out).glob("aggregated_messages.parquet/*/topic=aggregated.driver")
            )
        )
        == 3
    )
    state_keys = [
        (start, entity_id)
        for _, start, _, entity_id in read_state_keys(spark, out, "driver_windows")
    ]
    assert_same_rows(state_keys, [(minutes(175), "d1"), (minutes(175), None)])


def test_restart_job_resumes_with_open_window_and_unread_files(
    spark, inbox, out, monkeypatch
):
    add_enriched_messages(inbox, minutes(1), minutes(6), minutes(7), minutes(30))
    state_at_restart = []
    original_advance = windows.WindowStage.advance

    def advance_spy(stage) -> bool:
        state_at_restart.extend(
            [
                read_published_results(spark, out),
                len(read_state_keys(spark, out, "windows")),
            ]
        )
        state_at_restart.append(stage.feed.waiting().count())
        return original_advance(stage)

    monkeypatch.setattr(windows.WindowStage, "advance", advance_spy)
    windows.window_jobs_restart(spark, inbox, out, stop_at=minutes(6))
    assert state_at_restart == [[(minutes(5), 1)], 1, 2]
    assert read_published_results(spark, out) == [
        (minutes(5), 1),
        (minutes(10), 2),
        (minutes(35), 1),
    ]


def test_catch_up_reprocesses_at_most_one_interval_without_double_counting(
    spark, inbox, out
):
    def run_catch_up() -> list[tuple]:
        progress_df = JOBS["backlog_catch_up"](spark, inbox, out, timedelta(hours=1))
        return sorted(
            progress_df.filter("entity_type = 'driver'").drop("entity_type").collect()
        )

    add_enriched_messages(inbox, minutes(130), minutes(1), minutes(2), minutes(59))
    with crash_writing("catch_up_progress/_changes"):
        run_catch_up()
    assert read_published_results(spark, out) == [(minutes(5), 2)]
    assert run_catch_up() == [
        (minutes(60), 3, 1, 3, 0, 2),
        (minutes(180), 4, 0, 4, 0, 3),
    ]
    assert read_published_results(spark, out) == [(minutes(5), 2), (minutes(60), 1)]

    add_enriched_messages(inbox, minutes(131), minutes(140))
    assert run_catch_up()[1:] == [(minutes(180), 6, 0, 6, 0, 4)]


def test_cache_clock_is_monotonic(spark, inbox, out):
    add_aggregated_messages(inbox, a=2 * MINUTES_PER_DAY + 60)
    latest_store_merge(spark, inbox, out)
    add_aggregated_messages(inbox, a=2 * MINUTES_PER_DAY, expired=5)
    [entry] = latest_store_merge(spark, inbox, out).collect()
    assert (entry.cache_key, entry.trip_count, entry.expires_at) == (
        "h3:a",
        2,
        minutes(3 * MINUTES_PER_DAY + 60),
    )


def test_small_batch_does_not_read_or_rewrite_stores(spark, inbox, out):
    add_aggregated_messages(inbox, **{f"r{n}": n for n in range(1000)})
    JOBS["metrics_sink_job"](spark, inbox, out)
    original_files = {
        file: file.read_bytes() for file in Path(out).glob("*/version=*/part-*")
    }
    # Corrupt the store files so that any attempt to read them fails.
    for file in original_files:
        file.write_bytes(b"unreadable")

    add_aggregated_messages(inbox, r7=MINUTES_PER_DAY + 5)
    job = StreamJob(spark, "sink", inbox, out, DEFAULT_STREAM_SETTINGS)
    with start_sink(
        job, MetricCache(spark, out), LifetimeTables(spark, out), NO_MIRRORS
    ) as sink:
        sink.advance()
    assert set(Path(out).glob("*/version=*/part-*")) == original_files.keys()

    for file, content in original_files.items():
        file.write_bytes(content)
    assert {row.folded_batches for row in compact_tables(spark, out).collect()} == {1}
    totals_df = spark.read.parquet(f"{out}/h3_metrics")
    assert totals_df.count() == 1000 and totals_df.filter("trip_count = 2").select(
        "h3_region"
    ).collect() == [("r7",)]
    assert spark.read.parquet(f"{out}/cache").count() == 1000 - 6


def test_processing_time_window_closes_without_new_input(spark, inbox, out):
    add_enriched_messages(inbox, minutes(1), minutes(600))
    started_at = utc_now()
    with in_background(
        spark, clock_fired_windows, inbox, out, FOLLOW_SETTINGS, SHORT_WINDOW
    ) as wait_for:
        wait_for(lambda: read_published_results(spark, out))
        [(window_end, trip_count)] = read_published_results(spark, out)
        assert started_at < window_end <= utc_now() and trip_count == 2


def test_processing_time_job_waits_for_last_window_before_stopping(
    spark, awkward, out, monkeypatch
):
    premature_window_ends = []
    original_publish = FolderLog.publish

    def publish_spy(log, messages, step) -> None:
        sent_at = utc_now()
        original_publish(log, messages, step)
        premature_window_ends.extend(
            end for end, _ in read_published_results(spark, out) if end > sent_at
        )

    monkeypatch.setattr(FolderLog, "publish", publish_spy)
    result_df = clock_fired_windows(spark, awkward, out).drop(
        "window_start", "window_end"
    )
    expected_sql = """SELECT entity_type, entity_id, count(*), avg(minutes), sum(km), sum(revenue), min(start_time)
        FROM enriched_trips GROUP BY ALL"""
    assert_same_rows(result_df.collect(), run_query(awkward, expected_sql))
    assert premature_window_ends == []


def test_all_stages_process_new_input_in_follow_mode(spark, inbox, out, monkeypatch):
    monkeypatch.setattr(windows, "GRACE", timedelta())
    add_file(
        inbox, "drivers", [{"row_no": 1, "driver_id": "d1", "vehicle_type": "van"}]
    )
    add_file(inbox, "trip_messages", [])
    cache = MetricCache(spark, out)
    with in_background(
        spark,
        JOBS["all_jobs_end_to_end"],
        inbox,
        out,
        FOLLOW_SETTINGS,
        window_length=SHORT_WINDOW,
    ) as wait_for:
        for message_id, (driver_id, expected_key_count) in enumerate(
            [("d1", 4), ("d2", 6)]
        ):
            add_file(
                inbox,
                "trip_messages",
                [
                    make_message(
                        message_id, "trips_stream", utc_now(), {"driver_id": driver_id}
                    )
                ],
            )
            wait_for(
                lambda: cache.table.exists()
                and cache.read().count() == expected_key_count
            )
    assert {"driver:d1", "vehicle_type:van", "driver:d2"} < {
        row.cache_key for row in cache.read().collect()
    }


@pytest.mark.parametrize(
    "name, last_type",
    [("enrich_and_split_job", "van"), ("stream_driver_refresh", "bike")],
)
def test_only_refresh_job_reloads_updated_drivers(spark, inbox, out, name, last_type):
    def add_driver_row_and_trip(row_no: int, vehicle_type: str) -> None:
        add_file(
            inbox,
            "drivers",
            [{"row_no": row_no, "driver_id": "d1", "vehicle_type": vehicle_type}],
        )
        add_file(
            inbox,
            "trip_messages",
            [make_message(row_no, "trips_stream", T0, {"driver_id": "d1"})],
        )

    def read_vehicle_types() -> list[str]:
        enriched_df = read_enriched(
            StreamJob(spark, "enrichment", inbox, out, FOLLOW_SETTINGS)
        ).filter("entity_type = 'vehicle_type'")
        return [row.entity_id for row in sorted(enriched_df.collect())]

    add_driver_row_and_trip(1, "van")
    with in_background(spark, JOBS[name], inbox, out, FOLLOW_SETTINGS) as wait_for:
        wait_for(read_vehicle_types)
        add_driver_row_and_trip(2, "bike")
        wait_for(lambda: len(read_vehicle_types()) == 2)
    assert read_vehicle_types() == ["van", last_type]


def test_closed_windows_are_evicted_from_state_and_late_trips_are_quarantined(
    spark, inbox, out
):
    add_file(inbox, "drivers", [])
    add_file(
        inbox,
        "trips",
        [{"trip_id": n, "start_time": minutes(5 * n)} for n in range(20)],
    )
    assert JOBS["stream_closed_windows"](spark, inbox, out).count() == 17
    assert len(read_state_keys(spark, out, "closed_windows")) == 3

    add_file(
        inbox,
        "trips",
        [{"trip_id": start, "start_time": minutes(start)} for start in (84, 85, 100)],
    )
    closed_df = JOBS["stream_closed_windows"](spark, inbox, out).orderBy("window_start")
    assert [row.trip_count for row in closed_df.collect()] == [1] * 17 + [2]
    late_df = spark.read.parquet(f"{out}/quarantine/closed_windows")
    assert late_df.select("trip_id", "reason").collect() == [(84, "late")]


def test_late_session_message_is_quarantined(spark, inbox, out):
    for arrival_minutes in ([0, 120], [20, 115]):
        add_enriched_messages(inbox, *map(minutes, arrival_minutes))
        sessions_df = JOBS["stream_driver_sessions"](spark, inbox, out).select(
            "session_start", "message_count"
        )
    assert sorted(sessions_df.collect()) == [(T0, 1), (minutes(115), 2)]
    late_df = read_dead_letters(spark, out, "driver_sessions")
    assert late_df.select("arrived_at", "reason").collect() == [(minutes(20), "late")]


def test_lookups_are_buffered_without_rewrites_while_update_stream_lags(
    spark, inbox, out
):
    def add_updates(*arrival_minutes: float) -> None:
        rows = [
            make_message(n, "aggregated.h3", minutes(minute), {"h3_region": 6})
            for n, minute in enumerate(arrival_minutes)
        ]
        add_file(inbox, "aggregated_messages", rows)

    lookups = [
        {"request_id": n, "requested_at": minutes(n), "entity": "h3", "entity_id": "6"}
        for n in (0, 30, 99)
    ]
    add_file(inbox, "api_requests", lookups)
    add_updates(0, 2)
    assert stream_stale_lookups(spark, inbox, out).collect() == [(0, 1, minutes(2))]
    recent_events_dir = Path(out, "_progress/stale_lookups/recent_events")
    initial_files = set(recent_events_dir.rglob("part-*"))

    add_updates(100, 5, 35.5)
    result_df = stream_stale_lookups(
        spark, inbox, out, StreamSettings(batch_limit=1, stretch=timedelta(minutes=30))
    )
    assert sorted(result_df.collect()) == [(0, 2, minutes(2)), (99, 1, minutes(100))]
    assert initial_files < set(recent_events_dir.rglob("part-*"))
    new_events_df = spark.read.parquet(
        *map(str, set(recent_events_dir.rglob("part-*")) - initial_files)
    )
    assert new_events_df.select("time").collect() == [(minutes(100),)]


def test_correction_fully_retracts_previous_version(spark, inbox, out):
    def apply_versions(*versions: tuple) -> dict:
        rows = [
            make_message(
                minute,
                "trips_stream",
                minutes(minute),
                {"trip_id": trip_id, "driver_id": driver_id, "price": price},
            )
            for minute, trip_id, driver_id, price in versions
        ]
        add_file(inbox, "trip_messages", rows)
        JOBS["stream_trip_corrections"](spark, inbox, out)
        driver_totals = (
            load(spark, out, "corrected_totals")
            .filter("entity_type = 'driver'")
            .collect()
        )
        return {
            row.entity_id: (row.trip_count, str(row.total_revenue))
            for row in driver_totals
        }

    add_file(inbox, "drivers", [])
    initial_versions = [
        (10, 1, "a", math.nan),
        (11, 2, "a", 1e30),
        (12, 3, "a", 0.25),
        (13, 2**62, "b", 1),
        (14, None, "a", 1),
    ]
    assert apply_versions(*initial_versions) == {"a": (4, "nan"), "b": (1, "1.0")}
    # The last two are not applied: one predates the current version, the other has a synthetic invalid price.
    corrections = [
        (999 * MINUTES_PER_DAY, 1, "a", 2),
        (20, 2, "a", 4),
        (21, 2**62, "a", 8),
        (5, 3, "c", 16),
        (22, 3, "c", "n/a"),
    ]
    assert apply_versions(*corrections) == {"a": (5, "15.25")}
    assert read_dead_letters(spark, out, "corrections").select(
        "message_id", "reason"
    ).collect() == [(22, "bad_price")]
