"""Test that overlap counts are exact and that only candidate trips generate sweep-line events."""

import random

import pytest

from tests.helpers import assert_matches_spec, minutes, write_datasets
from tripmetrics.operators import lookup
from tripmetrics.plans import trip_quality


def trip(
    trip_id: int | None, driver_id: str | None, *minute_offsets: int | None
) -> dict:
    start, end = (
        None if offset is None else minutes(offset) for offset in minute_offsets
    )
    return {
        "trip_id": trip_id,
        "driver_id": driver_id,
        "start_time": start,
        "end_time": end,
    }


def test_non_overlapping_trips_are_pruned_unless_driver_is_hot_key(
    spark, inbox, monkeypatch
):
    event_counts = {}
    original_running = trip_quality.running

    def running_spy(events_df, *args, **kwargs):
        event_counts.update(events_df.groupBy("driver_id").count().collect())
        return original_running(events_df, *args, **kwargs)

    monkeypatch.setattr(trip_quality, "running", running_spy)
    trip_counts = {"a": 100, "b": 100, "fleet": lookup.HOT_MIN_ROWS}
    adjacent_trips = [
        trip(n, driver_id, n, n + 1)
        for driver_id, count in trip_counts.items()
        for n in range(count)
    ]
    write_datasets(inbox, trips=[*adjacent_trips, trip(-1, "a", 4, 7)] * 2)
    result_df = trip_quality.overlapping_driver_trips(spark, inbox).select(
        "trip_id", "overlap_count"
    )
    assert sorted(result_df.collect()) == [(-1, 3), (4, 1), (5, 1), (6, 1)]
    assert event_counts == {"a": 2 * 4, "fleet": 2 * trip_counts["fleet"]}


@pytest.mark.parametrize("hot_rows", [200, 10_000])
def test_handles_nulls_duplicates_ties_and_long_trips_at_any_hot_key_threshold(
    spark, inbox, monkeypatch, many_tasks, hot_rows
):
    monkeypatch.setattr(lookup, "HOT_MIN_ROWS", hot_rows)
    rng = random.Random(4)
    trips = [
        trip(1, "d0", None, 5),
        trip(1, "d0", 5, None),
        trip(None, "twins", 0, 1),
        trip(1, "twins", 0, 1),
    ]
    for _ in range(1500):
        driver_id = rng.choice(
            ["fleet", None, rng.choice(["", "D0", *(f"d{n}" for n in range(20))])]
        )
        start = rng.randrange(150)
        duration = rng.choice([-1, 0, 1, 1, 1, 2, 2, 3, 3, 40])
        trips += [
            trip(rng.choice([None, 1, 2]), driver_id, start, start + duration)
        ] * rng.choice([1, 1, 3])
    write_datasets(inbox, trips=trips)
    assert_matches_spec(
        trip_quality.overlapping_driver_trips(spark, inbox),
        "overlapping_driver_trips",
        inbox,
    )
