"""Test that sketch estimates match exact results within their error bounds."""

from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from tests.helpers import T0, add_file, make_message, run_query
from tripmetrics.plans import estimates
from tripmetrics.stores.catalog import load
from tripmetrics.streaming.live_totals import stream_approx_active_entities
from tripmetrics.streaming.runner import StreamSettings


def assert_close_counts(actual, expected: list[tuple], n_exact_columns: int) -> None:
    """Assert that the leading columns match exactly and the remaining counts are within tolerance.

    The tolerance is 5% or 2, whichever is larger. Expected counts of zero must match exactly.
    """
    actual = {row[:n_exact_columns]: row[n_exact_columns:] for row in actual.collect()}
    expected = {row[:n_exact_columns]: row[n_exact_columns:] for row in expected}
    assert actual.keys() == expected.keys()
    for key, counts in expected.items():
        for estimate, count in zip(actual[key], counts, strict=True):
            assert abs(estimate - count) <= (max(0.05 * count, 2) if count else 0), key


def test_active_entities(spark, any_data):
    exact_sql = """SELECT start_time::DATE, h3_region, count(*), count(DISTINCT driver_id), count(DISTINCT passenger_id)
        FROM metered_trips WHERE start_time IS NOT NULL GROUP BY ALL"""
    assert_close_counts(
        estimates.approx_active_entities(spark, any_data),
        run_query(any_data, exact_sql),
        3,
    )


def test_rolling_passenger_counts_use_compact_persisted_sketches(spark, any_data, out):
    exact_sql = """WITH rides AS (
            SELECT DISTINCT vehicle_type, start_time::DATE AS day, passenger_id FROM metered_trips
            WHERE start_time IS NOT NULL AND passenger_id IS NOT NULL
        )
        SELECT vehicle_type, today, count(DISTINCT passenger_id) FILTER (day = today),
            count(DISTINCT passenger_id) FILTER (day > today - 7), count(DISTINCT passenger_id)
        FROM (SELECT DISTINCT vehicle_type, day AS today FROM rides) JOIN rides USING (vehicle_type)
        WHERE day <= today GROUP BY ALL"""
    assert_close_counts(
        estimates.rolling_distinct_passengers(spark, any_data, out),
        run_query(any_data, exact_sql),
        2,
    )
    assert (
        load(spark, out, "daily_rider_sketches")
        .filter(F.length("riders") > 20_000)
        .isEmpty()
    )


def test_percentiles_are_within_rank_error_bound(spark, any_data):
    exact_sql = """SELECT vehicle_type, unnest(['duration_min', 'distance_km', 'price']) AS measure,
        unnest([duration_min, distance_km, price]) AS value FROM metered_trips"""
    groups = run_query(
        any_data,
        f"SELECT * EXCLUDE (value), list(value) FROM ({exact_sql}) WHERE isfinite(value) GROUP BY ALL",
    )
    actual = {
        row[:2]: row
        for row in estimates.approx_trip_percentiles(spark, any_data).collect()
    }
    assert len(actual) == len(groups)
    for *key, values in groups:
        row, values = actual[tuple(key)], sorted(values)
        assert row.value_count == len(values)
        for name, quantile in estimates.PERCENTILES.items():
            ranks = range(
                bisect_left(values, row[name]) + 1, bisect_right(values, row[name]) + 1
            )
            assert any(
                abs(rank - quantile * len(values)) <= 0.005 * len(values) + 1
                for rank in ranks
            )


def test_heavy_hitters(spark, any_data):
    exact_sql = """SELECT entity_type, entity_id, count(*) FROM trips_by_entity
        WHERE entity_type != 'vehicle_type' GROUP BY ALL"""
    [(total_trips,)] = run_query(any_data, "SELECT count(*) FROM trips")
    actual = {
        row[:2]: row.estimated_trips
        for row in estimates.heavy_hitter_entities(spark, any_data).collect()
    }
    for *entity, count in run_query(any_data, exact_sql):
        estimate = actual.pop(tuple(entity), None)
        if estimate is None:
            assert count < 0.01 * total_trips
        else:
            assert (
                count >= 0.005 * total_trips
                and abs(estimate - count) <= 0.005 * total_trips
            )
    assert not actual


def test_streaming_active_entities(spark, any_data):
    exact_sql = """SELECT entity_type, date_trunc('hour', arrived_at), count(*), count(DISTINCT entity_id)
        FROM logged_messages WHERE layer = 'enriched' AND entity_id IS NOT NULL GROUP BY ALL"""
    assert_close_counts(
        stream_approx_active_entities(spark, any_data),
        run_query(any_data, exact_sql),
        3,
    )


def test_streaming_estimates_merge_high_cardinality_batches(spark, inbox):
    for first_id in (0, 20_000):
        ids = range(first_id, first_id + 30_000)
        add_file(
            inbox,
            "enriched_messages",
            [make_message(n, "enriched.driver", T0, {"driver_id": n}) for n in ids],
        )
    result_df = stream_approx_active_entities(
        spark, inbox, settings=StreamSettings(batch_limit=1)
    )
    assert_close_counts(result_df, [("driver", T0, 60_000, 50_000)], 3)
