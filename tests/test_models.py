"""Test that the models outperform simple baselines on a holdout week and handle edge-case rows."""

from datetime import timedelta

import numpy as np
import pytest

from tests.helpers import (
    T0,
    assert_same_rows,
    run_query,
    read_dataset,
    get_shared_data_dir,
    write_datasets,
)
from tripmetrics.models.churn import passenger_churn_model
from tripmetrics.models.demand import region_demand_forecast
from tripmetrics.models.durations import score_trip_durations, trip_duration_model
from tripmetrics.models.fares import fare_model
from tripmetrics.models.segments import driver_segments

LAST_WEEK_START_SQL = "(SELECT max(start_time)::DATE - 6 FROM trips)"
VALID_TRIPS_SQL = "trips WHERE isfinite(distance_km) AND distance_km > 0 AND duration_min > 0 AND duration_min <= 90"


@pytest.fixture(scope="module")
def data() -> str:
    return get_shared_data_dir("sf0.01")


@pytest.fixture(scope="module")
def other_last_week(data, tmp_path_factory) -> str:
    """Write a dataset with the same training history but only the final trip of the holdout week."""
    trips = sorted(
        (row for row in read_dataset(data, "trips") if row["start_time"]),
        key=lambda row: row["start_time"],
    )
    holdout_start = trips[-1]["start_time"].date() - timedelta(days=6)
    retained_trips = [
        row for row in trips if row["start_time"].date() < holdout_start
    ] + trips[-1:]
    return write_datasets(
        tmp_path_factory.mktemp("history"),
        trips=retained_trips,
        passengers=read_dataset(data, "passengers"),
    )


def test_predicts_duration_for_every_valid_holdout_trip(spark, any_data):
    rows = trip_duration_model(spark, any_data).collect()
    expected = run_query(
        any_data,
        f"SELECT trip_id, duration_min FROM {VALID_TRIPS_SQL} AND start_time >= {LAST_WEEK_START_SQL}",
    )
    assert_same_rows([row[:2] for row in rows], expected)
    assert all(0 <= row.predicted_min < np.inf for row in rows)


def test_duration_model_beats_mean_baseline_and_scores_new_trips_after_reload(
    spark, data, inbox, out
):
    _, actual, predicted = np.array(trip_duration_model(spark, data, out).collect()).T
    [(baseline,)] = run_query(
        data,
        f"SELECT avg(duration_min) FROM {VALID_TRIPS_SQL} AND start_time < {LAST_WEEK_START_SQL}",
    )
    assert np.abs(predicted - actual).mean() <= 0.6 * np.abs(baseline - actual).mean()

    new_trips = [
        {"trip_id": km, "distance_km": km, "start_time": T0, "end_location_id": 999}
        for km in (1, 10)
    ]
    short_trip, long_trip = sorted(
        score_trip_durations(
            spark, write_datasets(inbox, trips=new_trips), out
        ).collect()
    )
    assert 0 < short_trip.predicted_min < long_trip.predicted_min


def test_duration_model_raises_without_training_data(spark, inbox):
    write_datasets(
        inbox,
        trips=[{"trip_id": 1, "start_time": T0, "distance_km": 1, "duration_min": 3}],
    )
    with pytest.raises(ValueError, match="no timed trip before 2025-03-25"):
        trip_duration_model(spark, inbox)


def test_forecasts_hourly_demand_for_every_known_location(spark, any_data):
    expected_sql = f"""WITH hours AS (
            SELECT DISTINCT start_location_id AS location, {LAST_WEEK_START_SQL} + to_hours(unnest(range(168))) AS hour
            FROM trips WHERE start_time < {LAST_WEEK_START_SQL} AND start_location_id IS NOT NULL
        )
        SELECT location, hour, count(trip_id) FROM hours
        LEFT JOIN trips ON start_location_id = location AND date_trunc('hour', start_time) = hour GROUP BY ALL"""
    rows = region_demand_forecast(spark, any_data).collect()
    assert_same_rows([row[:3] for row in rows], run_query(any_data, expected_sql))
    assert all(0 < row.forecast_trips < np.inf for row in rows)


def test_forecast_beats_mean_baseline_without_data_leakage(
    spark, data, other_last_week
):
    def mean_poisson_deviance(actual, predicted) -> float:
        return np.mean(
            2
            * (actual * np.log(np.maximum(actual, 1) / predicted) - actual + predicted)
        )

    training_hours_sql = (
        f"24 * ({LAST_WEEK_START_SQL} - (SELECT min(start_time)::DATE FROM trips))"
    )
    baseline_sql = f"SELECT start_location_id, count(*) / ({training_hours_sql}) FROM trips WHERE start_time < {LAST_WEEK_START_SQL} GROUP BY 1"
    mean_by_location = dict(run_query(data, baseline_sql))
    rows = region_demand_forecast(spark, data).collect()
    actual, forecast, baseline = np.array(
        [(*row[2:], mean_by_location[row.location_id]) for row in rows]
    ).T
    assert mean_poisson_deviance(actual, forecast) < mean_poisson_deviance(
        actual, baseline
    )

    reduced_holdout_rows = (
        region_demand_forecast(spark, other_last_week).drop("actual_trips").collect()
    )
    assert_same_rows(
        reduced_holdout_rows, [(*row[:2], row.forecast_trips) for row in rows]
    )


def test_predicts_churn_risk_for_every_passenger_with_history(spark, any_data):
    expected_sql = f"""SELECT passenger_id, count(*) FILTER (start_time < {LAST_WEEK_START_SQL}) AS past,
        max(start_time) < {LAST_WEEK_START_SQL} FROM trips WHERE passenger_id IS NOT NULL GROUP BY 1 HAVING past > 0"""
    rows = passenger_churn_model(spark, any_data).collect()
    assert_same_rows([row[:3] for row in rows], run_query(any_data, expected_sql))
    assert all(0 <= row.churn_risk <= 1 for row in rows)


def test_churn_model_meets_auc_threshold_without_data_leakage(
    spark, data, other_last_week
):
    rows = passenger_churn_model(spark, data).collect()
    churned_scores, retained_scores = (
        [row.churn_risk for row in rows if row.churned == churned]
        for churned in (True, False)
    )
    assert (
        np.mean(np.sign(np.subtract.outer(churned_scores, retained_scores)) + 1) / 2
        >= 0.7
    )

    reduced_holdout_rows = (
        passenger_churn_model(spark, other_last_week)
        .select("passenger_id", "churn_risk")
        .collect()
    )
    assert dict(reduced_holdout_rows) == pytest.approx(
        {row.passenger_id: row.churn_risk for row in rows}
    )


def test_churn_model_trains_on_two_week_dataset(spark, inbox):
    # Synthetic data that a simple heuristic would get wrong: the initially most active passengers churn.
    trip_days = {"tourist": [0, 0, 1, 1, 2, 2], "local": [1, 5, 13]}
    trips = [
        {
            "trip_id": 1,
            "passenger_id": f"{cohort} {n}",
            "start_time": T0 + timedelta(days=day),
        }
        for cohort in trip_days
        for n in range(20)
        for day in trip_days[cohort]
    ]
    rows = passenger_churn_model(spark, write_datasets(inbox, trips=trips)).collect()
    assert min(row.churn_risk for row in rows if row.churned) > max(
        row.churn_risk for row in rows if not row.churned
    )


def test_assigns_segment_to_every_driver_with_paid_trips(spark, any_data):
    features_sql = """SELECT driver_id, count(*), avg(duration_min), avg(price) FROM trips
        WHERE driver_id IS NOT NULL AND isfinite(duration_min + price) AND least(duration_min, price) > 0 GROUP BY 1"""
    rows = driver_segments(spark, any_data).collect()
    assert_same_rows([row[:4] for row in rows], run_query(any_data, features_sql))
    assert {row.segment for row in rows} == ({0, 1, 2, 3} if rows else set())


def test_segments_form_compact_clusters(spark, data):
    rows = driver_segments(spark, data).collect()
    log_features = np.log([row[1:4] for row in rows])
    segments = np.array([row.segment for row in rows])
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    squared_distances = np.array(
        [
            ((points - points[segments == n].mean(axis=0)) ** 2).sum(axis=1)
            for n in range(4)
        ]
    )
    assert np.mean(squared_distances.argmin(axis=0) == segments) >= 0.95
    assert segments.choose(squared_distances).sum() <= 0.65 * (points**2).sum()


def test_fare_model_recovers_coefficients_unless_features_are_collinear(spark, inbox):
    def make_trip(driver_id: str, distance_km: float, duration_min: float) -> dict:
        price = 3 + 1.5 * distance_km + 0.25 * duration_min
        return {
            "trip_id": 1,
            "driver_id": driver_id,
            "distance_km": distance_km,
            "duration_min": duration_min,
            "price": price,
        }

    trips = [make_trip("a", n, 1 + n * n % 17) for n in range(1, 31)] + [
        make_trip("b", n / 10, n * 0.3) for n in range(1, 31)
    ]
    drivers = [
        {"row_no": n, "driver_id": name, "vehicle_type": name}
        for n, name in enumerate("ab")
    ]
    variable_speed_fit, constant_speed_fit = sorted(
        fare_model(spark, write_datasets(inbox, trips=trips, drivers=drivers)).collect()
    )
    assert variable_speed_fit[1:] == pytest.approx((30, 3, 1.5, 0.25, 0), abs=1e-6)
    assert constant_speed_fit[1:] == (30, None, None, None, None)
